"""Mining of collocations: word pairs and longer phrases that occur together more often than their parts suggest.

Every word begins a suffix, of which the first few words matter. Suffixes are
routed by their leading words, so that all occurrences of a phrase meet in one
task, and sorted there with a multikey three-way quicksort. The suffixes that
equal a pivot word form a partition whose size is the count of a phrase; it is
sorted on by the next word. Partitions that are too small to hold a frequent
phrase are abandoned.

Tasks add up equal suffixes before they send them. A pair of two very common
words would still gather too much in one place: its suffixes are routed by
three words, and its count is sent apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.llm import words
from shelfsync.session import run_dir
from shelfsync.sources.sinks import write_and_read

#: A word with a larger share of all words than one in this number is common; there can't be more of them.
COMMON_SHARE = 2048
#: Suffixes that meet in one group, on average.
ROUTE_WORDS = 1 << 18
#: Text that a task takes apart at once; its words take some thirty times as much memory.
_SLICE_BYTES = 1 << 21
#: Phrases that are ranked in one task at once.
_RANKED_ROWS = 100_000
# What bytes do: 0 is part of a word, 1 ends a word, 2 ends a piece.
_ROLE = np.zeros(256, np.uint8)
_ROLE[[0x20, 0x09]] = 1
_ROLE[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of a batch of texts: a key of word and language each, the piece each lies in, and their bytes."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pc.fill_null(batch["text"], "").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        self.data, ends = _LOWER[data], ends - ends[0]
        role = np.append(_ROLE[data], np.uint8(2))
        inside = role == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[ends[:-1]] = inside[ends[:-1]]
        closes = ~inside
        closes[ends[1:]] = True  # also where the next text goes on without a space
        self.at = np.flatnonzero(begins)
        stops = np.flatnonzero(closes)
        self.length = stops[np.searchsorted(stops, self.at, side="right")] - self.at
        breaks = role == 2
        breaks[ends] = True
        self.piece = np.cumsum(breaks)[self.at]
        self.lang = pc.fill_null(batch["lang"], "und")
        self.row = np.searchsorted(ends, self.at, side="right") - 1
        keys = words.hash_spans(self.data, self.at, self.length)
        self.key = words.mix(keys + words.hash_words(pc.binary_join_element_wise(self.lang, "", "_"))[self.row] * np.uint64(3)) | np.uint64(1)

    def text(self, which: np.ndarray) -> pa.Array:
        data = self.data.tobytes()
        return pa.array([data[a:a + n] for a, n in zip(self.at[which].tolist(), self.length[which].tolist())], pa.binary()).cast(pa.string())


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, most=_SLICE_BYTES):
        found = _Words(batch)
        keys, first, n = np.unique(found.key, return_index=True, return_counts=True)
        yield pa.record_batch([_signed(keys), found.lang.take(pa.array(found.row[first])), found.text(first), pa.array(n)],
                              ["word", "lang", "text", "n"])


def _add_up(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of sorted columns, with the sums of ``n``."""
    new = np.zeros(len(n), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    at = np.flatnonzero(new)
    return [c[at] for c in columns], np.add.reduceat(n, at) if len(at) else n


def frequent_prefixes(keys: np.ndarray, n: np.ndarray, least: int, report: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Multikey three-way quicksort of suffixes, abandoning partitions that occur fewer than ``least`` times.

    ``keys`` holds the suffixes' words, one row per depth and 0 after the end;
    ``n`` says how often each occurs. Yields the prefixes of at least
    ``report`` words: one suffix for each, their length, and their counts. All
    partitions are split at the same time, each by the key in its middle.
    """
    pointers, sizes, depth = np.arange(len(n)), np.array([len(n)]), np.array([0])
    while len(pointers):
        part = np.repeat(np.arange(len(sizes)), sizes)
        key = keys[depth[part], pointers]
        pivots = key[np.cumsum(sizes) - sizes + sizes // 2]
        pivot = pivots[part]
        after = []
        for side in (key < pivot, key == pivot, key > pivot):
            own, kept = part[side], pointers[side]
            total = np.bincount(own, n[kept], len(sizes)).astype(np.int64)
            alive, deeper = total >= least, depth
            if len(after) == 1:
                alive &= pivots != 0
                deeper = depth + 1
                one = np.zeros(len(sizes), np.int64)
                one[own] = kept
                for length in range(report, len(keys) + 1):
                    found = alive & (deeper == length)
                    if found.any():
                        yield one[found], length, total[found]
                alive = alive & (deeper < len(keys))
            after.append((kept[alive[own]], np.bincount(own, minlength=len(sizes))[alive], deeper[alive]))
        pointers, sizes, depth = (np.concatenate(x) for x in zip(*after))


def _frequent_phrases(docs: DataFrame, common: np.ndarray, routes: int, longest: int, least: int) -> DataFrame:
    """Phrases of two words and more that occur at least ``least`` times: ``phrase`` (keys of its words) and ``a``."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, most=_SLICE_BYTES):
            found = _Words(batch)
            n = len(found.key)
            keys = [found.key]
            for k in range(1, longest):
                same = np.zeros(n, dtype=bool)
                same[:n - k] = found.piece[k:] == found.piece[:n - k]
                keys.append(np.where(same, np.roll(found.key, -k), np.uint64(0)))
            long = keys[1] != 0
            keys = [k[long] for k in keys]
            pair = words.mix(keys[0] * np.uint64(5) + keys[1])
            split = np.isin(keys[0], common) & np.isin(keys[1], common)
            for deep in (False, True):
                if deep:  # very common pairs by three words, without those that end after two
                    own = split & (keys[2] != 0) if longest > 2 else np.zeros(len(pair), dtype=bool)
                    columns = [k[own] for k in keys]
                    route = words.mix(pair[own] + columns[2]) if longest > 2 else pair[own]
                else:  # the others by two; of common pairs only the count
                    columns = [*keys[:2], *(np.where(split, np.uint64(0), k) for k in keys[2:])]
                    route = pair
                order = np.lexsort([*columns[:1:-1], route])
                columns, count = _add_up([c[order] for c in (route, *columns)], np.ones(len(order), np.int64))
                route = (columns.pop(0) >> np.uint64(32)) * np.uint64(routes) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(route, prepend=np.uint64(routes)))
                ends = np.append(starts[1:], len(route))
                if len(starts):
                    yield pa.record_batch(
                        [pa.array([deep] * len(starts)), _signed(route[starts]),
                         pa.array([b"".join(c[a:b].tobytes() for c in (*columns, count)) for a, b in zip(starts.tolist(), ends.tolist())])],
                        ["deep", "route", "suffixes"])

    def sort(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), "<u8").reshape(longest + 1, -1) for x in group["suffixes"]]
        both = np.concatenate(parts, axis=1)
        keys = both[:-1]
        phrases, counts = [], []
        for one, length, total in frequent_prefixes(keys, both[-1].astype(np.int64), least, 3 if group["deep"][0].as_py() else 2):
            flat = _signed(keys[:length, one].T.ravel())
            phrases.append(pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, length, dtype=np.int32)), flat))
            counts.append(pa.array(total))
        return pa.table({"phrase": pa.chunked_array(phrases, pa.list_(pa.int64())), "a": pa.chunked_array(counts, pa.int64())})

    return (docs.mapInArrow(suffixes, "deep boolean, route long, suffixes binary")
            .groupBy("deep", "route").applyInArrow(sort, "phrase array<long>, a long"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A null text
    is empty, a null language is ``und``. Texts are lower-cased (A-Z), cut into
    pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces
    and tabs. ``a`` counts all occurrences of a phrase, overlaps included, and
    phrases below ``least`` are left out. Cut in two, a phrase scores
    ``floor(1000000 a^2 / (l r))``, where ``l`` and ``r`` count its parts; the
    cut with the lowest score counts, and of equal ones the first. A phrase is
    dropped if a longer one that contains it has at least ``contained`` per
    cent of its count.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``; ties are ordered by ``a`` and then by the phrase's
    bytes. Repeated rows count as often as they occur. Without texts the
    result is empty.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "collocations")
    docs = docs.select("text", F.col("lang").cast("string").alias("lang"))
    vocabulary = write_and_read(spark, docs.mapInArrow(_count_words, "word long, lang string, text string, n long")
                                .groupBy("word", "lang", "text").agg(F.sum("n").alias("n")), f"{out}/words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    everything = totals.agg(F.sum("n")).first()[0] or 0
    common = vocabulary.filter(F.col("n") > everything // COMMON_SHARE).select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    found = write_and_read(spark, _frequent_phrases(docs, common, everything // ROUTE_WORDS + 1, longest, least), f"{out}/phrases")

    vocabulary = vocabulary.filter(F.col("n") >= least)
    counts = found.union(vocabulary.select(F.array("word"), "n"))
    cuts = (found.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
            .withColumn("left", F.expr("slice(phrase, 1, k)")).withColumn("right", F.expr("slice(phrase, k + 1, size(phrase))"))
            .join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    lowest = (cuts.withColumn("product", exact("l") * exact("r")).withColumn("square", exact("a") * exact("a") * F.lit(1_000_000))
              .groupBy("phrase", "a").agg(F.min(F.struct(F.expr("square div product").alias("score"), "k", "l", "r")).alias("cut")))
    inner = found.filter(F.size("phrase") > 2).select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), m -> transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))")).alias("phrase"))
    around = inner.groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = (lowest.join(around, "phrase", "left").filter(F.expr(f"longer is null or 100 * longer < {contained} * a"))
            .join(vocabulary.select(F.col("word").alias("first"), "lang"), F.col("phrase")[0] == F.col("first"))
            .select("phrase", "lang", "a", "cut.l", "cut.r", "cut.score"))
    # Ranked in parts, then what is left of them together. Ties are only settled by the text, which few phrases need.
    order = [F.desc("score"), F.desc("a")]
    size = max(_RANKED_ROWS, 10 * top)
    parts = found.count() // size + 1
    while parts:
        place = F.rank().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order))
        kept = kept.withColumn("place", place).filter(F.col("place") <= top).drop("place")
        parts = 0 if parts == 1 else parts * top // size + 1
    named = (kept.select("*", F.posexplode("phrase").alias("at", "word")).join(vocabulary.select("word", "text"), "word")
             .groupBy("phrase", "lang", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("words"))
             .withColumn("phrase", F.array_join("words.text", " ")))
    return (named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
            .filter(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
