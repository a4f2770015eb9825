"""Quality rules for documents: fixed limits, and isolation forests on the same statistics.

The fixed limits reject very short and very repetitive texts. Two forests
judge what they pass, one by style (symbols, capitals, word length) and one by
repetition (lines and words): random splits on these rates isolate unusual
documents after few splits. In one forest, each would hide the other. How short a path must be to reject a document is calibrated
on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import words
from shelfsync.session import run_dir
from shelfsync.sources.sinks import write_and_read

#: Trees of a forest, and the rows that each is grown from.
TREES, TREE_ROWS = 100, 256
#: Bad documents in the trees' sample: one to so many good ones.
BAD_ONE_IN = 50
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_COUNTS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in [*COUNTS, "n_capitals", "n_lines"])


def count_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """Rule statistics of each text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    flat, starts = words.split_words(texts)
    n = np.diff(starts)
    length = pc.utf8_length(flat).to_numpy(zero_copy_only=False)

    lines = pc.split_pattern(texts, "\n")
    ends = lines.offsets.to_numpy().astype(np.int64)
    line = lines.flatten().dictionary_encode()
    filled = pc.match_substring_regex(line.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    codes = line.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    used = filled[codes] if len(codes) else np.zeros(0, bool)
    doc = np.repeat(np.arange(len(texts)), np.diff(ends))
    distinct = np.unique(doc[used] * (len(filled) + 1) + codes[used]) // (len(filled) + 1)
    n_lines = np.bincount(doc[used], minlength=len(texts))

    hashes = words.hash_words(flat)
    windows = words.window_hashes(hashes)
    at = np.flatnonzero(words.inside(starts, len(windows)))
    key = windows[at] ^ words.mix(np.repeat(np.arange(len(n)), np.maximum(n - words.SHINGLE_WORDS + 1, 0)).astype(np.uint64))
    order = np.argsort(key)
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    repeated = np.zeros(len(hashes), dtype=bool)
    first = at[np.union1d(order[same], order[same + 1])]
    for k in range(words.SHINGLE_WORDS):
        repeated[first + k] = True

    return {
        "n_words": n, "word_chars": words.per_text(length, starts),
        "n_symbols": pc.count_substring_regex(texts, f"[{SYMBOLS}]").to_numpy(zero_copy_only=False),
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": words.per_text(repeated, starts),
        "n_capitals": pc.count_substring_regex(texts, r"\p{Lu}").to_numpy(zero_copy_only=False),
        "n_lines": n_lines,
    }


def _rates(c: dict[str, np.ndarray]) -> np.ndarray:
    """What the forests look at: symbols, capitals, word length, and the shares of repeated lines and words."""
    n, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([c["n_symbols"] / n, c["n_capitals"] / chars, c["word_chars"] / n,
                     c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / n], axis=1)


#: The rates of each forest: style and repetition.
_FORESTS = (slice(0, 3), slice(3, 5))


class IsolationForest:
    """Random trees that split a small sample until each row stands alone or the depth limit is reached."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = max(1, int(np.ceil(np.log2(min(sample, max(len(rows), 2))))))
        size = 2 ** (self.depth + 1)
        self.feature = np.full((trees, size), -1)
        self.split, self.path = np.zeros((trees, size)), np.zeros((trees, size))
        for t in range(trees):
            part = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)] if len(rows) else rows
            self._grow(t, 1, part, 0, rng)
        self.usual = self._rest(min(sample, len(rows)))

    @staticmethod
    def _rest(n: int) -> float:
        """Mean path length of a search among ``n`` rows, for leaves that hold several."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, t: int, node: int, rows: np.ndarray, depth: int, rng: np.random.Generator) -> None:
        wide = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth >= self.depth or not len(wide):
            self.path[t, node] = depth + self._rest(len(rows))
            return
        f = self.feature[t, node] = rng.choice(wide)
        self.split[t, node] = s = rng.uniform(rows[:, f].min(), rows[:, f].max())
        self._grow(t, 2 * node, rows[rows[:, f] < s], depth + 1, rng)
        self._grow(t, 2 * node + 1, rows[rows[:, f] >= s], depth + 1, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1, to four digits; short mean paths score high."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f >= 0, 2 * node + (rows[every, f] >= split[node]), node)
            total += path[node]
        return np.round(2.0 ** (-total / len(self.feature) / max(self.usual, 1e-9)), 4)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
    for batch in words.slices(batches):
        yield batch["doc_id"], count_rules(batch["text"])


def _failed(c: dict[str, np.ndarray]) -> np.ndarray:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])


def _usual(c: dict[str, np.ndarray], forests: list[tuple[slice, IsolationForest, float]]) -> np.ndarray:
    """Whether each text passes all forests."""
    rates = _rates(c)
    passed = np.ones(len(rates), bool)
    for part, forest, limit in forests:
        passed &= forest.score(rates[:, part]) <= limit
    return passed


def fit_forests(docs: DataFrame, labels: DataFrame, keep: float = 0.995) -> list[tuple[slice, IsolationForest, float]]:
    """Forests with their rates and highest scores that still pass, from all labelled documents.

    Each tree is grown from a few rows, as isolation needs: good documents and
    a few bad ones, enough to span the range of the rates, too few to make a
    crowd that is hard to isolate. The threshold of each forest passes the
    share ``keep`` of all good ones. Without good labelled documents there is
    no forest, and only the fixed limits apply.
    """
    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, c in _counted(batches):
            yield pa.record_batch([ids, *(pa.array(v.astype(np.int64)) for v in c.values())], ["doc_id", *c]).filter(pa.array(~_failed(c)))

    spark = docs.sparkSession
    labelled = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
                .dropna().dropDuplicates(["doc_id"]))
    passed = write_and_read(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(stats, _COUNTS_SCHEMA)
                            .join(labelled, "doc_id"), run_dir(spark, "quality") + "/labelled")
    good = passed.filter("quality = 1")

    def drawn(rows: DataFrame, most: int) -> np.ndarray:
        some = rows.orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(most).toPandas()
        return _rates({c: some[c].to_numpy() for c in some.columns})

    usual = drawn(good, TREES * TREE_ROWS)
    if not len(usual):
        return []
    rows = np.concatenate([usual, drawn(passed.filter("quality <> 1"), len(usual) // BAD_ONE_IN)])
    forests = [IsolationForest(rows[:, part]) for part in _FORESTS]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = _rates({c: batch[c].to_numpy() for c in batch.schema.names})
            yield pa.record_batch([pa.array(f.score(rates[:, part])) for part, f in zip(_FORESTS, forests)], ["style", "repetition"])

    # Scores have four digits, so this counts some thousand values, however many documents there are.
    limits = good.mapInArrow(scores, "style double, repetition double").agg(*(F.percentile(c, F.lit(keep)) for c in ("style", "repetition"))).first()
    return list(zip(_FORESTS, forests, limits))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by the fixed limits and the forests.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored. Returns one row per
    row of ``docs``: ``doc_id``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and
    ``kept``. A null or empty text has no words, so it fails. Rows with a null
    or repeated ``doc_id`` are judged like any other.
    """
    forests = fit_forests(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, c in _counted(batches):
            failed = _failed(c)
            kept = ~failed & _usual(c, forests)
            yield pa.record_batch([ids, *(pa.array(c[k].astype(np.int64)) for k in COUNTS), pa.array(failed), pa.array(kept)],
                                  ["doc_id", *COUNTS, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_quality`` keeps."""
    forests = fit_forests(docs, labels)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        out = []
        for part in words.slices(iter([pa.record_batch([pa.array(texts, pa.string())], ["text"])])):
            c = count_rules(part["text"])
            out.append(~_failed(c) & _usual(c, forests))
        return pd.Series(np.concatenate(out) if out else np.zeros(0, bool))

    return docs.filter(good("text"))
