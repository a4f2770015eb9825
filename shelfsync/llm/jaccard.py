"""Exact similarity join of documents on their word shingles, by grouped prefixes.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. If all sets are sorted in one order that puts
rare shingles first, two sets that link must share a shingle within their
prefixes, the first ``n - ceil(threshold * n) + 1`` shingles.

1. Shingles that many documents hold are counted over the whole corpus. They
   come last in the order, so a passage that thousands of documents quote does
   not make candidates of them.
2. Documents with the same size and prefix form a group, and only groups meet
   over the shingles of their prefixes.
3. Each group is compared with a few that share its shingles, picked at random,
   and each member with the first member of its group. What links becomes one
   component, so a thousand copies cost a thousand comparisons, not a million.
4. Where members of a group or holders of a shingle still lie in different
   components, the groups are expanded, and pairs that share too few shingles
   of their prefixes to reach the threshold are dropped. The rest is compared
   in full. Every pair that could link is thus compared or already connected.
5. Hundreds of near copies just below the threshold would still pair up each
   with each. Such a crowd is cut into blocks instead. A task holds one block,
   compares it with what visits it, and returns only links, so rows grow with
   documents times blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.llm import words
from shelfsync.llm.graph import connected_components
from shelfsync.session import brief_shuffles, run_dir
from shelfsync.sources.sinks import write_and_read

#: Entries of the list of common shingles that every task receives (16 bytes each).
COMMON_SHINGLES = 1 << 17
#: Sets up to this many are sent to all executors as keys of 8 bytes; more are joined by a shuffle.
BROADCAST_KEYS = 1 << 21
#: Comparisons per group before components are looked at. More of them leave fewer for later; the result is the same.
FIRST_MEETINGS = 10
#: Documents that share a rare shingle with more others than this are compared in blocks.
CROWD = 64
#: Documents of a block, and visitors that meet it at once; fewer if they are long.
BLOCK_DOCUMENTS, _BLOCK_SHINGLES = 512, 1 << 20
_COMMON = np.uint64(1 << 62)
_SALTS = 64
_COUNTED_AT_ONCE = 1 << 21


def _sorted_sets(texts: pa.Array, common: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in the global order, as keys below 2^63."""
    keys, starts = words.shingle_sets(texts)
    keys >>= np.uint64(2)
    if len(common):
        near = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        hit = common[near] == keys
        keys[hit] = _COMMON | ranks[near[hit]]
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    return keys[new], np.concatenate([[0], np.cumsum(new)])[starts]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles held by most documents, sorted, and their ranks from rare to common.

    Tasks count every document and pass on what they have met at least twice.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.sort(np.concatenate(parts))
            at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            n = np.diff(np.append(at, len(keys)))
            return pa.record_batch([_signed(keys[at[n > 1]]), pa.array(n[n > 1])], ["shingle", "n"])

        parts, held = [], 0
        none = np.zeros(0, np.uint64)
        for batch in words.slices(batches):
            parts.append(_sorted_sets(batch["text"], none, none)[0])
            held += len(parts[-1])
            if held >= _COUNTED_AT_ONCE:
                yield repeated(parts)
                parts, held = [], 0
        if held:
            yield repeated(parts)

    top = (docs.select("text").mapInArrow(count, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas())
    common = top["shingle"].to_numpy(np.int64).view(np.uint64)
    ranks = np.arange(len(common), dtype=np.uint64)[::-1]
    order = np.argsort(common)
    return common[order], ranks[order].copy()


def _prefix_lengths(n: np.ndarray, percent: int) -> np.ndarray:
    return np.where(n > 0, n - -(-n * percent // 100) + 1, 0)


def _shared_at_least(na: Column, nb: Column, percent: int) -> Column:
    """Shingles of their prefixes that two sets of these sizes share if they link.

    Of the prefix that ends first, all common shingles lie in the other prefix
    too, and only ``size - overlap`` of its shingles can be missing there.
    """
    return F.ceil(percent * (na + nb) / (100 + percent)) + 1 - F.ceil(percent * F.greatest(na, nb) / 100)


def _may_link(na: str, nb: str, shared: str, percent: int) -> Column:
    """Whether sets of these sizes that share so many shingles of their prefixes can reach the threshold."""
    return (F.expr(f"100 * least({na}, {nb}) >= {percent} * greatest({na}, {nb})")
            & (F.expr(shared) >= _shared_at_least(F.col(na), F.col(nb), percent)))


def _links_between(group: pa.Table, percent: int) -> pa.Table:
    """One link for each two components between the residents and the visitors of a block, if they have any."""
    residents = group["resident"].combine_chunks()
    sides = [group.filter(f).combine_chunks() for f in (residents, pc.invert(residents))]
    flat = [pc.list_flatten(t["shingles"]).to_numpy() for t in sides]
    sizes = [pc.list_value_length(t["shingles"]).to_numpy() for t in sides]
    owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
    shared = np.intersect1d(*flat)
    at = [np.searchsorted(shared, x) for x in flat]
    both = np.zeros((len(sizes[0]), len(sizes[1])), np.float32)
    for start in range(0, len(shared), 4096):
        parts = []
        for k in (0, 1):
            near = np.flatnonzero((at[k] >= start) & (at[k] < min(start + 4096, len(shared))))
            near = near[shared[at[k][near]] == flat[k][near]]
            parts.append(np.zeros((len(sizes[k]), 4096), np.float32))
            parts[k][owner[k][near], at[k][near] - start] = 1
        both += parts[0] @ parts[1].T
    either = sizes[0][:, None] + sizes[1][None, :] - both
    a, b = np.nonzero(100 * both.astype(np.float64) >= percent * either)
    roots = np.stack([sides[0]["root"].to_numpy()[a], sides[1]["root"].to_numpy()[b]])
    one = np.unique(roots, axis=1, return_index=True)[1] if len(a) else np.zeros(0, np.int64)
    one = one[roots[0, one] != roots[1, one]]
    return pa.table({"a": sides[0]["whole"].take(pa.array(a[one])), "b": sides[1]["whole"].take(pa.array(b[one]))})


def _crowd_visits(meets: DataFrame) -> DataFrame:
    """Which documents meet in which block, as resident or visitor: ``block``, ``turn``, ``resident``, ``whole``, ``root``.

    ``meets`` has a row per document and shingle, and the ``crowd`` that the
    document belongs to, if any. Crowds that share a shingle visit each other,
    and single documents visit the crowds that they share one with.
    """
    near = lambda a, b: F.abs(F.col(a) - F.col(b)) <= 3  # beyond that, sizes differ too much
    member = meets.select("whole", "crowd", "root", "band").distinct()
    crowds = member.filter("crowd is not null")
    room = F.greatest(F.least(F.lit(BLOCK_DOCUMENTS), F.floor(_BLOCK_SHINGLES / F.exp((F.col("band") + 1) / 10))), F.lit(1))
    cells = (crowds.groupBy("crowd", "band").agg(F.count("*").alias("k")).withColumn("blocks", F.ceil(F.col("k") / room)))
    block = F.struct("crowd", "band", F.pmod(F.xxhash64("whole"), F.col("blocks")).alias("number"))
    residents = crowds.join(cells, ["crowd", "band"]).select("whole", "root", "crowd", "band", block.alias("home"))
    target = cells.select(F.col("crowd").alias("host"), F.col("band").alias("host_band"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("number"))
    at = meets.filter("crowd is not null").select("shingle", F.col("crowd").alias("host")).distinct()
    pairs = (at.join(at.select("shingle", F.col("host").alias("crowd")), "shingle").filter("crowd <= host").select("crowd", "host").distinct())
    guests = residents.join(pairs, "crowd").select("whole", "root", "band", "host", "home")
    single = meets.filter("crowd is null").join(at, "shingle").select("whole", "root", "band", "host", F.lit(None).cast("struct<crowd:long,band:long,number:long>").alias("home"))
    visits = (guests.union(single.distinct()).join(target, "host").filter(near("band", "host_band"))
              .withColumn("block", F.struct(F.col("host").alias("crowd"), F.col("host_band").alias("band"), "number"))
              .filter("home is null or home.crowd <> host or home <= block").select("block", "whole", "root"))
    turns = visits.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("turns"))
    visits = visits.join(turns, "block").select("block", F.pmod(F.xxhash64("whole", F.lit(1)), F.col("turns")).alias("turn"), F.lit(False).alias("resident"), "whole", "root")
    hosts = (residents.select(F.col("home").alias("block"), "whole", "root").join(turns, "block")
             .select("block", F.explode(F.expr("sequence(0L, turns - 1)")).alias("turn"), F.lit(True).alias("resident"), "whole", "root"))
    return visits.union(hosts)


def _links_followed(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The class ``whole`` of every document, equal sets being one, and the ``root`` of each class with a link."""
    spark = docs.sparkSession
    out = run_dir(spark, "similar")

    def saved(df: DataFrame, name: str) -> DataFrame:
        """Cut the lineage of a large table; Parquet takes a third of a checkpoint's room."""
        return write_and_read(spark, df, f"{out}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common, ranks = _common_shingles(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            keys, starts = _sorted_sets(batch["text"], common, ranks)
            n = np.diff(starts)
            code = words.mix(keys)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code, dtype=np.uint64)])
            whole = words.mix(total[starts[1:]] - total[starts[:-1]] + n.astype(np.uint64))
            head = starts[:-1] + _prefix_lengths(n, percent)
            group = words.mix(total[head] - total[starts[:-1]] + (n.astype(np.uint64) << np.uint64(32)))
            yield pa.record_batch([batch["doc_id"], pa.array(n), _signed(whole), _signed(group)],
                                  ["doc_id", "n", "whole", "grp"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            keys, starts = _sorted_sets(batch["text"], common, ranks)
            n = np.diff(starts)
            length = _prefix_lengths(n, percent)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(keys), dtype=np.uint64)])
            group = words.mix(total[starts[:-1] + length] - total[starts[:-1]] + (n.astype(np.uint64) << np.uint64(32)))
            first = np.zeros(len(n), dtype=bool)  # one copy of each group is enough
            first[np.unique(group, return_index=True)[1]] = True
            length = np.where(first, length, 0)
            ends = np.cumsum(length)
            at = np.arange(ends[-1]) + np.repeat(starts[:-1] - (ends - length), length)
            yield pa.record_batch([_signed(keys[at]), _signed(np.repeat(group, length))], ["shingle", "grp"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            keys, starts = _sorted_sets(batch["text"], common, ranks)
            n = np.diff(starts)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(keys), dtype=np.uint64)])
            whole = words.mix(total[starts[1:]] - total[starts[:-1]] + n.astype(np.uint64))
            yield pa.record_batch([_signed(whole), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), _signed(keys))],
                                  ["whole", "shingles"])

    rows = docs.mapInArrow(describe, "doc_id long, n long, whole long, grp long").checkpoint()
    # Equal sets are one class; the first class of a group stands for it.
    classes = rows.filter("n > 0").groupBy("whole").agg(F.min("grp").alias("grp"), F.min("n").alias("n"))
    heads = classes.groupBy("grp").agg(F.min("whole").alias("head"), F.count("*").alias("classes"))
    classes = classes.join(heads, "grp").checkpoint()

    # Shingles held by two groups or more. Those known to be common are spread over several tasks each.
    is_common = F.col("shingle") >= F.lit(int(_COMMON))
    spread = Window.partitionBy("shingle", F.when(is_common, F.pmod("grp", F.lit(_SALTS))).otherwise(0))
    held = (docs.select("text").mapInArrow(prefixes, "shingle long, grp long")
            .select("shingle", "grp", F.min("grp").over(spread).alias("low"), F.max("grp").over(spread).alias("high"))
            .filter((F.col("low") < F.col("high")) | is_common).select("shingle", "grp").distinct())
    held = saved(held, "shared_shingles")
    head = classes.filter("whole = head").select("grp", "whole", "n")
    counts = held.groupBy("grp").agg(F.count("*").alias("h"))
    held = saved(held.join(counts.join(head.select("grp", "n"), "grp"), "grp"), "prefixes")

    prefix = saved(held.groupBy("grp").agg(F.collect_list("shingle").alias("held"))
                   .join(classes, "grp").select("whole", "held", "n", "grp"), "classes")

    def may_link(pairs: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` without those that share too few shingles of their prefixes."""
        return (pairs.join(prefix.toDF("a", "ha", "na", "ga"), "a", "left").join(prefix.toDF("b", "hb", "nb", "gb"), "b", "left")
                .filter(F.expr("ga is null or gb is null or ga = gb")
                        | _may_link("na", "nb", "size(array_intersect(ha, hb))", percent)).select("a", "b").checkpoint())

    # Each shingle picks one of its holders at random, and every holder meets the picks of a few of its shingles.
    some = (held.filter(F.col("h") >= _shared_at_least(F.col("n"), F.col("n"), percent))
            .withColumn("draw", F.xxhash64("shingle", "grp")))
    picks = some.groupBy("shingle").agg(F.min(F.struct("draw", "grp")).alias("pick")).select("shingle", F.col("pick.grp").alias("other"))
    few = some.withColumn("step", F.row_number().over(Window.partitionBy("grp").orderBy("draw"))).filter(F.col("step") <= FIRST_MEETINGS)
    near = may_link(few.join(picks, "shingle").filter("grp <> other").select("grp", "other").distinct()
                    .join(head.select("grp", F.col("whole").alias("a")), "grp")
                    .join(head.select(F.col("grp").alias("other"), F.col("whole").alias("b")), "other").select("a", "b")
                    .union(classes.filter("whole <> head").select("whole", "head")))

    def full_sets(wanted: DataFrame) -> DataFrame:
        """The shingles of these classes (``whole``)."""
        wanted = wanted.distinct().checkpoint()
        if wanted.count() <= BROADCAST_KEYS:
            wanted = F.broadcast(wanted)
        return (docs.select("text").mapInArrow(sets, "whole long, shingles array<long>")
                .join(wanted, "whole", "left_semi").dropDuplicates(["whole"]))

    def linked(pairs: DataFrame) -> DataFrame:
        """Those pairs ``a``, ``b`` of classes whose sets are similar enough."""
        full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("whole")))
        both = F.size(F.array_intersect("sa", "sb"))
        return (pairs.join(full.toDF("a", "sa"), "a").join(full.toDF("b", "sb"), "b")
                .select("a", "b", both.alias("both"), F.size("sa").alias("na"), F.size("sb").alias("nb"))
                .filter(f"100 * both >= {percent} * (na + nb - both)").select("a", "b"))

    links = linked(near).checkpoint()
    roots = connected_components(links)

    # What shares a shingle or a group, but no component yet. Of two, the one in the smaller component asks.
    member = (classes.join(roots, classes["whole"] == roots["node"], "left")
              .select("grp", "whole", "n", "classes", F.coalesce("root", "whole").alias("root")))
    member = (member.join(member.groupBy("root").agg(F.count("*").alias("k")), "root")
              .withColumn("part", F.struct("k", "root")).drop("k", "root"))
    meets = (held.drop("n").join(member, "grp")
             .unionByName(member.filter("classes > 1").withColumn("shingle", -F.abs("grp") - 1), allowMissingColumns=True)
             .select("shingle", "whole", "n", "part"))
    size = lambda n: F.floor(F.log(n) * 10)
    held_by = meets.groupBy("shingle").agg(
        F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("k"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (size(F.col("n")) % 64).cast("int"))).alias("sizes"))
    # If two must share b of the h shingles they bring, the rarest shared one is among the first h - b + 1 of each. b depends on both sizes.
    step = F.row_number().over(Window.partitionBy("whole").orderBy(F.expr("shingle < 0"), "k", "shingle"))
    mine = F.sum(F.when(F.col("shingle") >= 0, 1).otherwise(0)).over(Window.partitionBy("whole"))
    # A document belongs to the crowd of the shingle that most others share with it.
    most = F.max(F.struct("k", "shingle")).over(Window.partitionBy("whole"))
    meets = saved(meets.join(held_by.filter("least < most"), "shingle")
                  .select("shingle", "whole", "n", "part", "k", "sizes", F.expr("part < most").alias("asks"))
                  .withColumn("step", F.when(F.col("shingle") >= 0, step - mine - 1))
                  .withColumn("most", most).withColumn("crowd", F.when(F.col("most.k") > CROWD, F.col("most.shingle"))).drop("k", "most"), "meetings")
    crowded = _crowd_visits(meets.select("whole", "shingle", "crowd", "part.root", size(F.col("n")).alias("band"))).checkpoint()
    meets = meets.filter("crowd is null")
    edge = lambda more: F.least(F.greatest(F.exp((F.col("size") + more) / 10), F.col("n") * percent / 100), F.col("n") * 100 / percent)
    least = F.least(*(_shared_at_least(F.col("n"), edge(more), percent) for more in (0, 1))) - 2
    reach = F.sequence(size(F.col("n") * percent / 100), size(F.col("n") * 100 / percent))
    one = (meets.filter("asks")
           .withColumn("size", F.explode(F.filter(reach, lambda x: F.getbit("sizes", F.pmod(x, F.lit(64)).cast("int")) == 1)))
           .filter((F.col("shingle") < 0) | (F.col("step") <= -F.greatest(least, F.lit(1)))).alias("one"))
    two = meets.withColumn("size", size(F.col("n"))).alias("two")
    shared = F.greatest(_shared_at_least(F.col("one.n"), F.col("two.n"), percent), F.lit(1))
    rest = may_link(one.join(two, F.expr("one.shingle = two.shingle and one.size = two.size and one.part < two.part")
                             & (F.expr("one.shingle < 0") | (F.greatest("one.step", "two.step") <= -shared)))
                    .select(F.col("one.whole").alias("a"), F.col("two.whole").alias("b")).distinct())
    links = links.union(linked(rest))
    if not crowded.isEmpty():
        links = links.union(crowded.join(full_sets(crowded.select("whole")), "whole").groupBy("block", "turn")
                            .applyInArrow(lambda group: _links_between(group, percent), "a long, b long"))
    links = links.checkpoint()
    return rows, connected_components(links)


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents that reach each other over links of at least ``percent`` per cent similarity.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` among all documents reachable by
    links. A null, empty or blank text has no shingles and links with nothing.
    Repeated rows link like any equal texts; a row without ``doc_id`` takes
    part and gets a null ``component_id`` only if its whole component has no id.
    An empty table gives an empty result.
    """
    with brief_shuffles(docs.sparkSession):
        rows, roots = _links_followed(docs, percent)
    known = rows.filter("n > 0").groupBy("whole").agg(F.min("doc_id").alias("doc_id"))
    named = (known.join(roots, known["whole"] == roots["node"], "left")
             .select("whole", "doc_id", F.coalesce("root", "whole").alias("root")))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "root").select("whole", "component_id")
    blank = rows.filter("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (rows.filter("n > 0").join(named, "whole")
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(blank))


def keep_one_of_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest ``doc_id`` of their group.

    Of repeated rows one stays. Rows without ``doc_id`` are dropped if a similar document has one, and else kept.
    """
    with brief_shuffles(docs.sparkSession):
        groups = similar_documents(docs, percent).checkpoint()
        first = groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies")).checkpoint()
    repeated = not first.filter("copies > 1").isEmpty()
    keys = first.select(F.col("doc_id").alias("_first"))
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    named = docs.join(keys, docs["doc_id"] == keys["_first"], "left_semi")
    if repeated:
        named = named.dropDuplicates(["doc_id"])
    return named if groups.filter("doc_id is null and component_id is null").isEmpty() else named.union(docs.filter("doc_id is null"))
