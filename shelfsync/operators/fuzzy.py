"""Suspected SKU typos: pair warehouse-only SKUs with store-only SKUs.

Five rules are tried in order and the first that hits wins for each
warehouse SKU ``w`` (``S`` is the set of store-only keys):

1. ``w`` is a gender letter (m, w, u, k) followed by some ``s`` in ``S``;
2. a gender letter followed by ``w`` is in ``S`` (letters tried m, w, u, k);
3. ``w`` without its leading zeros is non-empty, different and in ``S``;
4. '0' followed by ``w`` is in ``S``;
5. ``w`` has at least 5 characters and some ``s`` contains ``w`` or lies
   within ``w``: the smallest such ``s``.

Rules 1-4 are equi-joins on a rewritten key. Rule 5 looks only at keys that
they leave over. Containment is found by an equi-join on five-character
pieces, each key asking for its rarest piece; store keys of up to four
characters (also the empty key of a SKU without letters and digits) are joined
to the short pieces of the warehouse keys. Every candidate list is then reduced
with one ``min`` over (rule, letter order, store key) per warehouse key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.labels import REPORT_LOCATIONS
from shelfsync.functions.text import GENDER_PREFIXES
from shelfsync.session import shared_dir

MIN_SUBSTRING = 5

MATCH_WH_EXTRA_ZERO = "Leading zero (WH extra)"
MATCH_STORE_EXTRA_ZERO = "Leading zero (Shopify extra)"
MATCH_SUBSTRING = "Substring"


def _candidate(df: DataFrame, rule: int, rank: Column, letter: Column) -> DataFrame:
    return df.select("w", "s", F.struct(F.lit(rule).alias("rule"), rank.alias("rank"),
                                         F.col("s").alias("s"), letter.alias("letter"))
                     .alias("hit"))


def _pieces(key: Column, size: int) -> Column:
    """Distinct substrings of ``key`` with ``size`` characters; null if it is shorter."""
    last = F.length(key) - F.lit(size - 1)
    return F.when(last >= 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), last), lambda i: F.substr(key, i, F.lit(size)))))


def _contained(parts: DataFrame, wholes: DataFrame) -> DataFrame:
    """Pairs of a key ``part`` of five characters or more and a key ``whole`` that contains it.

    A key lies only within keys that hold all its five-character pieces, so
    each looks at the holders of its rarest piece.
    """
    index = wholes.select("whole", F.explode(_pieces(F.col("whole"), MIN_SUBSTRING)).alias("piece"))
    holders = index.groupBy("piece").agg(F.count("*").alias("n"))
    asked = (parts.select("part", F.explode(_pieces(F.col("part"), MIN_SUBSTRING)).alias("piece"))
             .join(holders, "piece", "left").groupBy("part")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece")).getField("piece").alias("piece")))
    return asked.join(index, "piece").where(F.col("whole").contains(F.col("part"))).select("part", "whole")


def match_candidates(wh_keys: DataFrame, store_keys: DataFrame) -> DataFrame:
    """First matching store key and rule per warehouse key.

    ``wh_keys`` has column ``w`` and ``store_keys`` column ``s``, each one
    row per key. Returns (w, s, rule, match_type).
    """
    w = wh_keys.select("w")
    s = store_keys.select("s")
    letters = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(p).alias("p"))
                        for i, p in enumerate(GENDER_PREFIXES)])

    first = F.substring("w", 1, 1)
    r1 = (w.where(first.isin(*GENDER_PREFIXES))
          .withColumn("k", F.expr("substring(w, 2)"))
          .join(s, F.col("k") == F.col("s")))
    r1 = _candidate(r1, 1, F.lit(0), first)

    r2 = (w.select("w", F.explode(letters).alias("lp"))
          .withColumn("k", F.concat(F.col("lp.p"), F.col("w")))
          .join(s, F.col("k") == F.col("s")))
    r2 = _candidate(r2, 2, F.col("lp.rank"), F.col("lp.p"))

    stripped = F.regexp_replace("w", r"^0+", "")
    r3 = (w.withColumn("k", stripped)
          .where((F.col("k") != "") & (F.col("k") != F.col("w")))
          .join(s, F.col("k") == F.col("s")))
    r3 = _candidate(r3, 3, F.lit(0), F.lit(None).cast("string"))

    r4 = w.withColumn("k", F.concat(F.lit("0"), F.col("w"))).join(s, F.col("k") == F.col("s"))
    r4 = _candidate(r4, 4, F.lit(0), F.lit(None).cast("string"))

    hits = r1.unionByName(r2).unionByName(r3).unionByName(r4)

    rest = w.where(F.length("w") >= MIN_SUBSTRING).join(hits.select("w"), "w", "left_anti")
    above = _contained(rest.toDF("part"), s.toDF("whole")).toDF("w", "s")
    below = _contained(s.toDF("part"), rest.toDF("whole")).toDF("s", "w").select("w", "s")
    short = F.concat(F.array(F.lit("")), *[_pieces(F.col("w"), k) for k in range(1, MIN_SUBSTRING)])
    within = rest.select("w", F.explode(short).alias("s")).join(
        s.where(F.length("s") < MIN_SUBSTRING), "s").select("w", "s")
    r5 = above.unionByName(below).unionByName(within).where(F.col("w") != F.col("s"))
    hits = hits.unionByName(_candidate(r5, 5, F.lit(0), F.lit(None).cast("string")))
    best = hits.groupBy("w").agg(F.min("hit").alias("hit"))
    rule = F.col("hit.rule")
    letter = F.upper(F.col("hit.letter"))
    match_type = (
        F.when(rule == 1, F.concat(F.lit("Gender prefix ("), letter, F.lit(" stripped)")))
        .when(rule == 2, F.concat(F.lit("Gender prefix ("), letter, F.lit(" added)")))
        .when(rule == 3, F.lit(MATCH_WH_EXTRA_ZERO))
        .when(rule == 4, F.lit(MATCH_STORE_EXTRA_ZERO))
        .otherwise(F.lit(MATCH_SUBSTRING))
    )
    return best.select("w", F.col("hit.s").alias("s"), rule.alias("rule"),
                       match_type.alias("match_type"))


SKU_ERROR_COLUMNS = ("wh_sku_norm", "shopify_sku_norm", "wh_sku", "shopify_sku",
                     "shopify_title", "wh_description", "wh_location", "online", "in_store",
                     "reserve_instore", "reserve_warehouse", "slg", "slg_hong_kong",
                     "wh_stock", "shopify_on_hand", "qty_delta", "match_type")


def sku_errors(facts: DataFrame) -> DataFrame:
    """Suspected typo report from the per-SKU fact table (one row per matched w).

    The two classes are checkpointed because every rule reads them;
    otherwise each rule would recompute the facts.
    """
    cols = ["sku_norm", "class", "wh_sku", "wh_desc", "wh_location", "wh_stock", "shopify_sku",
            "title", "online", "all_total"] + [f"loc_{c}" for _, c in REPORT_LOCATIONS
                                               if c != "online"]
    shared_dir(facts.sparkSession)
    sub = facts.where(F.col("class").isin("wh_only", "store_only")).select(*cols).checkpoint()
    wh_only = sub.where(F.col("class") == "wh_only")
    store_only = sub.where(F.col("class") == "store_only")
    pairs = match_candidates(wh_only.select(F.col("sku_norm").alias("w")),
                             store_only.select(F.col("sku_norm").alias("s")))
    wd = wh_only.select(F.col("sku_norm").alias("w"), "wh_sku",
                        F.col("wh_desc").alias("wh_description"), "wh_location", "wh_stock")
    sd = store_only.select(F.col("sku_norm").alias("s"), "shopify_sku",
                           F.col("title").alias("shopify_title"),
                           *[F.col(c if c == "online" else f"loc_{c}").alias(c)
                             for _, c in REPORT_LOCATIONS],
                           F.col("all_total").alias("shopify_on_hand"))
    out = pairs.join(wd, "w").join(sd, "s")
    return out.select(
        F.col("w").alias("wh_sku_norm"), F.col("s").alias("shopify_sku_norm"),
        "wh_sku", "shopify_sku", "shopify_title", "wh_description", "wh_location",
        *[c for _, c in REPORT_LOCATIONS],
        "wh_stock", "shopify_on_hand",
        (F.col("wh_stock") - F.col("shopify_on_hand")).alias("qty_delta"),
        "match_type",
    )


def sku_error_counts(errors: DataFrame) -> DataFrame:
    return errors.groupBy("match_type").agg(F.count(F.lit(1)).alias("n"))


def filter_match_type(errors: DataFrame, match_type: str | None) -> DataFrame:
    return errors if match_type is None else errors.where(F.col("match_type") == match_type)
