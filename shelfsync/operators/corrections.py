"""Corrections of misspelled SKUs: keys one slip of the hand apart, each used once.

Two keys are one slip apart if one becomes the other by inserting, deleting
or replacing a character or by swapping two neighbours. Both then agree with
one character deleted, or one of them agrees with a deletion of the other, so
an equality join on shortened keys finds all such pairs. A shortened key
belongs to at most some hundred keys, those with one more character, so no
join key is hot, however many SKUs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.session import shared_dir


def _shortened(keys: DataFrame, key: str) -> DataFrame:
    """Every key as it is (``at`` 0) and with the character at each place ``at`` left out."""
    k = F.col(key)
    whole = F.struct(k.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("gone"))
    cut = F.transform(F.sequence(F.lit(1), F.length(k)), lambda i: F.struct(
        F.concat(F.substr(k, F.lit(1), i - 1), F.substr(k, i + 1)).alias("rest"), i.alias("at"), F.substr(k, i, F.lit(1)).alias("gone")))
    return keys.select(key, F.explode(F.when(F.length(k) > 0, F.concat(F.array(whole), cut)).otherwise(F.array(whole))).alias("x")).select(
        key, "x.rest", F.col("x.at").alias(f"{key}_at"), F.col("x.gone").alias(f"{key}_gone"))


def one_slip_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (w, s) of different keys, ``w`` of ``left`` and ``s`` of ``right``, that are one slip apart."""
    w_at, s_at = F.col("w_at"), F.col("s_at")
    missing = (w_at == 0) != (s_at == 0)
    replaced = (w_at == s_at) & (w_at > 0)
    swapped = (F.abs(w_at - s_at) == 1) & (F.col("w_gone") == F.col("s_gone"))
    return (_shortened(left, "w").join(_shortened(right, "s"), "rest")
            .where((missing | replaced | swapped) & (F.col("w") != F.col("s"))).select("w", "s").distinct())


def best_partners(pairs: DataFrame) -> DataFrame:
    """The pairs (w, s, gap) left when the best-ranked one is taken again and again and its two keys are struck out.

    Pairs rank by gap, then w, then s. In each round all pairs are taken at
    once that are the best of both their keys; no later choice could change
    these. The best pair of all is always among them, so every round makes progress.
    """
    shared_dir(pairs.sparkSession)
    rank = F.struct("gap", "w", "s")
    first = lambda key: F.min(rank).over(Window.partitionBy(key))
    left, taken = pairs.select("w", "s", "gap").checkpoint(), []
    while not left.isEmpty():
        best = left.withColumn("of_w", first("w")).withColumn("of_s", first("s")).where(
            (F.col("of_w") == rank) & (F.col("of_s") == rank)).select("w", "s", "gap").checkpoint()
        taken.append(best)
        left = left.join(best.select("w"), "w", "left_anti").join(best.select("s"), "s", "left_anti").select("w", "s", "gap").checkpoint()
    out = taken[0] if taken else left
    for more in taken[1:]:
        out = out.unionByName(more)
    return out


def correct_misspelled_skus(facts: DataFrame) -> DataFrame:
    """One store SKU for each misspelled warehouse SKU, none used twice, from the per-SKU facts.

    Partners have the closest counts. No two SKUs would both rather have each other than what they got.
    """
    shared_dir(facts.sparkSession)
    facts = (facts.where(F.col("class").isin("wh_only", "store_only"))
             .select("sku_norm", "class", "wh_sku", "shopify_sku", "wh_stock", "online").checkpoint())
    w = facts.where("class = 'wh_only'").select(F.col("sku_norm").alias("w"), "wh_sku", "wh_stock")
    s = facts.where("class = 'store_only'").select(F.col("sku_norm").alias("s"), "shopify_sku", "online")
    pairs = one_slip_apart(w.select("w"), s.select("s")).join(w, "w").join(s, "s").withColumn("gap", F.abs(F.col("wh_stock") - F.col("online")))
    return best_partners(pairs).join(w, "w").join(s, "s").select(
        F.col("w").alias("wh_sku_norm"), F.col("s").alias("shopify_sku_norm"), "wh_sku", "shopify_sku", "wh_stock", "online", "gap")
