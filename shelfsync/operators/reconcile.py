"""Store-versus-warehouse reconciliation: classes, scorecards and reports.

Two reconciliations are offered, because they answer different questions:

* the *cross-reference* compares warehouse stock with SKUs that have a
  positive total across all store locations ("valued" SKUs);
* the *dashboard* reconciliation compares warehouse stock with the online
  location only and splits differences into pure discrepancies and possible
  misassignments (units sitting in another store location).

Report functions take the per-SKU fact table (``facts.sku_facts``), which
the reconciliation job persists once and every report reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.labels import (accuracy_band, delta_status, discrepancy_action,
                                        misassignment_status)
from shelfsync.functions.numbers import bround1
from shelfsync.operators.facts import store_totals_by_sku, warehouse_by_sku


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def _sum_if(value, cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- cross-reference

def cross_reference_base(inv: DataFrame, wh: DataFrame) -> DataFrame:
    """Store totals and warehouse figures side by side, one row per sku_norm."""
    st = store_totals_by_sku(inv).withColumn("in_store", F.lit(True))
    w = warehouse_by_sku(wh).withColumn("in_wh", F.lit(True))
    j = st.join(w, "sku_norm", "full")
    return j.select(
        "sku_norm", F.col("sku").alias("shopify_sku"), F.col("title").alias("shopify_title"),
        "wh_sku", "wh_brand", "wh_desc",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("cc_total", "rr_total", "total", "cc_online", "rr_online", "online",
                    "wh_stock")],
        F.coalesce("in_store", F.lit(False)).alias("in_store"),
        F.coalesce("in_wh", F.lit(False)).alias("in_wh"),
    ).withColumn("valued", F.col("in_store") & (F.col("total") > 0))


def cross_reference_matched(base: DataFrame) -> DataFrame:
    m = base.where(F.col("valued") & F.col("in_wh"))
    delta = F.col("wh_stock") - F.col("online")
    return m.select(
        "sku_norm", "shopify_sku", "shopify_title", "wh_sku", "wh_brand", "wh_desc",
        "cc_total", "rr_total", F.col("total").alias("shopify_on_hand"),
        "cc_online", "rr_online", F.col("online").alias("shopify_online"),
        "wh_stock", delta.alias("delta"), delta_status(delta).alias("delta_status"),
    )


def cross_reference_store_only(base: DataFrame) -> DataFrame:
    return base.where(F.col("valued") & ~F.col("in_wh")).select(
        "sku_norm", "shopify_sku", "shopify_title", "cc_total", "rr_total",
        F.col("total").alias("shopify_on_hand"),
    )


def cross_reference_wh_only(base: DataFrame) -> DataFrame:
    return base.where(F.col("in_wh") & (F.col("wh_stock") > 0) & ~F.col("valued")).select(
        "sku_norm", "wh_sku", "wh_brand", "wh_desc", "wh_stock",
    )


def cross_reference_summary(base: DataFrame) -> DataFrame:
    v = F.col("valued")
    w = F.col("in_wh")
    matched = v & w
    delta = F.col("wh_stock") - F.col("online")
    return base.agg(
        _count_if(F.col("in_store") & (F.col("cc_total") > 0)).alias("shopify_cc_skus_valued"),
        _count_if(F.col("in_store") & (F.col("rr_total") > 0)).alias("shopify_rr_skus_valued"),
        _count_if(v).alias("shopify_total_valued"),
        _sum_if(F.col("total"), v).alias("shopify_total_units"),
        _sum_if(F.col("online"), v).alias("shopify_online_units"),
        _count_if(w).alias("wh_total_skus"),
        _count_if(w & (F.col("wh_stock") > 0)).alias("wh_skus_with_stock"),
        _sum_if(F.col("wh_stock"), w).alias("wh_total_units"),
        _count_if(matched).alias("matched_skus"),
        _count_if(v & ~w).alias("shopify_only_skus"),
        _count_if(w & (F.col("wh_stock") > 0) & ~v).alias("wh_only_skus"),
        _count_if(matched & (delta == 0)).alias("delta_exact"),
        _count_if(matched & (delta > 0)).alias("delta_wh_higher"),
        _count_if(matched & (delta < 0)).alias("delta_wh_lower"),
    )


# ---------------------------------------------------------------- dashboard

def reconcile_classes(facts: DataFrame) -> DataFrame:
    return facts.select("sku_norm", "wh_stock", "online", "in_wh", "in_store",
                        "has_online_row", "class", "delta")


def accuracy_kpis(facts: DataFrame) -> DataFrame:
    cls = F.col("class")
    matched = cls == "matched"
    d = F.col("delta")
    held = F.col("held_elsewhere")
    k = facts.agg(
        _count_if(matched).alias("matched"),
        _count_if(matched & (d == 0)).alias("exact"),
        _count_if(matched & (d > 0)).alias("wh_higher"),
        _count_if(matched & (d < 0)).alias("wh_lower"),
        _sum_if(F.col("online"), F.col("online") > 0).alias("online_units"),
        _sum_if(F.col("wh_stock"), F.col("wh_stock") > 0).alias("wh_units"),
        _count_if(cls == "wh_only").alias("wh_only"),
        _count_if(cls == "store_only").alias("store_only"),
        _count_if(matched & (d != 0) & held).alias("misassigned"),
        _count_if(matched & (d > 0) & ~held).alias("pure_higher"),
        _count_if(matched & (d < 0) & ~held).alias("pure_lower"),
        _count_if((cls == "wh_only") & held).alias("wh_only_misassigned"),
    )
    pct = F.when(F.col("matched") > 0,
                 bround1(F.lit(100.0) * F.col("exact") / F.col("matched"))).otherwise(F.lit(0.0))
    return k.withColumn("match_pct", pct).withColumn("band", accuracy_band("match_pct")).select(
        "matched", "exact", "wh_higher", "wh_lower", "match_pct", "band", "online_units",
        "wh_units", "wh_only", "store_only", "misassigned", "pure_higher", "pure_lower",
        "wh_only_misassigned",
    )


def _discrepant(facts: DataFrame) -> DataFrame:
    return facts.where((F.col("class") == "matched") & (F.col("delta") != 0))


def misassignment_report(facts: DataFrame) -> DataFrame:
    m = _discrepant(facts).where(F.col("other_total") > 0)
    return m.select(
        "sku_norm", "shopify_sku", "title", "wh_sku", F.col("wh_brand").alias("brand"),
        "store", "wh_stock", "online", F.col("all_total").alias("all_locs"),
        "other_locs", misassignment_status("wh_stock", "all_total").alias("status"),
    )


def moves_to_online(report: DataFrame, inv: DataFrame) -> DataFrame:
    """Units to move to 'Online' from other locations, largest holding first, until none is missing.

    ``report`` is the misassignment report. Holdings are summed before the
    window, so a SKU brings one row per store and location to it.
    """
    missing = report.where("wh_stock > online").select(
        "sku_norm", (F.col("wh_stock") - F.col("online")).alias("missing"))
    held = inv.where("location <> 'Online'").groupBy("sku_norm", "store", "location").agg(
        F.sum("on_hand").alias("units")).where("units > 0")
    before = Window.partitionBy("sku_norm").orderBy(F.desc("units"), "store", "location").rowsBetween(
        Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("units").over(before), F.lit(0))
    moves = held.join(missing, "sku_norm").withColumn(
        "qty", F.least("units", F.col("missing") - taken).cast("bigint")).where("qty > 0")
    return moves.select("sku_norm", "store", "location", "qty",
                        (F.col("units") - F.col("qty")).cast("bigint").alias("qty_left"))


def pure_discrepancy(facts: DataFrame) -> DataFrame:
    p = _discrepant(facts).where(F.col("other_total") <= 0)
    return p.select(
        "sku_norm", "wh_stock", "online", "delta",
        F.when(F.col("delta") > 0, "higher").otherwise("lower").alias("direction"),
    )


def discrepancy_report(facts: DataFrame) -> DataFrame:
    p = _discrepant(facts).where(F.col("other_total") <= 0)
    return p.select(
        "sku_norm", "shopify_sku", "title", "wh_sku", F.col("wh_brand").alias("brand"),
        "store", "wh_location", "wh_stock", "online", "cc_online", "rr_online", "delta",
        discrepancy_action("delta").alias("action"),
    )


def wh_only_report(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("class") == "wh_only").select(
        "sku_norm", "wh_sku", F.col("wh_brand").alias("brand"),
        F.col("wh_desc").alias("description"), "wh_location", "wh_stock",
        F.lit("▲ Add to Shopify Online").alias("action"),
    )


def store_only_report(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("class") == "store_only").select(
        "sku_norm", "shopify_sku", "title", "store", "online", "cc_online", "rr_online",
        F.lit("🔍 Verify / Remove from Shopify").alias("action"),
    )


def report_footers(discrepancy: DataFrame, wh_only: DataFrame, store_only: DataFrame,
                   misassignment: DataFrame, errors: DataFrame) -> DataFrame:
    """Footer figures of the five reports, one row each; unused figures are 0."""
    z = F.lit(0).cast("bigint")
    n = F.count(F.lit(1)).cast("bigint")

    def row(df, name, higher=z, lower=z, matches=z, units=z):
        return df.agg(F.lit(name).alias("report"), n.alias("rows"), higher.alias("higher"),
                      lower.alias("lower"), matches.alias("matches"),
                      F.coalesce(units, z).cast("bigint").alias("units"))

    st = F.col("status")
    return (
        row(discrepancy, "discrepancy", _count_if(F.col("delta") > 0),
            _count_if(F.col("delta") < 0), units=F.sum(F.abs("delta")))
        .unionByName(row(wh_only, "wh_only", units=F.sum("wh_stock")))
        .unionByName(row(store_only, "store_only", units=F.sum("online")))
        .unionByName(row(misassignment, "misassignment", _count_if(st.startswith("⬆")),
                         _count_if(st.startswith("⬇")), _count_if(st.startswith("✅")),
                         F.sum("wh_stock")))
        .unionByName(row(errors, "sku_errors", units=F.sum("wh_stock")))
    )
