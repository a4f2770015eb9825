"""Per-SKU facts: store totals, online stock, warehouse stock, bins, labels.

All reconciliation reports read one wide fact row per normalised SKU. The
store side is aggregated in two levels, first by (sku_norm, location) and
then by sku_norm, so that a hot key (for instance the 'nan' key that every
null-SKU row shares, or the 'Online' location) is absorbed by map-side
partial aggregation before anything is shuffled. "First in file order"
values are ``min`` over a struct whose leading fields are the ordering keys;
``min`` is a partial-aggregation-friendly function, unlike a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.labels import ONLINE, REPORT_LOCATIONS, store_label


def store_rank(store: str | Column = "store") -> Column:
    """CC rows come before RR rows when a first value is picked."""
    s = F.col(store) if isinstance(store, str) else store
    return F.when(s == "CC", 0).when(s == "RR", 1).otherwise(2)


def _first_by(value: str, *order: Column) -> Column:
    """Struct of (order..., value) for rows where value is not null; min picks the first."""
    return F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("v")))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def location_level(inv: DataFrame) -> DataFrame:
    """Inventory summed per (sku_norm, location), with per-store figures.

    ``location`` may be null; such rows count in store totals but not in
    per-location figures.
    """
    is_cc = F.col("store") == "CC"
    is_rr = F.col("store") == "RR"
    rank = store_rank()
    return inv.groupBy("sku_norm", "location").agg(
        _sum0(F.col("on_hand")).alias("on_hand"),
        _sum0(F.when(is_cc, F.col("on_hand"))).alias("cc_on_hand"),
        _sum0(F.when(is_rr, F.col("on_hand"))).alias("rr_on_hand"),
        F.max(is_cc).alias("in_cc"),
        F.max(is_rr).alias("in_rr"),
        F.min(_first_by("sku", rank, F.col("source_row"))).alias("first_sku"),
        F.min(_first_by("title", rank, F.col("source_row"))).alias("first_title"),
    )


def inventory_facts(inv: DataFrame) -> DataFrame:
    """One row per store sku_norm with every store-side figure the reports use."""
    lv = location_level(inv)
    loc = F.col("location")
    is_online = loc == ONLINE
    is_other = loc.isNotNull() & (loc != ONLINE)
    aggs = [
        F.min("first_sku").getField("v").alias("shopify_sku"),
        F.min("first_title").getField("v").alias("title"),
        _sum0(F.col("cc_on_hand")).alias("cc_total"),
        _sum0(F.col("rr_on_hand")).alias("rr_total"),
        _sum0(F.when(is_online, F.col("cc_on_hand"))).alias("cc_online"),
        _sum0(F.when(is_online, F.col("rr_on_hand"))).alias("rr_online"),
        _sum0(F.when(is_online, F.col("on_hand"))).alias("online"),
        F.coalesce(F.max(is_online), F.lit(False)).alias("has_online_row"),
        _sum0(F.when(is_other, F.col("on_hand"))).alias("other_total"),
        _sum0(F.when(loc.isNotNull(), F.col("on_hand"))).alias("all_total"),
        F.coalesce(F.max(is_other & (F.col("on_hand") > 0)), F.lit(False)).alias("held_elsewhere"),
        F.max("in_cc").alias("in_cc"),
        F.max("in_rr").alias("in_rr"),
        F.map_from_entries(
            F.collect_list(F.when(is_other, F.struct(loc, F.col("on_hand"))))
        ).alias("other_locs"),
    ] + [
        _sum0(F.when(loc == name, F.col("on_hand"))).alias(f"loc_{col}")
        for name, col in REPORT_LOCATIONS if col != "online"
    ]
    facts = lv.groupBy("sku_norm").agg(*aggs)
    return facts.withColumn("store", store_label("in_cc", "in_rr"))


def store_totals_by_sku(inv: DataFrame) -> DataFrame:
    f = inventory_facts(inv)
    return f.select(
        "sku_norm", F.col("shopify_sku").alias("sku"), "title", "cc_total", "rr_total",
        (F.col("cc_total") + F.col("rr_total")).alias("total"),
        "cc_online", "rr_online",
        (F.col("cc_online") + F.col("rr_online")).alias("online"),
    )


def online_stock_by_sku(inv: DataFrame) -> DataFrame:
    """Online on-hand per store for SKUs that have at least one 'Online' row."""
    on = inv.where(F.col("location") == ONLINE)
    return on.groupBy("sku_norm").agg(
        _sum0(F.when(F.col("store") == "CC", F.col("on_hand"))).alias("cc_online"),
        _sum0(F.when(F.col("store") == "RR", F.col("on_hand"))).alias("rr_online"),
    ).withColumn("online", F.col("cc_online") + F.col("rr_online"))


def store_membership(inv: DataFrame) -> DataFrame:
    """Which stores list each sku_norm, in any location and with any quantity."""
    return inv.groupBy("sku_norm").agg(
        F.max(F.col("store") == "CC").alias("in_cc"),
        F.max(F.col("store") == "RR").alias("in_rr"),
    ).withColumn("store", store_label("in_cc", "in_rr"))


def _bin_list() -> Column:
    b = F.col("wh_bin")
    kept = F.when(b.isNotNull() & ~b.isin("", "nan"), b)
    return F.array_sort(F.collect_set(kept))


def warehouse_by_sku(wh: DataFrame) -> DataFrame:
    """Warehouse stock per sku_norm with first SKU, description and brand in file order."""
    order = F.col("source_row")
    return wh.groupBy("sku_norm").agg(
        F.min(F.struct(order, F.col("sku").alias("v"))).getField("v").alias("wh_sku"),
        F.min(_first_by("description", order)).getField("v").alias("wh_desc"),
        F.min(_first_by("brand", order)).getField("v").alias("wh_brand"),
        _sum0(F.col("stock_qty")).alias("wh_stock"),
        F.count(F.lit(1)).alias("bins"),
        _bin_list().alias("bin_list"),
    ).select(
        "sku_norm", "wh_sku", "wh_desc", "wh_brand", "wh_stock", "bins",
        F.array_join("bin_list", ", ").alias("wh_location"),
        F.size("bin_list").cast("bigint").alias("n_bins"),
    )


def wh_bins_by_sku(wh: DataFrame) -> DataFrame:
    return warehouse_by_sku(wh).select("sku_norm", "wh_location", "n_bins")


def classify(in_wh: Column, in_store: Column, has_online: Column, wh_stock: Column,
             online: Column) -> Column:
    """Reconciliation class of a sku_norm."""
    return (
        F.when(in_wh & has_online, F.lit("matched"))
        .when(in_wh & ~in_store & (wh_stock > 0), F.lit("wh_only"))
        .when(~in_wh & (online > 0), F.lit("store_only"))
        .when(in_wh & in_store, F.lit("listed_not_online"))
        .otherwise(F.lit("none"))
    )


def sku_facts(inv: DataFrame, wh: DataFrame) -> DataFrame:
    """One wide row per sku_norm of either source, with its reconciliation class.

    Both inputs are aggregated to one row per sku_norm before the full outer
    join, so the join is one-to-one and reuses the aggregation's hash
    partitioning.
    """
    s = inventory_facts(inv).withColumn("in_store", F.lit(True))
    w = warehouse_by_sku(wh).withColumn("in_wh", F.lit(True))
    j = s.join(w, "sku_norm", "full")
    z = F.lit(0).cast("bigint")
    in_wh = F.coalesce(F.col("in_wh"), F.lit(False))
    in_store = F.coalesce(F.col("in_store"), F.lit(False))
    has_online = F.coalesce(F.col("has_online_row"), F.lit(False))
    wh_stock = F.coalesce(F.col("wh_stock"), z)
    online = F.coalesce(F.col("online"), z)
    cls = classify(in_wh, in_store, has_online, wh_stock, online)
    out = j.select(
        "sku_norm", "shopify_sku", "title", "wh_sku", wh_stock.alias("wh_stock"),
        *[F.coalesce(F.col(c), z).alias(c)
          for c in ("cc_total", "rr_total", "cc_online", "rr_online")],
        online.alias("online"),
        F.coalesce(F.col("other_total"), z).alias("other_total"),
        F.coalesce(F.col("all_total"), z).alias("all_total"),
        F.coalesce(F.col("held_elsewhere"), F.lit(False)).alias("held_elsewhere"),
        F.coalesce(F.col("store"), F.lit("—")).alias("store"),
        F.coalesce(F.col("wh_location"), F.lit("")).alias("wh_location"),
        cls.alias("class"),
        in_wh.alias("in_wh"), in_store.alias("in_store"), has_online.alias("has_online_row"),
        F.when(cls == "matched", wh_stock - online).alias("delta"),
        "wh_desc", "wh_brand",
        F.coalesce(F.col("in_cc"), F.lit(False)).alias("in_cc"),
        F.coalesce(F.col("in_rr"), F.lit(False)).alias("in_rr"),
        F.col("other_locs"),
        *[F.coalesce(F.col(f"loc_{c}"), z).alias(f"loc_{c}")
          for _, c in REPORT_LOCATIONS if c != "online"],
    )
    return out


SKU_FACTS_COLUMNS = ("sku_norm", "shopify_sku", "title", "wh_sku", "wh_stock", "cc_total",
                     "rr_total", "cc_online", "rr_online", "online", "other_total",
                     "all_total", "held_elsewhere", "store", "wh_location", "class")
