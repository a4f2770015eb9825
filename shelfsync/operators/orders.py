"""Order analytics: order headers, status summary, fulfillability, demand.

Inputs are canonical order lines (``sources.exports.canonical_orders``).
"First line of an order" is ``min`` over a struct led by ``source_row``,
which Spark aggregates partially on the map side, so a hot order or a
re-exported order costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.numbers import bround1
from shelfsync.functions.text import sku_key, strip_ws
from shelfsync.functions.times import hours_between

OPEN_STATUSES = ("unfulfilled", "partial", "")
HEADER_COLUMNS = ("order_id", "store", "source_row", "email", "financial_status",
                  "fulfillment_status", "created_at", "fulfilled_at", "cancelled_at", "total")


def order_headers_first(lines: DataFrame) -> DataFrame:
    """One row per order_id with every value from its line with the smallest source_row."""
    fields = ["source_row"] + [c for c in HEADER_COLUMNS if c not in ("order_id", "source_row")]
    first = lines.groupBy("order_id").agg(F.min(F.struct(*fields)).alias("h"))
    fields = [c for c in HEADER_COLUMNS if c != "order_id"]
    return first.select("order_id", *[F.col("h").getField(c).alias(c) for c in fields])


def _processing_hours() -> Column:
    """Processing hours of a fulfilled order with both stamps and positive time, else null."""
    hrs = hours_between("created_at", "fulfilled_at")
    ok = ((F.col("fulfillment_status") == "fulfilled") & F.col("created_at").isNotNull()
          & F.col("fulfilled_at").isNotNull() & (hrs > 0))
    return F.when(ok, hrs)


def orders_summary(headers: DataFrame) -> DataFrame:
    """One-pass summary: status counts and processing-time statistics."""
    fs, pay = F.col("fulfillment_status"), F.col("financial_status")
    hrs = _processing_hours()
    zero = F.lit(0.0)
    return headers.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_if(fs == "fulfilled").cast("bigint").alias("fulfilled"),
        F.count_if(fs == "unfulfilled").cast("bigint").alias("unfulfilled"),
        F.count_if(fs == "partial").cast("bigint").alias("partial"),
        F.count_if(pay == "pending").cast("bigint").alias("pending_payment"),
        F.count_if(pay.isin("refunded", "partially_refunded")).cast("bigint").alias("refunded"),
        F.count_if(F.col("cancelled_at").isNotNull()).cast("bigint").alias("cancelled"),
        F.coalesce(bround1(F.avg(hrs)), zero).alias("avg_processing_hrs"),
        F.coalesce(bround1(F.min(hrs)), zero).alias("min_processing_hrs"),
        F.coalesce(bround1(F.max(hrs)), zero).alias("max_processing_hrs"),
    )


def processing_hours_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of processing hours per store.

    ``percentile_approx`` keeps a bounded sketch per store and merges sketches
    across partitions; the rank error is at most 1/accuracy of the count.
    """
    p = headers.withColumn("hours", _processing_hours()).where(F.col("hours").isNotNull())
    return p.groupBy("store").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90"),
    )


def open_lines(lines: DataFrame, also_blank: tuple[str, ...] = ()) -> DataFrame:
    """Order lines still to ship: own status open and a real SKU."""
    bad = ("", "nan") + tuple(also_blank)
    return lines.where(F.col("fulfillment_status").isin(*OPEN_STATUSES)
                       & ~strip_ws("sku").isin(*bad))


def stock_by_raw_sku(inv: DataFrame) -> DataFrame:
    """Available and incoming stock per raw inventory SKU text, both stores."""
    return inv.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum("available").cast("bigint").alias("available_stock"),
        F.sum("incoming").cast("bigint").alias("incoming_stock"),
    )


def fulfillability(lines: DataFrame, inv: DataFrame) -> DataFrame:
    """Each open line against the whole available + incoming stock of its SKU.

    The stock side is one row per SKU; the line side may be skewed (one
    best-selling SKU on many lines), which AQE's skew-join handling splits.
    """
    o = open_lines(lines)
    st = stock_by_raw_sku(inv)
    j = o.join(st, "sku", "left")
    z = F.lit(0).cast("bigint")
    avail = F.coalesce("available_stock", z)
    inc = F.coalesce("incoming_stock", z)
    eff = avail + inc
    gap = F.greatest(F.lit(0.0), F.col("qty_ordered") - eff).try_cast("bigint")
    return j.select(
        "source_row", "order_id", "sku", "item_name", "qty_ordered", "financial_status",
        avail.alias("available_stock"), inc.alias("incoming_stock"),
        eff.alias("effective_stock"), (eff >= F.col("qty_ordered")).alias("can_fulfill"),
        gap.alias("gap"),
    )


def unfilled_demand_with_po_cover(fulfil: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Per SKU key, unfillable open demand against quantities on in-transit POs."""
    short = fulfil.where(~F.col("can_fulfill")).groupBy(sku_key("sku").alias("sku_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("short_lines"),
        F.sum("gap").cast("bigint").alias("gap"),
    )
    cover = (po_lines.where((F.col("status") == "In Transit") & F.col("line_pos").isNotNull())
             .groupBy(sku_key("sku").alias("sku_key")).agg(
                 F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("po_qty"),
                 F.count_distinct("po_id").cast("bigint").alias("pos")))
    j = short.join(cover, "sku_key", "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "sku_key", "short_lines", "gap", F.coalesce("po_qty", z).alias("po_qty"),
        F.coalesce("pos", z).alias("pos"),
        (F.coalesce("po_qty", z) >= F.col("gap")).alias("covered"),
    )


def approx_distinct_counts(inv: DataFrame, lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per store (skus, orders, customers)."""
    a = inv.groupBy("store").agg(F.approx_count_distinct("sku_norm", rsd).alias("skus"))
    email = F.lower(strip_ws("email"))
    b = lines.groupBy("store").agg(
        F.approx_count_distinct("order_id", rsd).alias("orders"),
        F.approx_count_distinct(email, rsd).alias("customers"))
    j = a.join(b, "store", "full")
    return j.select("store", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                               for c in ("skus", "orders", "customers")])


def load_counts(inv: DataFrame, wh: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Distinct SKUs, distinct orders and units per source and store."""
    from shelfsync.functions.numbers import qty as _qty
    z = F.lit(0).cast("bigint")
    i = inv.groupBy("store").agg(
        F.count_distinct("sku").cast("bigint").alias("skus"),
        F.coalesce(F.sum("on_hand"), z).cast("bigint").alias("units"),
    ).select(F.lit("inventory").alias("source"), "store", "skus", z.alias("orders"), "units")
    o = raw_orders.groupBy("store").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.coalesce(F.sum(_qty("qty_ordered")), z).cast("bigint").alias("units"),
    ).select(F.lit("orders").alias("source"), "store", z.alias("skus"), "orders", "units")
    w = wh.agg(
        F.count_distinct("sku").cast("bigint").alias("skus"),
        F.coalesce(F.sum("stock_qty"), z).cast("bigint").alias("units"),
    ).select(F.lit("warehouse").alias("source"), F.lit("").alias("store"), "skus",
             z.alias("orders"), "units")
    return i.unionByName(o).unionByName(w)


def sku_spellings(source: str, df: DataFrame, column: str = "sku") -> DataFrame:
    from shelfsync.functions.text import sku_norm
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("sku")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "sku",
                    sku_norm(F.col("sku"), null_as=None).alias("sku_norm"), "rows"))


#: Registers of a distinct-count sketch as a power of two; the usual error is under 1 %.
SKETCH_BITS = 14
_COUNTED = ("customers", "orders", "skus")


def daily_activity(lines: DataFrame) -> DataFrame:
    """One row per store and day with a mergeable sketch of its customers, orders and SKUs."""
    email, sku = F.lower(strip_ws("email")), F.col("sku_norm")
    values = (F.when(email != "", email), F.col("order_id"), F.when(~sku.isin("", "nan"), sku))
    return (lines.where(F.col("created_at").isNotNull()).groupBy("store", F.to_date("created_at").alias("day"))
            .agg(*(F.hll_sketch_agg(v, SKETCH_BITS).alias(name) for v, name in zip(values, _COUNTED))))


def merged_activity(activity: DataFrame) -> DataFrame:
    """Rows of the same store and day as one; what occurs in both counts once."""
    return activity.groupBy("store", "day").agg(*(F.hll_union_agg(c).alias(c) for c in _COUNTED))


def active_in_period(activity: DataFrame, days: int) -> DataFrame:
    """Distinct customers, orders and SKUs per store in the ``days`` days up to each day."""
    if days < 1:
        raise ValueError("a period has at least one day")
    span = activity.groupBy("store").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = span.select("store", F.explode(F.sequence("first", "last")).alias("day"))
    reach = activity.join(span.select("store", "last"), "store").select(
        "store", F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), "last"))).alias("day"), *_COUNTED)
    return every.join(merged_activity(reach), ["store", "day"], "left").select(
        "store", "day", *(F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double").alias(c) for c in _COUNTED))
