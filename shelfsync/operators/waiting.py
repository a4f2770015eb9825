"""Hours in which customers waited for a SKU that was out of stock.

No order is joined with the stockouts it overlaps. Instead the hours that a
SKU has been out of stock up to any moment are kept as a running total; what
an order waited is that total at its end minus the total at its start. The
work grows with orders and movements, not with their overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.text import sku_key
from shelfsync.functions.times import ts_literal

#: Microseconds in a slice of time. A SKU's rows are spread over its slices.
SLICE = 3_600_000_000
_HOUR = 3.6e9


def running_totals(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` summed over the SKU's rows up to the same moment ``t``.

    Totals of whole slices are summed first, then the rows within each slice,
    so that a best-selling SKU isn't one task.
    """
    rows = rows.withColumn("slice", F.floor(F.col("t") / SLICE))
    by = ["sku_key", "slice"]
    before = Window.partitionBy("sku_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = rows.groupBy(*by).agg(*(F.sum(c).alias(c) for c in columns)).select(
        *by, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns))
    within = Window.partitionBy(*by).orderBy("t")
    return (rows.join(opening, by).select("*", *(F.sum(c).over(within).alias(f"{c}_within") for c in columns))
            .select(*(c for c in rows.columns if c not in (*columns, "slice")), *columns,
                    *((F.col(f"{c}_before") + F.col(f"{c}_within")).alias(f"{c}_total") for c in columns)))


def stock_turns(deltas: DataFrame) -> DataFrame:
    """The moments ``t`` at which a SKU runs out of stock (``turn`` 1) or is back (-1).

    ``deltas`` has sku_key, t (microseconds) and delta. A SKU is out of stock
    while its units are 0 or less, but not before its first movement.
    """
    moments = deltas.groupBy("sku_key", "t").agg(F.sum("delta").alias("delta"), F.lit(1).alias("moment"))
    after = F.col("delta_total") <= 0
    before = (F.col("moment_total") > 1) & (F.col("delta_total") - F.col("delta") <= 0)
    return (running_totals(moments, ["delta", "moment"])
            .select("sku_key", "t", (after.cast("long") - before.cast("long")).alias("turn")).where("turn <> 0"))


def waiting_during_stockouts(deltas: DataFrame, headers: DataFrame, lines: DataFrame, as_of: str) -> DataFrame:
    """Per SKU, the orders that waited while it was out of stock, their hours of waiting and all hours without stock.

    ``deltas`` are signed stock changes (sku, ts, delta), ``headers`` one row
    per order and ``lines`` its lines. An order waits from its creation until
    it is fulfilled or cancelled; nothing after ``as_of`` counts.
    """
    end = F.unix_micros(ts_literal(as_of))
    turns = stock_turns(deltas.select(sku_key("sku").alias("sku_key"), F.unix_micros("ts").alias("t"), "delta")
                        .where(F.col("t") <= end)).withColumn("turn_t", F.col("turn") * F.col("t"))
    waits = headers.select("order_id", F.unix_micros("created_at").alias("start"),
                           F.least(F.unix_micros("fulfilled_at"), F.unix_micros("cancelled_at"), end).alias("stop")).where("stop > start")
    asked = lines.select("order_id", sku_key("sku").alias("sku_key")).distinct().join(waits, "order_id")
    ends = asked.select("sku_key", "order_id", F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(-1).alias("sign")), F.struct(F.col("stop").alias("t"), F.lit(1).alias("sign")))).alias("e"))
    points = turns.unionByName(ends.select("sku_key", "order_id", "e.t", "e.sign", F.lit(0).cast("long").alias("turn"),
                                           F.lit(0).cast("long").alias("turn_t")), allowMissingColumns=True)
    out_so_far = F.col("t") * F.col("turn_total") - F.col("turn_t_total")
    waited = (running_totals(points, ["turn", "turn_t"]).where("sign is not null")
              .groupBy("sku_key", "order_id").agg(F.sum(F.col("sign") * out_so_far).alias("micros")).where("micros > 0")
              .groupBy("sku_key").agg(F.count("*").alias("orders"), F.sum(F.col("micros") / _HOUR).alias("waiting_hours")))
    without = turns.groupBy("sku_key").agg(((end * F.sum("turn") - F.sum("turn_t")) / _HOUR).alias("stockout_hours"))
    return waited.join(without, "sku_key").select("sku_key", "orders", "waiting_hours", "stockout_hours")
