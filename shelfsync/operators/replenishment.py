"""Promising stock and incoming purchase orders to open order lines, and ordering what is short.

Lines of a SKU queue first come, first served. The running totals of a queue are
summed per day first and within each day second, so the queue of a best-selling
SKU is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.text import sku_key
from shelfsync.operators.purchasing import IN_TRANSIT, open_order_lines_by_key, po_lines

#: Rows without a date queue behind all days, this many source rows to a part.
UNDATED_PART = 100_000
#: Units of a queue that share one join key, and the most such cells that a queue is cut into.
CELL_UNITS, CELLS = 64, 100_000
_AFTER_ALL_DAYS = 1 << 40


def _units(c: str) -> Column:
    """Whole units, truncated; missing, negative and unreadable ones count as 0."""
    zero = F.lit(0).cast("bigint")
    return F.greatest(zero, F.coalesce(F.col(c).try_cast("bigint"), zero))


def running_total(rows: DataFrame, part: Column, order: list[Column], value: str, total: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` over a row and all before it with the same ``key``.

    ``part`` is a number that never falls along ``order``; each part is summed on its own.
    """
    rows = rows.withColumn("part", part)
    parts = rows.groupBy("key", "part").agg(F.sum(value).alias("units"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("key", "part", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("key", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("within", F.sum(value).over(within)).join(before, ["key", "part"])
            .withColumn(total, F.col("before") + F.col("within")).drop("part", "before", "within"))


def open_demand(lines: DataFrame) -> DataFrame:
    """Open order lines with their SKU key and whole units."""
    return open_order_lines_by_key(lines).select(
        "source_row", "order_id", "key", "created_at", _units("qty_ordered").alias("qty"))


def available_by_key(inv: DataFrame) -> DataFrame:
    """Units available per SKU key in all stores, at least 0."""
    return inv.where(F.col("sku").isNotNull()).groupBy(sku_key("sku").alias("key")).agg(
        F.greatest(F.sum("available"), F.lit(0)).cast("bigint").alias("stock"))


def incoming_by_key(pos: DataFrame) -> DataFrame:
    """Units of each SKU key on each purchase order in transit."""
    lines = po_lines(pos).where((F.col("status") == IN_TRANSIT) & F.col("sku").isNotNull())
    return lines.groupBy(sku_key("sku").alias("key"), "po_id", "eta_date").agg(F.sum(_units("qty")).alias("units"))


def order_promise_dates(lines: DataFrame, inv: DataFrame, pos: DataFrame) -> DataFrame:
    """What covers each open order line: stock, the first purchase order that reaches it, or nothing.

    Lines queue by creation time, those without one last. ``need`` counts the
    units of a line and of all before it, so no unit is promised twice.
    """
    undated = F.lit(_AFTER_ALL_DAYS) + F.floor(F.col("source_row") / UNDATED_PART)
    queue = running_total(open_demand(lines), F.coalesce(F.unix_date(F.to_date("created_at")).cast("bigint"), undated),
                          [F.col("created_at").asc_nulls_last(), F.col("source_row")], "qty", "need")
    queue = queue.join(available_by_key(inv), "key", "left").withColumn("stock", F.coalesce("stock", F.lit(0).cast("bigint")))

    # Each purchase order covers the needs above ``low`` up to ``high``; both sides meet in cells of the queue.
    waiting = queue.where("need > stock").groupBy("key").agg(F.max("need").alias("last"), F.first("stock").alias("stock"))
    waiting = waiting.withColumn("width", F.greatest(F.lit(CELL_UNITS), F.ceil(F.col("last") / CELLS)))
    supply = running_total(incoming_by_key(pos).where("units > 0"),
                           F.coalesce(F.unix_date("eta_date").cast("bigint"), F.lit(_AFTER_ALL_DAYS)),
                           [F.col("eta_date").asc_nulls_last(), F.col("po_id")], "units", "reach")
    supply = (supply.join(waiting, "key").withColumn("high", F.col("stock") + F.col("reach"))
              .withColumn("low", F.col("high") - F.col("units")).where("low < last")
              .withColumn("cell", F.explode(F.expr("sequence((low + 1) div width, least(high, last) div width)")))
              .select("key", "cell", "low", "high", "po_id", "eta_date"))
    queue = (queue.join(waiting.select("key", "width"), "key", "left")
             .withColumn("cell", F.expr(f"need div coalesce(width, {CELL_UNITS})")).alias("q"))
    reached = F.expr("q.key = s.key and q.cell = s.cell and q.need > s.low and q.need <= s.high and q.need > q.stock")
    cover = F.when(F.expr("need <= stock"), "stock").when(F.col("high").isNotNull(), "po").otherwise("none")
    return queue.join(supply.alias("s"), reached, "left").select(
        "source_row", "order_id", F.col("q.key").alias("sku"), "qty", "need", cover.alias("cover"), "po_id", "eta_date")


def short_skus(lines: DataFrame, inv: DataFrame, pos: DataFrame) -> DataFrame:
    """Units per SKU key that open lines need beyond stock and purchase orders in transit."""
    wanted = open_demand(lines).groupBy("key").agg(F.sum("qty").alias("wanted"))
    coming = incoming_by_key(pos).groupBy("key").agg(F.sum("units").alias("coming"))
    short = F.col("wanted") - F.coalesce("stock", F.lit(0)) - F.coalesce("coming", F.lit(0))
    return (wanted.join(available_by_key(inv), "key", "left").join(coming, "key", "left")
            .select("key", short.cast("bigint").alias("qty")).where("qty > 0"))


def brand_by_key(feed: DataFrame) -> DataFrame:
    """Vendor and title of the first catalogue variant with each SKU key."""
    variants = feed.select("product_id", "vendor", "title", F.posexplode("variants").alias("pos", "variant"))
    first = variants.withColumn("key", sku_key("variant.sku")).where("key is not null").groupBy("key").agg(
        F.min(F.struct("product_id", "pos", "vendor", "title")).alias("v"))
    return first.select("key", F.col("v.vendor").alias("brand"), F.col("v.title").alias("descr"))
