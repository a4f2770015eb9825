"""Order jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import orders as ords
from shelfsync.operators.purchasing import po_lines
from shelfsync.plans.reconciliation import inventory
from shelfsync.session import run_dir
from shelfsync.sources import sinks
from shelfsync.sources.exports import ORDER_COLUMNS, canonical_orders
from shelfsync.sources.tables import ORDER_LINES, PURCHASE_ORDERS, read_table
from shelfsync.streaming.versioned import VersionedTable


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_orders(read_table(spark, folder, ORDER_LINES))


def ingest_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical order lines, written partitioned by store.

    A file without the required columns is refused with an error before any
    job runs.
    """
    out = run_dir(spark, "order_lines") + "/order_lines"
    lines = sinks.write_and_read(spark, order_lines(spark, folder), out, "store")
    return lines.select(*ORDER_COLUMNS)


def order_headers_first(spark: SparkSession, folder: str) -> DataFrame:
    """One header per order from its first exported line."""
    return ords.order_headers_first(order_lines(spark, folder))


def orders_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts by status and processing-time statistics."""
    return ords.orders_summary(ords.order_headers_first(order_lines(spark, folder)))


def processing_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of processing hours per store."""
    return ords.processing_hours_quantiles(ords.order_headers_first(order_lines(spark, folder)))


def fulfillability(spark: SparkSession, folder: str) -> DataFrame:
    """Each open order line against available plus incoming stock of its SKU."""
    f = ords.fulfillability(order_lines(spark, folder), inventory(spark, folder))
    return f.orderBy("can_fulfill", "source_row")


def unfilled_demand_with_po_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Unfillable open demand per SKU against in-transit purchase-order quantities."""
    f = ords.fulfillability(order_lines(spark, folder), inventory(spark, folder))
    pl = po_lines(read_table(spark, folder, PURCHASE_ORDERS))
    return ords.unfilled_demand_with_po_cover(f, pl).orderBy(F.col("gap").desc(), "sku_key")


def active_customers(spark: SparkSession, folder: str, days: int = 30, summary: str | None = None) -> DataFrame:
    """Customers, orders and SKUs active in the ``days`` days up to each day, per store, within 5 % of the exact counts.

    ``summary`` is the folder of a table of sketches per store and day, to
    which the order lines are added. Any period is answered from it alone
    with ``operators.orders.active_in_period``.
    """
    table = VersionedTable(spark, summary or run_dir(spark, "activity"), buckets=8)
    return ords.active_in_period(table.update(
        ords.daily_activity(order_lines(spark, folder)), ["store", "day"],
        lambda old, new: new if old is None else ords.merged_activity(old.unionByName(new))), days)
