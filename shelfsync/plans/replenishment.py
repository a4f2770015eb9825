"""Jobs that promise and reorder stock for open orders, over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.times import as_utc_datetime, ts_literal
from shelfsync.operators import replenishment as rp
from shelfsync.operators.sequence import number_rows
from shelfsync.plans.orders import order_lines
from shelfsync.plans.purchasing import DEFAULT_AS_OF
from shelfsync.plans.reconciliation import inventory
from shelfsync.session import run_dir
from shelfsync.sources import sinks
from shelfsync.sources.tables import PRODUCT_FEED, PURCHASE_ORDERS, read_table
from shelfsync.streaming.versioned import VersionedTable

#: Four hexadecimal digits number the brands of a day.
MOST_BRANDS = 16 ** 4


def order_promise_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stock or the incoming purchase order that covers each open order line."""
    return rp.order_promise_dates(order_lines(spark, folder), inventory(spark, folder),
                                  read_table(spark, folder, PURCHASE_ORDERS))


def drafted_orders(drafts: DataFrame, as_of) -> DataFrame:
    """Draft lines as rows of the purchase-order table, one per brand."""
    text, never = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    line = F.struct("sku", "descr", "qty", F.lit(None).cast("bigint").alias("received"))
    return drafts.groupBy("po_id", "brand").agg(F.sort_array(F.collect_list(line)).alias("lines")).select(
        "po_id", "brand", text.alias("supplier"), F.lit("").alias("eta"), text.alias("location"),
        F.lit("In Transit").alias("status"), ts_literal(as_of).alias("created"), text.alias("po_number"),
        text.alias("ship_via"), text.alias("tracking"), never.alias("arrived_at"), never.alias("completed_at"), "lines")


def reorder_purchase_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            po_table: str | None = None) -> DataFrame:
    """One purchase order per brand for units that neither stock nor orders in transit cover.

    The orders are added to the table at ``po_table``; a repeated run adds none
    twice. If an id of that day already belongs to another brand, the run is
    refused. Short SKUs that the catalogue lacks are written to a report.
    """
    out = run_dir(spark, "reorder")
    short = rp.short_skus(order_lines(spark, folder), inventory(spark, folder), read_table(spark, folder, PURCHASE_ORDERS))
    known = rp.brand_by_key(read_table(spark, folder, PRODUCT_FEED)).withColumn("listed", F.lit(True))
    short = sinks.write_and_read(spark, short.join(known, "key", "left"), f"{out}/short")
    sinks.write_table(short.where("listed is null").select(F.col("key").alias("sku"), "qty"), f"{out}/not_in_catalogue")

    brands = number_rows(short.where("listed").select("brand").distinct(), ["brand"], 0)
    if brands.count() > MOST_BRANDS:
        raise ValueError(f"more than {MOST_BRANDS} brands to order from on one day")
    day = as_utc_datetime(as_of).strftime("%Y%m%d")
    ids = brands.select(F.col("brand").alias("of"), F.format_string(f"PO-{day}-%04X", "n").alias("po_id"))
    drafts = sinks.write_and_read(
        spark, short.where("listed").join(ids, F.col("brand").eqNullSafe(F.col("of")))
        .select("po_id", "brand", F.col("key").alias("sku"), "descr", "qty"), f"{out}/drafts")

    table = VersionedTable(spark, po_table or f"{out}/purchase_orders")
    orders, present = drafted_orders(drafts, as_of), table.latest()
    if present is not None:
        taken = present.select("po_id", F.col("brand").alias("other"))
        if not orders.join(taken, "po_id").where(~F.col("brand").eqNullSafe(F.col("other"))).isEmpty():
            raise ValueError(f"purchase order ids of {day} belong to other brands")
    table.merge(orders, ["po_id"], replace=False)
    return drafts
