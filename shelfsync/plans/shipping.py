"""Shipping jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import shipping as sh
from shelfsync.session import run_dir
from shelfsync.sources import sinks
from shelfsync.sources.tables import SHIPMENT_CONFIRMS, SHIPMENTS, read_table


def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, SHIPMENTS), read_table(spark, folder, SHIPMENT_CONFIRMS)


def order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Accept shipping orders with order number, client and SKU; write both outcomes."""
    intake = sh.order_intake(read_table(spark, folder, SHIPMENTS))
    out = run_dir(spark, "order_intake")
    sinks.write_table(intake.where(F.col("accepted")), f"{out}/accepted")
    sinks.write_table(intake.where(~F.col("accepted")), f"{out}/rejected")
    return intake


def confirm_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply carrier confirmations; write the updated orders and the rejects."""
    ships, confirms = _tables(spark, folder)
    out = run_dir(spark, "confirm_shipments")
    sinks.write_table(sh.rejected_confirmations(ships, confirms), f"{out}/rejected")
    return sinks.write_and_read(spark, sh.confirm_shipments(ships, confirms), f"{out}/shipments")


def pending_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping orders still waiting to ship."""
    return sh.pending_shipments(read_table(spark, folder, SHIPMENTS))


def shipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped orders with carrier, tracking number and shipping time."""
    return sh.shipped_orders(*_tables(spark, folder))


def fulfilment_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfilment request records for newly confirmed shipments, as JSON lines."""
    ships, confirms = _tables(spark, folder)
    req = sh.fulfilment_requests(ships, confirms)
    sinks.write_text_lines(req, "payload", run_dir(spark, "fulfilment_requests") + "/requests")
    return req
