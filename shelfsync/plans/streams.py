"""Streaming jobs over a folder of source tables.

The source table is read with ``readStream`` (Parquet file source, a bounded
amount of data per micro-batch) and processed with ``availableNow`` so the
call returns once everything that has arrived is applied; in production the
same jobs run with a processing-time trigger over a landing folder.

``out`` holds a job's tables and progress. A stopped job that gets the same
folder again goes on where it was; without it, a job begins anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.operators import catalog
from shelfsync.plans.reconciliation import inventory, loadable_warehouse
from shelfsync.session import run_dir
from shelfsync.sources.tables import (LOCATIONS, MOVEMENTS, ORDER_LINES, PO_EVENTS, PRODUCT_FEED,
                                      PURCHASE_ORDERS, SHIPMENT_CONFIRMS, SHIPMENTS, STOCK_SNAPSHOTS,
                                      read_table, table_path)
from shelfsync.streaming import jobs, reconciliation


def read_stream(spark: SparkSession, path: str, batch_bytes: int = 512 << 20) -> DataFrame:
    """Stream the Parquet files at ``path``, about ``batch_bytes`` of them per micro-batch.

    Each batch has a fixed cost and merges into tables that grow, so files are
    counted by size: many small ones that wait together are applied at once.

    ``path`` may be a folder of files or one file; a single file is given to
    the file source as a one-name glob, since the source lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if not any(ch in path for ch in "*?[{") and not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p) \
        .isDirectory()


def stream_movements_to_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ledger kept current from the movement log read as a stream."""
    out = out or run_dir(spark, "stream_ledger")
    src = read_stream(spark, table_path(folder, MOVEMENTS))
    jobs.movements_to_ledger(
        src, catalog.product_variants(read_table(spark, folder, PRODUCT_FEED)),
        read_table(spark, folder, LOCATIONS), inventory(spark, folder), out).wait()
    return jobs.ledger_from_stream(spark, out)


def stream_order_lines_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Order headers (each order once) kept current from streamed order lines."""
    out = out or run_dir(spark, "stream_orders")
    jobs.order_lines_to_headers(read_stream(spark, table_path(folder, ORDER_LINES)), out).wait()
    return jobs.headers_from_stream(spark, out)


def stream_po_status(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current purchase-order status kept from streamed status ticks."""
    out = out or run_dir(spark, "stream_po_status")
    pos = read_table(spark, folder, PURCHASE_ORDERS)
    jobs.po_status_stream(read_stream(spark, table_path(folder, PO_EVENTS)), pos, out).wait()
    return jobs.status_from_stream(spark, pos, out)


def stream_shipment_confirms(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Shipping orders kept current from streamed carrier confirmations."""
    out = out or run_dir(spark, "stream_confirms")
    ships = read_table(spark, folder, SHIPMENTS)
    jobs.shipment_confirms_stream(
        read_stream(spark, table_path(folder, SHIPMENT_CONFIRMS)), ships, out).wait()
    return jobs.shipments_from_stream(spark, ships, out)


def stream_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Class of every SKU in stores and warehouse, kept current from streamed store exports."""
    out = out or run_dir(spark, "stream_reconciliation")
    wh = loadable_warehouse(spark, folder)
    reconciliation.exports_to_reconciliation(read_stream(spark, table_path(folder, STOCK_SNAPSHOTS)), wh, out).wait()
    return reconciliation.reconciliation_from_stream(spark, wh, out)
