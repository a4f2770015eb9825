"""Reading the raw source tables of a data folder.

Each source is one Parquet dataset named after the table
(``<folder>/<name>.parquet``). Reading is lazy; Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOCK_EXPORT = "stock_export"
STOCK_SNAPSHOTS = "stock_snapshots"
WAREHOUSE_MASTER = "warehouse_master"
ORDER_LINES = "order_lines"
PRODUCT_FEED = "product_feed"
LOCATIONS = "locations"
PURCHASE_ORDERS = "purchase_orders"
PO_EVENTS = "po_events"
MOVEMENTS = "movements"
TRANSFER_LOG = "transfer_log"
INVOICE_LINES = "invoice_lines"
INVOICE_CELLS = "invoice_cells"
SHIPMENTS = "shipments"
SHIPMENT_CONFIRMS = "shipment_confirms"
UPLOAD_FILES = "upload_files"
INVENTORY_FEED = "inventory_feed"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
