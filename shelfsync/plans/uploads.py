"""Jobs on uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.session import run_dir
from shelfsync.sources import sinks
from shelfsync.sources.exports import canonical_inventory, canonical_warehouse
from shelfsync.sources.files import sheet_items
from shelfsync.sources.sheets import sheet_rows
from shelfsync.sources.tables import UPLOAD_FILES, read_table
from shelfsync.sources.uploads import INVENTORY, INVOICE, WAREHOUSE, read_uploads


def load_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load uploaded stock files into the canonical tables; one row per file tells what was loaded or refused.

    Writes ``inventory`` (by store) and ``warehouse``, whose rows are known by
    ``file_id`` and ``source_row``, and ``rejects`` with a reason per refused file.
    """
    return load_uploads(spark, read_table(spark, folder, UPLOAD_FILES), run_dir(spark, "uploads"))


def load_uploads(spark: SparkSession, uploads: DataFrame, out: str) -> DataFrame:
    """The same for a table of uploads, with the tables written below ``out``."""
    parsed = sinks.write_and_read(spark, read_uploads(uploads), f"{out}/parsed")
    # A row is known by its file and its place in it.
    rows = parsed.where("row_no is not null").withColumn("source_row", F.struct("file_id", F.col("row_no").alias("source_row")))
    inventory = canonical_inventory(rows.where(F.col("kind") == INVENTORY)).select("source_row.*", *_after_key(canonical_inventory(rows)))
    warehouse = canonical_warehouse(rows.where(F.col("kind") == WAREHOUSE)).select("source_row.*", *_after_key(canonical_warehouse(rows)))
    counts = (inventory.select("file_id", "sku_norm", F.col("on_hand").alias("qty"))
              .unionByName(warehouse.select("file_id", "sku_norm", F.col("stock_qty").alias("qty")))
              .groupBy("file_id").agg(F.count("*").alias("rows"), F.countDistinct("sku_norm").alias("skus"), F.sum("qty").alias("units")))
    reason = (F.when(F.col("problem").isNotNull(), F.col("problem")).when(F.col("rows") == 0, "no rows")
              .when((F.col("kind") == INVENTORY) & (F.col("units") == 0), "no stock"))
    files = sinks.write_and_read(
        spark, parsed.where("row_no is null").select("file_id", "export_file", "kind", "charset", "problem")
        .join(counts, "file_id", "left").fillna(0, ["rows", "skus", "units"]).withColumn("reason", reason), f"{out}/files")
    loaded = files.where("reason is null").select("file_id")
    sinks.write_table(inventory.join(loaded, "file_id", "left_semi"), f"{out}/inventory", "store")
    sinks.write_table(warehouse.join(loaded, "file_id", "left_semi"), f"{out}/warehouse")
    sinks.write_table(files.where("reason is not null").select("file_id", F.col("export_file").alias("file_name"), "kind", "reason"), f"{out}/rejects")
    return files.select("file_id", "charset", "rows", "skus", "units",
                        F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"))


def import_uploaded_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines of all uploaded invoice sheets, which become draft purchase orders."""
    return import_invoices(spark, read_table(spark, folder, UPLOAD_FILES), run_dir(spark, "invoices"))


def import_invoices(spark: SparkSession, uploads: DataFrame, out: str) -> DataFrame:
    """The same for a table of uploads.

    Writes ``drafts``, one purchase order per file with its lines, and
    ``without_items``, the files that give none, below ``out``. Returns one row
    per item: ``file_id``, ``item_pos``, ``sku``, ``description`` and ``qty``.
    """
    files = uploads.where(F.col("kind") == INVOICE).withColumn("file_id", F.col("file_id").cast("bigint"))
    tasks = 4 * spark.sparkContext.defaultParallelism
    rows = sinks.write_and_read(spark, sheet_rows(files.select(F.col("file_id").cast("string").alias("file"), "content")
                                                  .repartition(tasks, "file")), f"{out}/rows")
    place = F.row_number().over(Window.partitionBy("file").orderBy("row"))
    items = sinks.write_and_read(spark, sheet_items(rows).select(
        F.col("file").cast("bigint").alias("file_id"), place.alias("item_pos"), "sku", "description", "qty"), f"{out}/items")
    lines = items.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("item_pos", "sku", "description", "qty"))).alias("lines"))
    described = files.select("file_id", "file_name", "uploaded_at")
    sinks.write_table(described.join(lines, "file_id").withColumn("status", F.lit("Draft")), f"{out}/drafts")
    sinks.write_table(described.join(lines, "file_id", "left_anti"), f"{out}/without_items")
    return items


def _after_key(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c != "source_row"]
