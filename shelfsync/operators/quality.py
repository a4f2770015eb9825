"""File checks that gate loading of store exports and the warehouse master.

A file with any warning is refused: its rows are left out of the canonical
tables. Checks are one grouped aggregation per source, so they cost a single
pass over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.numbers import qty
from shelfsync.functions.text import is_blank, strip_ws

ALL_SKUS_EMPTY = "❌ All SKU values are empty"
ON_HAND_ALL_ZERO = "⚠️ On_Hand is 0 for all rows — check file"
WAREHOUSE_FILE = "warehouse_master"


def _warnings(checks: DataFrame, source: str) -> DataFrame:
    arr = F.array(
        F.when(F.col("kept") == 0, F.lit(ALL_SKUS_EMPTY)),
        F.when(F.col("on_hand_sum") == 0, F.lit(ON_HAND_ALL_ZERO)),
    )
    return checks.select(
        F.lit(source).alias("source"), F.col("file"),
        F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("warning"),
    )


def file_totals(raw: DataFrame) -> DataFrame:
    """Rows worth loading and their units per store export file (rows of one export_file value)."""
    kept = F.col("sku").isNull() | (strip_ws("sku") != F.lit(""))
    return raw.groupBy(F.col("export_file").alias("file")).agg(
        F.count_if(kept).alias("kept"),
        F.coalesce(F.sum(F.when(kept, qty("on_hand"))), F.lit(0)).alias("on_hand_sum"),
    )


def blocked_files(totals: DataFrame) -> DataFrame:
    """The files that a check refuses, from their totals."""
    return _warnings(totals, "stock_export").select("file").distinct()


def stock_export_checks(raw: DataFrame) -> DataFrame:
    """Warnings per store export file."""
    return _warnings(file_totals(raw), "stock_export")


def warehouse_checks(raw: DataFrame) -> DataFrame:
    per_file = raw.agg(
        F.lit(WAREHOUSE_FILE).alias("file"),
        F.count_if(~is_blank("sku")).alias("kept"),
        F.lit(None).cast("bigint").alias("on_hand_sum"),
    )
    return _warnings(per_file, "warehouse_master")


def export_file_checks(raw_stock: DataFrame, raw_wh: DataFrame) -> DataFrame:
    return stock_export_checks(raw_stock).unionByName(warehouse_checks(raw_wh))


def without_blocked_files(raw_stock: DataFrame, checks: DataFrame) -> DataFrame:
    """Store export rows of files that passed every check."""
    blocked = checks.where(F.col("source") == "stock_export").select(
        F.col("file").alias("export_file")).distinct()
    return raw_stock.join(blocked, "export_file", "left_anti")
