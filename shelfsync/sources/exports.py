"""Typed canonical tables from raw store, warehouse and order exports.

Every function here is a lazy ``DataFrame -> DataFrame`` projection: rows are
filtered and columns coerced with built-in expressions, so the scan keeps
column pruning and filter pushdown, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.labels import variant_label
from shelfsync.functions.numbers import number, qty
from shelfsync.functions.text import is_blank, sku_norm, strip_ws
from shelfsync.functions.times import offset_timestamp

INVENTORY_QTY_COLUMNS = ("incoming", "unavailable", "committed", "available", "on_hand")
ORDER_TIME_COLUMNS = ("created_at", "paid_at", "fulfilled_at", "cancelled_at")
ORDER_NUMBER_COLUMNS = ("qty_ordered", "unit_price", "subtotal", "total")
ORDER_STATUS_COLUMNS = ("financial_status", "fulfillment_status", "line_fulfillment")

# Columns an order export must have before it can be loaded.
ORDER_REQUIRED = ("order_id", "fulfillment_status", "created_at", "sku", "qty_ordered")
# Columns a warehouse master must have before it can be loaded.
WAREHOUSE_REQUIRED = ("sku", "stock_qty")
# Columns a store inventory export must have before it can be loaded.
INVENTORY_REQUIRED = ("sku", "location")


class MissingColumnsError(ValueError):
    """A source file lacks columns the job needs; the file is refused."""


def require_columns(df: DataFrame, required, source: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source}: missing column(s) {', '.join(missing)}")


def _col_or_null(df: DataFrame, name: str, dtype: str = "string"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def inventory_rows(raw: DataFrame) -> DataFrame:
    """Store export rows worth loading: SKU not blank (null SKU rows are kept)."""
    return raw.where(F.col("sku").isNull() | (strip_ws("sku") != F.lit("")))


def canonical_inventory(raw: DataFrame) -> DataFrame:
    """Typed inventory rows: quantities as whole numbers, variant label, SKU key.

    Keeps the raw option, file and time columns so that later views can use
    them; Catalyst drops whatever a query does not read.
    """
    require_columns(raw, INVENTORY_REQUIRED, "stock export")
    rows = inventory_rows(raw)
    cols = [
        F.col("source_row"), F.col("store"), F.col("sku"),
        sku_norm("sku").alias("sku_norm"),
        F.col("title"),
        variant_label("option1_value", "option2_value", "option3_value").alias("variant"),
        F.col("location"),
    ] + [
        (qty(F.col(c)) if c in raw.columns else F.lit(0).cast("bigint")).alias(c)
        for c in INVENTORY_QTY_COLUMNS
    ] + [
        _col_or_null(raw, c).alias(c)
        for c in ("option1_name", "option1_value", "option2_name", "option2_value",
                  "option3_name", "option3_value", "handle", "bin_name", "export_file")
    ] + [_col_or_null(raw, "exported_at", "timestamp").alias("exported_at")]
    return rows.select(*cols)


INVENTORY_COLUMNS = ("source_row", "store", "sku", "sku_norm", "title", "variant", "location",
                     "incoming", "unavailable", "committed", "available", "on_hand")


def canonical_warehouse(raw: DataFrame) -> DataFrame:
    """Typed warehouse rows: SKU present and not blank, stock as whole number."""
    require_columns(raw, WAREHOUSE_REQUIRED, "warehouse master")
    rows = raw.where(~is_blank("sku"))
    return rows.select(
        "source_row", "sku", sku_norm("sku").alias("sku_norm"),
        _col_or_null(raw, "upc").alias("upc"),
        _col_or_null(raw, "wh_bin").alias("wh_bin"),
        qty("stock_qty").alias("stock_qty"),
        *[_col_or_null(raw, c).alias(c)
          for c in ("brand", "product_type", "description", "gender", "color", "size")],
    )


def canonical_orders(raw: DataFrame) -> DataFrame:
    """Typed order lines: parsed stamps, numbers, normalised statuses and SKU.

    Order-level fields are not carried forward to an order's later lines.
    """
    require_columns(raw, ORDER_REQUIRED, "order export")
    clean_sku = F.coalesce(strip_ws("sku"), F.lit("nan"))
    cols = [F.col("source_row"), F.col("store"), F.col("order_id"),
            _col_or_null(raw, "email").alias("email")]
    cols += [F.lower(strip_ws(F.coalesce(_col_or_null(raw, c), F.lit("")))).alias(c)
             for c in ORDER_STATUS_COLUMNS]
    cols += [offset_timestamp(_col_or_null(raw, c)).alias(c) for c in ORDER_TIME_COLUMNS]
    cols += [_col_or_null(raw, "item_name").alias("item_name"),
             clean_sku.alias("sku"), sku_norm(clean_sku).alias("sku_norm")]
    cols += [number(_col_or_null(raw, c)).alias(c) for c in ORDER_NUMBER_COLUMNS]
    return raw.select(*cols)


ORDER_COLUMNS = ("source_row", "store", "order_id", "email", "financial_status",
                 "fulfillment_status", "line_fulfillment", "created_at", "paid_at",
                 "fulfilled_at", "cancelled_at", "item_name", "sku", "sku_norm",
                 "qty_ordered", "unit_price", "subtotal", "total")
