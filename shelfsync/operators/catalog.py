"""Product catalogue and location dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_variants(feed: DataFrame) -> DataFrame:
    """One row per variant of each product (products without variants give none)."""
    v = feed.select("product_id", F.col("title").alias("product_title"), "status",
                    F.posexplode("variants").alias("pos", "v"))
    return v.select(
        "product_id", "product_title", "status",
        (F.col("pos") + 1).cast("int").alias("variant_pos"),
        F.col("v.sku").alias("sku"), F.col("v.inventory_item_id").alias("inventory_item_id"),
        F.col("v.title").alias("variant_title"), F.col("v.barcode").alias("barcode"),
    )


def variant_by_sku(variants: DataFrame) -> DataFrame:
    """First variant per exact SKU text in catalogue order (product_id, position)."""
    v = variants.where(F.col("sku").isNotNull())
    first = v.groupBy("sku").agg(
        F.min(F.struct("product_id", "variant_pos", "inventory_item_id", "variant_title"))
        .alias("f"),
        F.count(F.lit(1)).cast("bigint").alias("listings"),
    )
    return first.select("sku", "f.product_id", "f.variant_pos", "f.inventory_item_id",
                        "f.variant_title", "listings")


def active_location_names(locations: DataFrame) -> DataFrame:
    """Names of active locations. The location dimension is a small fixed table."""
    return locations.where(F.col("active")).select(F.col("name").alias("location")).distinct()


def location_ids(locations: DataFrame) -> DataFrame:
    """location name -> location_id (first id per name)."""
    return locations.groupBy(F.col("name").alias("location")).agg(
        F.min("location_id").alias("location_id"))
