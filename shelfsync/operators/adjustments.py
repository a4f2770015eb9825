"""Inventory-adjustment request records for the store platform.

One record per received PO line and two per accepted transfer (out of the
origin, into the destination). Records are JSON text; sending them is left
to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.operators.catalog import location_ids


def adjust_requests(receipts: DataFrame, accepted: DataFrame, variants_by_sku: DataFrame,
                    locations: DataFrame) -> DataFrame:
    r = receipts.select(
        F.col("po_id").alias("ref"), F.col("line_pos").alias("seq"), "sku", "location",
        F.col("received").cast("bigint").alias("available_adjustment"),
        F.lit("received").alias("reason"))
    legs = F.array(
        F.struct(F.lit(1).alias("seq"), F.col("origin").alias("location"),
                 (-F.col("qty")).alias("adj"), F.lit("movement_created").alias("reason")),
        F.struct(F.lit(2).alias("seq"), F.col("destination").alias("location"),
                 F.col("qty").alias("adj"), F.lit("movement_received").alias("reason")))
    t = accepted.select(F.col("move_id").cast("string").alias("ref"), "sku",
                        F.explode(legs).alias("l")).select(
        "ref", F.col("l.seq").cast("int").alias("seq"), "sku", F.col("l.location").alias("location"),
        F.col("l.adj").cast("bigint").alias("available_adjustment"), F.col("l.reason").alias("reason"))
    rows = r.unionByName(t)
    ids = variants_by_sku.select("sku", "inventory_item_id")
    # The location dimension is a small fixed table, so it is broadcast.
    locs = F.broadcast(location_ids(locations))
    j = rows.join(ids, "sku", "left").join(locs, "location", "left")
    body = F.struct(F.struct(
        F.col("inventory_item_id"), F.col("location_id"), F.col("available_adjustment"),
        F.col("reason")).alias("inventory_level"))
    return j.select("ref", "seq", "sku", "location", "available_adjustment", "reason",
                    "inventory_item_id", "location_id",
                    F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))
