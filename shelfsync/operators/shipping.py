"""Shipping orders: intake checks, carrier confirmations, pending list,
fulfilment request records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.text import dash_if_null

INTAKE_REJECT = "# Orden, Cliente y SKU son obligatorios."
PENDING, FULFILLED = "unfulfilled", "fulfilled"


def _given(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def order_intake(shipments: DataFrame) -> DataFrame:
    ok = _given("order_number") & _given("cliente") & _given("sku")
    return shipments.select(
        "order_id", ok.alias("accepted"), F.upper("sku").alias("sku_upper"),
        F.when(ok, F.lit(PENDING)).alias("intake_status"),
        F.when(~ok, F.lit(INTAKE_REJECT)).alias("reason"),
    )


def ranked_confirmations(shipments: DataFrame, confirms: DataFrame) -> DataFrame:
    """Every confirmation with the reason it does not apply (null if it applies)."""
    orders = shipments.select("order_id", F.col("status").alias("order_status"))
    c = confirms.join(orders, "order_id", "left")
    valid = _given("tracking") & (F.col("order_status") == PENDING)
    first = c.where(valid).groupBy("order_id").agg(
        F.min(F.struct("confirmed_at", "confirm_id")).getField("confirm_id").alias("winner"))
    c = c.join(first, "order_id", "left")
    reason = (
        F.when(~_given("tracking"), F.lit("missing tracking"))
        .when(F.col("order_status").isNull(), F.lit("unknown order"))
        .when(F.col("order_status") != PENDING, F.lit("order not pending"))
        .when(F.col("confirm_id") != F.col("winner"), F.lit("later duplicate"))
    )
    return c.withColumn("reason", reason)


def applied_confirmations(shipments: DataFrame, confirms: DataFrame) -> DataFrame:
    r = ranked_confirmations(shipments, confirms)
    return r.where(F.col("reason").isNull()).select(
        "order_id", "confirm_id", "tracking", "carrier", "confirmed_at")


def rejected_confirmations(shipments: DataFrame, confirms: DataFrame) -> DataFrame:
    r = ranked_confirmations(shipments, confirms)
    return r.where(F.col("reason").isNotNull()).select(
        "confirm_id", "order_id", "tracking", "carrier", "confirmed_at", "reason")


def apply_confirmations(shipments: DataFrame, applied: DataFrame) -> DataFrame:
    """Shipping orders after applying at most one confirmation per order."""
    a = applied.select("order_id", F.col("confirm_id").alias("c_id"),
                       F.col("tracking").alias("c_tracking"), F.col("carrier").alias("c_carrier"),
                       F.col("confirmed_at").alias("c_at"))
    j = shipments.join(a, "order_id", "left")
    hit = F.col("c_id").isNotNull()
    return j.select(
        "order_id",
        F.when(hit, F.lit(FULFILLED)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("c_tracking")).otherwise(F.col("tracking")).alias("tracking"),
        F.when(hit, F.col("c_carrier")).otherwise(F.col("carrier")).alias("carrier"),
        F.when(hit, F.col("c_at")).otherwise(F.col("shipped_at")).alias("shipped_at"),
        F.col("c_id").alias("confirm_id"),
    )


def confirm_shipments(shipments: DataFrame, confirms: DataFrame) -> DataFrame:
    return apply_confirmations(shipments, applied_confirmations(shipments, confirms))


def pending_shipments(shipments: DataFrame) -> DataFrame:
    p = shipments.where(F.col("status") == PENDING)
    return p.select(*[dash_if_null(c).alias(c) for c in
                      ("order_id", "order_number", "cliente", "sku", "descripcion", "location")],
                    "qty", "created_at")


def shipped_orders(shipments: DataFrame, confirms: DataFrame) -> DataFrame:
    """Orders that have shipped, once the carrier confirmations are applied."""
    after = confirm_shipments(shipments, confirms).where(F.col("status") == FULFILLED)
    shown = after.select("order_id", dash_if_null("carrier").alias("carrier"), dash_if_null("tracking").alias("tracking"),
                         F.coalesce(F.date_format("shipped_at", "yyyy-MM-dd HH:mm"), F.lit("—")).alias("shipped_at"))
    return shown.join(shipments.select("order_id", "order_number", "cliente", "sku", "qty", "location"), "order_id").select(
        "order_id", "order_number", "cliente", "sku", "qty", "carrier", "tracking", "shipped_at", "location")


def fulfilment_requests(shipments: DataFrame, confirms: DataFrame) -> DataFrame:
    """One store-platform fulfilment request per newly confirmed shipment."""
    a = applied_confirmations(shipments, confirms)
    j = a.join(shipments.select("order_id", "location", "qty"), "order_id")
    items = F.array(F.struct(F.col("qty").cast("bigint").alias("quantity")))
    body = F.struct(
        F.struct(
            F.col("location").alias("location"),
            F.col("tracking").alias("tracking_number"),
            F.col("carrier").alias("tracking_company"),
            F.lit(True).alias("notify_customer"),
            items.alias("line_items"),
        ).alias("fulfillment"))
    return j.select(
        "order_id", "location", F.col("tracking").alias("tracking_number"),
        F.col("carrier").alias("tracking_company"), F.lit(True).alias("notify_customer"),
        items.alias("line_items"), F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"),
    )
