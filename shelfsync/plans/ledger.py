"""Stock ledger jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import catalog, ledger as lg, orders as ords, waiting
from shelfsync.operators import purchasing as po
from shelfsync.operators.replay import replay_transfers
from shelfsync.plans.reconciliation import inventory
from shelfsync.session import run_dir
from shelfsync.sources import sinks
from shelfsync.sources.exports import canonical_orders
from shelfsync.streaming.versioned import VersionedTable
from shelfsync.sources.tables import (LOCATIONS, MOVEMENTS, ORDER_LINES, PRODUCT_FEED,
                                      PURCHASE_ORDERS, TRANSFER_LOG, read_table)

# Search text used by the default ledger search.
DEFAULT_SEARCH = "sock"


def ingest_product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue variant."""
    return catalog.product_variants(read_table(spark, folder, PRODUCT_FEED))


def variant_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """First catalogue variant and inventory item id per SKU."""
    return catalog.variant_by_sku(ingest_product_variants(spark, folder))


def _checks(spark: SparkSession, folder: str) -> DataFrame:
    return lg.movement_checks(read_table(spark, folder, MOVEMENTS),
                              ingest_product_variants(spark, folder),
                              read_table(spark, folder, LOCATIONS), inventory(spark, folder))


def valid_movements(spark: SparkSession, folder: str) -> DataFrame:
    return lg.valid_movements(_checks(spark, folder), read_table(spark, folder, LOCATIONS))


def movement_template_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Status and issues per movement; rows with issues go to a reject table."""
    checks = _checks(spark, folder)
    out = run_dir(spark, "movement_checks")
    table = sinks.write_and_read(spark, checks, f"{out}/checks")
    sinks.write_table(table.where(~F.col("valid")), f"{out}/rejected")
    return table.select("move_id", "status", "errors", "valid")


def _levels(spark: SparkSession, folder: str) -> DataFrame:
    return lg.ledger_levels(valid_movements(spark, folder))


def ledger_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger per (sku, location), written as a table."""
    out = run_dir(spark, "ledger") + "/ledger"
    return sinks.write_and_read(spark, _levels(spark, folder), out)


def ledger_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Stock report per SKU, location and month: opening, units in, units out, closing."""
    return lg.ledger_month_end(lg.movement_deltas(valid_movements(spark, folder)))


def waiting_during_stockouts(spark: SparkSession, folder: str, as_of: str = "2026-07-01") -> DataFrame:
    """Per SKU, the orders that were open while it was out of stock, and for how many hours."""
    lines = canonical_orders(read_table(spark, folder, ORDER_LINES))
    return waiting.waiting_during_stockouts(lg.movement_deltas(valid_movements(spark, folder)),
                                            ords.order_headers_first(lines), lines, as_of)


def ledger_with_opening_balance(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Ledger that starts from the platform's inventory feed, a folder of nested JSON lines."""
    return lg.with_opening_balance(_levels(spark, folder), lg.opening_balance(spark.read.text(feed)))


def ledger_table_with_tier(spark: SparkSession, folder: str) -> DataFrame:
    """One row per SKU with units by location, total and stock tier."""
    return lg.ledger_table_with_tier(_levels(spark, folder))


def ledger_at_location(spark: SparkSession, folder: str,
                       location: str | None = "Reserve Warehouse") -> DataFrame:
    """Ledger of the SKUs that have units at one location."""
    return lg.ledger_at_location(ledger_table_with_tier(spark, folder), location)


def ledger_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One-row ledger dashboard."""
    pos = read_table(spark, folder, PURCHASE_ORDERS)
    return lg.ledger_kpis(lg.ledger_table_with_tier(_levels(spark, folder)), pos,
                          po.po_receipt_status(pos))


def ledger_location_share(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger units per location and share of all units."""
    return lg.ledger_location_share(_levels(spark, folder))


def ledger_search(spark: SparkSession, folder: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Ledger rows whose SKU or description contains the search text."""
    return lg.ledger_search(lg.ledger_table_with_tier(_levels(spark, folder)), q)


def stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stockouts, low stock and open purchase orders in one alert table."""
    pos = read_table(spark, folder, PURCHASE_ORDERS)
    return lg.stock_alerts(lg.ledger_table_with_tier(_levels(spark, folder)), pos,
                           po.po_receipt_status(pos))


def _decisions(spark: SparkSession, folder: str):
    """Decisions on all transfers, and the valid movements they rest on, checked once."""
    valid = sinks.write_and_read(spark, valid_movements(spark, folder),
                                 run_dir(spark, "valid_movements") + "/movements")
    return lg.apply_transfers(valid), valid


def apply_transfers(spark: SparkSession, folder: str, transfer_log: str | None = None) -> DataFrame:
    """Transfers decided in time order; accepted ones logged once, rejected ones with reason."""
    decisions, valid = _decisions(spark, folder)
    out = run_dir(spark, "transfers")
    table = sinks.write_and_read(spark, decisions, f"{out}/decisions")
    log = VersionedTable(spark, transfer_log or f"{out}/transfer_log")
    log.merge(lg.accepted_transfers(table, valid), ["move_id"])
    sinks.write_table(table.where(~F.col("accepted")).withColumn(
        "reason", F.lit("insufficient stock at origin")), f"{out}/rejected")
    return table


def latest_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent accepted transfers."""
    decisions, valid = _decisions(spark, folder)
    return lg.latest_transfers(lg.accepted_transfers(decisions, valid))


def movement_transfer_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU and pair of locations, the transfers accepted, units each way and what is left."""
    locations = read_table(spark, folder, LOCATIONS)
    checks = lg.movement_checks(read_table(spark, folder, TRANSFER_LOG),
                                ingest_product_variants(spark, folder), locations)
    out = run_dir(spark, "transfer_chains")
    valid = sinks.write_and_read(spark, lg.valid_movements(checks, locations), f"{out}/movements")
    replayed = sinks.write_and_read(spark, replay_transfers(valid), f"{out}/decisions")
    return lg.transfer_chains(valid, replayed)


def adjust_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory adjustment request records (receipts and accepted transfers)."""
    from shelfsync.operators.adjustments import adjust_requests as build
    pos = read_table(spark, folder, PURCHASE_ORDERS)
    decisions, valid = _decisions(spark, folder)
    req = build(po.receipt_lines(pos), lg.accepted_transfers(decisions, valid),
                catalog.variant_by_sku(ingest_product_variants(spark, folder)),
                read_table(spark, folder, LOCATIONS))
    sinks.write_text_lines(req, "payload", run_dir(spark, "adjust_requests") + "/requests")
    return req
