"""Purchase-order and invoice jobs over a folder of source tables.

Jobs that depend on "today" take an explicit ``as_of`` timestamp (UTC) and
never read the clock, so results can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.text import strip_ws
from shelfsync.functions.times import as_utc_datetime, ts_literal
from shelfsync.operators import invoices as inv_ops
from shelfsync.operators import purchasing as po
from shelfsync.operators.sequence import number_rows
from shelfsync.plans.orders import order_lines
from shelfsync.session import run_dir
from shelfsync.sources import sinks
from shelfsync.streaming.versioned import VersionedTable
from shelfsync.sources.tables import (INVOICE_CELLS, INVOICE_LINES, PO_EVENTS, PURCHASE_ORDERS,
                                      read_table)

# Default reference time of the date-dependent views.
DEFAULT_AS_OF = "2026-01-15T12:00:00+00:00"


def _pos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PURCHASE_ORDERS)


def _po_table(spark: SparkSession, folder: str, path: str | None):
    """The purchase-order table at ``path`` and its orders.

    Without a path, or at an empty one, a new table starts from the folder's purchase orders.
    """
    table = VersionedTable(spark, path or run_dir(spark, "purchase_orders") + "/purchase_orders")
    current = table.latest()
    return table, _pos(spark, folder) if current is None else current


def _as_of(as_of):
    d = as_utc_datetime(as_of)
    return ts_literal(d), F.lit(d.date())


def ingest_purchase_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """PO header and line tables; the line table is returned."""
    pos = _pos(spark, folder)
    out = run_dir(spark, "purchase_orders")
    sinks.write_table(po.po_headers(pos), f"{out}/po_headers")
    return sinks.write_and_read(spark, po.po_lines(pos), f"{out}/po_lines")


def po_header_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and unit totals of every purchase order."""
    return po.po_header_totals(_pos(spark, folder))


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Punctual arrival and received against ordered units, per supplier."""
    return po.supplier_scorecard(_pos(spark, folder))


def po_receipt_status(spark: SparkSession, folder: str) -> DataFrame:
    """Discrepancy, partial or fully received, per arrived or completed PO."""
    return po.po_receipt_status(_pos(spark, folder))


def po_auto_arrival(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                    po_table: str | None = None) -> DataFrame:
    """In-transit POs whose ETA has come, marked arrived in the PO table."""
    ts, day = _as_of(as_of)
    table, pos = _po_table(spark, folder, po_table)
    arrived = po.po_auto_arrival(pos, ts, day)
    table.merge(arrived.drop("eta_date", "changed"), ["po_id"])
    return arrived.select("po_id", "status", "arrived_at", "eta_date", "changed")


def po_eta_view(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                status_filter: str = "All") -> DataFrame:
    """POs by status filter and ETA with days to arrival, label and icon."""
    ts, day = _as_of(as_of)
    arrived = po.po_auto_arrival(_pos(spark, folder), ts, day)
    return po.po_eta_view(arrived, day, status_filter).orderBy("eta_rank", "po_id")


def po_waiting_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Open customer order lines waiting for the SKUs each PO brings."""
    return po.po_waiting_orders(_pos(spark, folder), order_lines(spark, folder))


def po_status_from_events(spark: SparkSession, folder: str,
                          po_table: str | None = None) -> DataFrame:
    """Current PO status and stamps replayed from tick events, merged into the PO table."""
    table, pos = _po_table(spark, folder, po_table)
    status = sinks.write_and_read(
        spark, po.po_status_from_events(pos, read_table(spark, folder, PO_EVENTS)),
        run_dir(spark, "po_status") + "/status")
    current = status.drop("events").dropDuplicates(["po_id"])
    table.merge(pos.drop("status", "arrived_at", "completed_at").join(current, "po_id"), ["po_id"])
    return status


def receiving_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """Checklist lines of arrived POs, also written as one header CSV per PO."""
    cl = po.receiving_checklist(_pos(spark, folder))
    out = run_dir(spark, "receiving_checklist") + "/checklists"
    sinks.write_csv(cl, out, order_by=["po_id", "line_pos"], partition_by="po_id")
    return cl


def apply_receipts(spark: SparkSession, folder: str, movement_log: str | None = None) -> DataFrame:
    """Ledger additions from received PO lines; the movement log takes each receipt line once.

    Received units are cumulative, so a later run replaces a line's earlier figure.
    """
    pos = _pos(spark, folder)
    out = run_dir(spark, "receipts")
    log = VersionedTable(spark, movement_log or f"{out}/movements")
    log.merge(po.receipt_movements(pos), ["reference", "line_pos"])
    sinks.write_table(po.po_receipt_status(pos), f"{out}/po_receipt_status")
    return po.apply_receipts(pos)


# --------------------------------------------------------------------- invoices

def invoice_text_items(spark: SparkSession, folder: str) -> DataFrame:
    """Article lines from the item section of invoice text pages."""
    return inv_ops.invoice_text_items(read_table(spark, folder, INVOICE_LINES))


def invoice_table_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows from invoice tables, columns located by header keywords."""
    return inv_ops.invoice_table_items(read_table(spark, folder, INVOICE_CELLS))


def invoice_items_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Final item list per invoice (table items win, first per SKU)."""
    return inv_ops.invoice_items_resolved(invoice_table_items(spark, folder),
                                          invoice_text_items(spark, folder))


def invoice_header_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Brand, PO or invoice number and carrier per invoice."""
    return inv_ops.invoice_header_fields(read_table(spark, folder, INVOICE_LINES))


def published_purchase_orders(headers: DataFrame, items: DataFrame, as_of,
                              start_seq: int = 1, eta: str = "",
                              location: str = "Reserve Warehouse") -> DataFrame:
    """New in-transit POs, one per invoice with a brand and at least one item."""
    d = as_utc_datetime(as_of)
    lines = items.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "item_pos", strip_ws("sku").alias("sku"), F.col("description").alias("desc"),
        "qty"))).alias("items"))
    docs = headers.where(F.col("brand") != "").join(lines, "doc_id")
    numbered = number_rows(docs, ["doc_id"], start_seq)

    def dash(c):
        return F.when(F.col(c) == "", F.lit("—")).otherwise(F.col(c))

    return numbered.select(
        F.format_string("PO-%s-%03d", F.lit(d.strftime("%Y%m%d")), F.col("n")).alias("po_id"),
        "doc_id", "brand", F.lit("—").alias("supplier"), F.lit(eta).alias("eta"),
        F.lit(location).alias("location"), F.lit("In Transit").alias("status"),
        F.lit(d.strftime("%Y-%m-%d %H:%M")).alias("created"),
        dash("po_number").alias("po_number"), dash("ship_via").alias("ship_via"),
        F.lit("—").alias("tracking"),
        F.transform("items", lambda x: F.struct(x["sku"].alias("sku"), x["desc"].alias("desc"),
                                                x["qty"].alias("qty"))).alias("skus"),
    )


def as_purchase_orders(published: DataFrame) -> DataFrame:
    """Published POs in the columns of the purchase-order table, with the invoice's ``doc_id``."""
    lines = F.transform("skus", lambda x: F.struct(
        x["sku"].alias("sku"), x["desc"].alias("descr"), x["qty"].alias("qty"),
        F.lit(None).cast("bigint").alias("received")))
    never = F.lit(None).cast("timestamp")
    return published.select(
        "po_id", "doc_id", "brand", "supplier", "eta", "location", "status",
        F.to_timestamp("created", "yyyy-MM-dd HH:mm").alias("created"), "po_number", "ship_via",
        "tracking", never.alias("arrived_at"), never.alias("completed_at"), lines.alias("lines"))


def publish_purchase_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            start_seq: int = 1, eta: str = "",
                            location: str = "Reserve Warehouse",
                            po_table: str | None = None) -> DataFrame:
    """Publish POs from invoices; add them to the PO table, report skipped invoices.

    A repeated run adds nothing. If the table already gives one of the ids to
    another invoice, the run is refused: ``start_seq`` must follow the day's last number.
    """
    headers = invoice_header_fields(spark, folder)
    items = invoice_items_resolved(spark, folder)
    pos = published_purchase_orders(headers, items, as_of, start_seq, eta, location)
    out = run_dir(spark, "publish")
    table = VersionedTable(spark, po_table or f"{out}/purchase_orders")
    published = sinks.write_and_read(spark, pos, f"{out}/published")
    known = table.latest()
    if known is not None:
        taken = known.select("po_id", F.col("doc_id").alias("other") if "doc_id" in known.columns
                             else F.lit(None).cast("bigint").alias("other"))
        clash = published.join(taken, "po_id").where(~F.col("doc_id").eqNullSafe(F.col("other")))
        if not clash.isEmpty():
            raise ValueError(f"purchase order ids from number {start_seq} on are taken")
    table.merge(as_purchase_orders(published), ["po_id"], replace=False)
    skipped = headers.join(published.select("doc_id"), "doc_id", "left_anti").join(
        items.groupBy("doc_id").count(), "doc_id", "left").select(
        "doc_id", F.when(F.col("brand") == "", "no brand").otherwise("no items").alias("reason"))
    sinks.write_table(skipped, f"{out}/skipped")
    return published


def invoice_to_purchase_order(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              start_seq: int = 1) -> DataFrame:
    """Whole invoice job: publish POs and count open order lines per PO line."""
    published = publish_purchase_orders(spark, folder, as_of, start_seq)
    items = published.select("po_id", "doc_id", F.posexplode("skus").alias("p", "s")).select(
        "po_id", "doc_id", (F.col("p") + 1).cast("int").alias("line_pos"),
        F.col("s.sku").alias("sku"), F.col("s.qty").alias("qty"))
    view = po.waiting_per_line(items, order_lines(spark, folder))
    out = run_dir(spark, "invoice_po_waiting")
    return sinks.write_and_read(spark, view, f"{out}/waiting")
