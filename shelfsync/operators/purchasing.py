"""Purchase orders: line tables, totals, receipt outcome, arrival, ETA view,
waiting customer lines, status replay from tick events, receipts.

Per-PO figures over the nested ``lines`` array use Spark's higher-order
array functions, which work inside each row and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.labels import po_icon
from shelfsync.functions.text import first_chars, sku_key, strip_ws
from shelfsync.functions.times import iso_date

IN_TRANSIT, ARRIVED, COMPLETED, CANCELLED = "In Transit", "Arrived", "Completed", "Cancelled"
RECEIVED_STATUSES = (ARRIVED, COMPLETED)


def po_lines(pos: DataFrame) -> DataFrame:
    """One row per PO line (POs without lines keep one row with null line fields)."""
    return pos.select(
        "po_id", "brand", "supplier", "location", "status",
        iso_date("eta").alias("eta_date"),
        F.posexplode_outer("lines").alias("pos", "line"),
    ).select(
        "po_id", "brand", "supplier", "location", "status", "eta_date",
        (F.col("pos") + 1).cast("int").alias("line_pos"),
        F.col("line.sku").alias("sku"), F.col("line.descr").alias("descr"),
        F.col("line.qty").alias("qty"), F.col("line.received").alias("received"),
    )


def po_headers(pos: DataFrame) -> DataFrame:
    return pos.drop("lines")


def _arr_sum(arr: Column, f) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(f(x), F.lit(0).cast("bigint")))


def po_header_totals(pos: DataFrame) -> DataFrame:
    lines = F.coalesce(F.col("lines"), F.array())
    keys = F.filter(F.transform(lines, lambda x: sku_key(x["sku"])), lambda k: k.isNotNull())
    return pos.select(
        "po_id", "status", F.size(lines).cast("bigint").alias("lines"),
        _arr_sum(lines, lambda x: x["qty"]).alias("units"),
        _arr_sum(lines, lambda x: x["received"]).alias("received_units"),
        F.size(F.array_distinct(keys)).cast("bigint").alias("distinct_skus"),
    )


def po_receipt_status(pos: DataFrame) -> DataFrame:
    """Receipt outcome of arrived or completed POs; independent of line order."""
    lines = F.coalesce(F.col("lines"), F.array())

    def rec(x):
        return F.coalesce(x["received"], F.lit(0).cast("bigint"))

    over = F.size(F.filter(lines, lambda x: rec(x) > x["qty"])).cast("bigint")
    under = F.size(F.filter(lines, lambda x: rec(x) < x["qty"])).cast("bigint")
    r = pos.where(F.col("status").isin(*RECEIVED_STATUSES)).select(
        "po_id", over.alias("over_lines"), under.alias("under_lines"),
        _arr_sum(lines, lambda x: x["qty"]).alias("units_ordered"),
        _arr_sum(lines, lambda x: x["received"]).alias("units_received"),
    )
    status = (F.when(F.col("over_lines") > 0, "Discrepancia")
              .when(F.col("under_lines") > 0, "Parcial").otherwise("Recibido"))
    return r.select("po_id", status.alias("receipt_status"), "over_lines", "under_lines",
                    "units_ordered", "units_received")


def supplier_scorecard(pos: DataFrame) -> DataFrame:
    """Punctuality and fill rate of each supplier over its arrived and completed POs."""
    late = F.datediff(F.to_date("arrived_at"), iso_date("eta"))
    received = pos.select("po_id", F.coalesce("supplier", F.lit("—")).alias("supplier"), late.alias("late"))
    each = received.join(po_receipt_status(pos), "po_id")
    sums = each.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("pos"), F.count("late").alias("dated"),
        F.count_if(F.col("late") <= 0).alias("on_time"), F.avg("late").alias("avg_days_late"),
        F.sum("units_ordered").alias("units_ordered"), F.sum("units_received").alias("units_received"),
        F.count_if(F.col("receipt_status") == "Parcial").alias("partial"),
        F.count_if(F.col("receipt_status") == "Discrepancia").alias("discrepancies"))
    fill = F.when(F.col("units_ordered") != 0, 100.0 * F.col("units_received") / F.col("units_ordered"))
    return sums.select("supplier", "pos", "dated", "on_time", "avg_days_late", "units_ordered",
                       "units_received", fill.alias("fill_pct"), "partial", "discrepancies")


def po_auto_arrival(pos: DataFrame, as_of_ts: Column, as_of_date: Column) -> DataFrame:
    """In-transit POs whose ETA date has come become Arrived; arrival stamped once."""
    eta = iso_date("eta")
    due = (F.col("status") == IN_TRANSIT) & eta.isNotNull() & (eta <= as_of_date)
    return pos.withColumns({
        "eta_date": eta,
        "changed": due,
        "arrived_at": F.when(due & F.col("arrived_at").isNull(), as_of_ts)
                       .otherwise(F.col("arrived_at")),
        "status": F.when(due, F.lit(ARRIVED)).otherwise(F.col("status")),
    })


def po_eta_view(arrived: DataFrame, as_of_date: Column, status_filter: str = "All") -> DataFrame:
    v = arrived if status_filter == "All" else arrived.where(F.col("status") == status_filter)
    days = F.datediff(F.col("eta_date"), as_of_date)
    label = (F.when(days > 0, F.concat(days.cast("string"), F.lit("d away")))
             .when(days == 0, F.lit("Arriving today"))
             .when(days < 0, F.concat((-days).cast("string"), F.lit("d overdue")))
             .otherwise(F.lit("")))
    # Dense rank of ETA dates: the distinct dates are ranked in their own
    # (small) frame and joined back, instead of ordering every PO in one task.
    dates = v.select("eta_date").distinct()
    ranked = dates.withColumn(
        "eta_rank", F.dense_rank().over(Window.orderBy(F.col("eta_date").asc_nulls_last()))
        .cast("int"))
    out = v.join(ranked, v["eta_date"].eqNullSafe(ranked["eta_date"]), "left").drop(ranked["eta_date"])
    return out.select(
        "po_id", "brand", "eta", "location", "status", po_icon("status").alias("icon"),
        days.cast("int").alias("days"), label.alias("eta_label"),
        F.size(F.coalesce(F.col("lines"), F.array())).cast("int").alias("lines"), "eta_rank",
    )


def open_order_lines_by_key(lines: DataFrame) -> DataFrame:
    """Open order lines keyed by upper-cased stripped SKU (blank, 'nan', 'None' dropped)."""
    from shelfsync.operators.orders import open_lines
    return open_lines(lines, also_blank=("None",)).withColumn("key", sku_key("sku"))


def po_keys(pos: DataFrame) -> DataFrame:
    """Distinct SKU keys of each PO (a SKU twice in one PO counts once)."""
    return pos.select("po_id", F.explode(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("lines"), F.array()), lambda x: sku_key(x["sku"])),
        lambda k: k.isNotNull()))).alias("sku"))


def po_waiting_orders(pos: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (PO, PO key, open order line with that key), with the per-key count."""
    o = open_order_lines_by_key(lines)
    counts = o.groupBy("key").agg(F.count(F.lit(1)).cast("bigint").alias("waiting"))
    k = po_keys(pos)
    j = k.join(o, k["sku"] == o["key"]).join(counts, "key")
    return j.select(
        "po_id", k["sku"].alias("sku"), "source_row", "order_id",
        first_chars("item_name", 50).alias("item"),
        F.col("qty_ordered").try_cast("bigint").alias("qty"), "waiting",
    )


def waiting_per_line(po_items: DataFrame, lines: DataFrame) -> DataFrame:
    """Open order lines waiting for each PO line's key (counts only, no pairs)."""
    o = open_order_lines_by_key(lines)
    counts = o.groupBy("key").agg(F.count(F.lit(1)).cast("bigint").alias("waiting"))
    j = po_items.withColumn("key", sku_key("sku")).join(counts, "key", "left")
    return j.withColumn("waiting", F.coalesce("waiting", F.lit(0).cast("bigint"))).drop("key")


def receiving_checklist(pos: DataFrame) -> DataFrame:
    a = pos.where(F.col("status") == ARRIVED)
    return a.select("po_id", F.posexplode("lines").alias("pos", "line")).select(
        "po_id", (F.col("pos") + 1).cast("int").alias("line_pos"),
        F.col("line.sku").alias("sku"), F.col("line.descr").alias("descr"),
        F.col("line.qty").alias("qty_ordered"), F.lit("").alias("qty_received"),
    )


def receipt_lines(pos: DataFrame) -> DataFrame:
    """Received lines of arrived or completed POs, keyed by upper-cased stripped SKU."""
    r = pos.where(F.col("status").isin(*RECEIVED_STATUSES)).select(
        "po_id", "location", "created", F.posexplode("lines").alias("pos", "line"))
    r = r.select("po_id", "location", "created", (F.col("pos") + 1).cast("int").alias("line_pos"),
                 sku_key(F.col("line.sku")).alias("sku"), F.col("line.descr").alias("descr"),
                 F.col("line.received").alias("received"))
    return r.where(F.col("received").isNotNull() & (F.col("sku") != ""))


def apply_receipts(pos: DataFrame) -> DataFrame:
    """Ledger additions per (sku, location) from received PO lines."""
    r = receipt_lines(pos)
    last_desc = r.groupBy("sku").agg(F.max(F.when(
        F.col("descr").isNotNull(),
        F.struct("created", "po_id", "line_pos", F.col("descr").alias("v")))).alias("d"))
    per = r.groupBy("sku", "location").agg(
        F.sum("received").cast("bigint").alias("received_units"),
        F.count(F.lit(1)).cast("bigint").alias("receipt_lines"))
    return per.join(last_desc, "sku", "left").select(
        "sku", "location", "received_units", "receipt_lines",
        F.col("d").getField("v").alias("description"))


def receipt_movements(pos: DataFrame) -> DataFrame:
    """Receipt lines as movement-log rows ('recepcion' at the PO location)."""
    r = receipt_lines(pos)
    return r.select(
        F.col("created").alias("ts"), "sku", F.col("descr").alias("description"),
        F.col("received").cast("string").alias("qty"), F.lit("recepcion").alias("move_type"),
        "location", F.lit(None).cast("string").alias("to_location"),
        F.col("po_id").alias("reference"), "line_pos",
    )


# ----------------------------------------------------------- status from ticks

LEVEL_IN_TRANSIT, LEVEL_ARRIVED, LEVEL_COMPLETED = 0, 1, 2


def po_status_from_events(pos: DataFrame, events: DataFrame) -> DataFrame:
    """Replay arrived/completed ticks in (ts, event_id) order into the current status.

    The replay is a small state machine over three levels (In Transit 0,
    Arrived 1, Completed 2): a completed tick sets level 2, an arrived-only
    tick sets level 1, and a tick with neither flag steps one level down.
    So the level after any event follows from the last event with a flag
    and the number of flagless events since, which window functions give
    without any per-PO Python. Stamps are the times of the last step up
    from level 0 (arrival) and the last step into level 2 (completion).
    """
    ev = events.dropDuplicates(["event_id"]).select("po_id", "event_id", "ts", "arrived",
                                                    "completed")
    w = Window.partitionBy("po_id").orderBy("ts", "event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = F.col("completed") | F.col("arrived")
    reset_level = F.when(F.col("completed"), LEVEL_COMPLETED).when(F.col("arrived"), LEVEL_ARRIVED)
    e = ev.withColumn("idx", F.row_number().over(w)).withColumn(
        "reset", F.last(F.when(flagged, F.struct(F.col("idx").alias("i"),
                                                 reset_level.alias("lv"))), True).over(upto))
    level = F.when(F.col("reset").isNull(), F.lit(LEVEL_IN_TRANSIT)).otherwise(
        F.greatest(F.lit(0), F.col("reset.lv") - (F.col("idx") - F.col("reset.i"))))
    e = e.withColumn("level", level).withColumn(
        "prev", F.coalesce(F.lag("level").over(w), F.lit(LEVEL_IN_TRANSIT)))
    per = e.groupBy("po_id").agg(
        F.max_by("level", "idx").alias("level"),
        F.max(F.when((F.col("prev") == 0) & (F.col("level") > 0),
                     F.struct("idx", "ts"))).getField("ts").alias("arr_ts"),
        F.max(F.when((F.col("prev") < 2) & (F.col("level") == 2),
                     F.struct("idx", "ts"))).getField("ts").alias("comp_ts"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
    )
    j = pos.select("po_id", F.col("status").alias("po_status")).join(per, "po_id", "left")
    cancelled = F.col("po_status") == CANCELLED
    lv = F.coalesce(F.col("level"), F.lit(LEVEL_IN_TRANSIT))
    status = (F.when(cancelled, F.lit(CANCELLED))
              .when(lv == 2, F.lit(COMPLETED)).when(lv == 1, F.lit(ARRIVED))
              .otherwise(F.lit(IN_TRANSIT)))
    null_ts = F.lit(None).cast("timestamp")
    return j.select(
        "po_id", status.alias("status"),
        F.when(~cancelled & (lv > 0), F.col("arr_ts")).otherwise(null_ts).alias("arrived_at"),
        F.when(~cancelled & (lv == 2), F.col("comp_ts")).otherwise(null_ts).alias("completed_at"),
        F.coalesce(F.col("events"), F.lit(0).cast("bigint")).alias("events"),
    )
