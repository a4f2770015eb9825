"""Structured Streaming jobs that keep tables current from arriving rows.

Each job reads a streaming DataFrame, drops rows delivered twice, and applies
every micro-batch with ``foreachBatch`` to versioned Parquet tables
(``streaming.versioned``). The ids that have come are such a table too.
Progress and table versions are all keyed by the batch id, so stopping and
restarting at any point gives the same final tables, and a batch is never
applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsync.operators import ledger as lg
from shelfsync.operators import orders as ords
from shelfsync.operators import purchasing as po
from shelfsync.operators import shipping as sh
from shelfsync.sources.exports import canonical_orders
from shelfsync.streaming.versioned import AppendLog, VersionedTable


@dataclass
class StreamRun:
    """A started streaming query and the folder holding its tables."""
    query: StreamingQuery
    out: str

    def wait(self) -> "StreamRun":
        self.query.awaitTermination()
        if self.query.exception() is not None:
            raise self.query.exception()
        return self


def start_batches(stream: DataFrame, fn, out: str, available_now: bool = True) -> StreamRun:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", f"{out}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return StreamRun(w.start(), out)


def _with(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.unionByName(new)


def each_once(apply: Callable[[DataFrame, int], None], key: str, spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """``apply`` for batches of which only rows with a new ``key`` count.

    The keys are kept in a table below ``out``. As state of the stream they
    would fill the executors' memory, and Spark would plan all work on a batch
    without adapting it to the batch's size. ``arrived`` below ``out`` holds
    the new rows of every batch, so that its steps don't look for them again.
    """
    seen = VersionedTable(spark, f"{out}/seen")
    arrived = AppendLog(spark, f"{out}/arrived")

    def apply_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates([key])
        earlier = seen.state_before(batch_id)
        if earlier is not None:
            earlier = earlier.select(F.col(key).alias("_seen"))
            new = new.join(earlier, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")
        new = arrived.append(new, batch_id)
        seen.update(new.select(key), [key], _with, batch_id)
        apply(new, batch_id)

    return apply_new


# ------------------------------------------------------------ movements ledger

def movements_to_ledger(stream: DataFrame, variants: DataFrame, locations: DataFrame,
                        inv: DataFrame, out: str, available_now: bool = True) -> StreamRun:
    """Keep the stock ledger current from a stream of movement rows."""
    spark = stream.sparkSession
    levels = VersionedTable(spark, f"{out}/ledger")
    descs = VersionedTable(spark, f"{out}/descriptions")
    rejects = AppendLog(spark, f"{out}/rejected")

    def apply(batch: DataFrame, batch_id: int) -> None:
        checks = lg.movement_checks(batch, variants, locations, inv).persist()
        valid = lg.valid_movements(checks, locations).persist()
        rejects.append(checks.join(valid.select("move_id"), "move_id", "left_anti")
                       .select("move_id", "status", "errors"), batch_id)
        delta = lg.movement_deltas(valid).groupBy("sku", "location").agg(
            F.sum("delta").cast("bigint").alias("on_hand"),
            F.count(F.lit(1)).cast("bigint").alias("moves"))
        levels.update(delta, ["sku"], lambda old, new: _with(old, new).groupBy("sku", "location").agg(
            F.sum("on_hand").cast("bigint").alias("on_hand"),
            F.sum("moves").cast("bigint").alias("moves")), batch_id)
        d = valid.where(F.col("description").isNotNull()).select(
            "sku", F.struct("ts", "move_id", "description").alias("d"))
        descs.update(d, ["sku"], lambda old, new: _with(old, new).groupBy("sku").agg(F.max("d").alias("d")), batch_id)
        checks.unpersist()
        valid.unpersist()

    return start_batches(stream, each_once(apply, "move_id", spark, out), out, available_now)


def ledger_from_stream(spark: SparkSession, out: str) -> DataFrame:
    levels = VersionedTable(spark, f"{out}/ledger").latest()
    descs = VersionedTable(spark, f"{out}/descriptions").latest()
    if levels is None:
        return spark.createDataFrame([], "sku string, location string, on_hand bigint, "
                                         "moves bigint, description string")
    d = descs.select("sku", F.col("d.description").alias("description"))
    return levels.join(d, "sku", "left").select("sku", "location", "on_hand", "moves",
                                                "description")


# -------------------------------------------------------------- order headers

def order_lines_to_headers(stream: DataFrame, out: str, available_now: bool = True) -> StreamRun:
    """Append canonical lines of every batch and each order's header exactly once."""
    spark = stream.sparkSession
    lines = AppendLog(spark, f"{out}/order_lines")
    headers = VersionedTable(spark, f"{out}/order_headers")

    def apply(batch: DataFrame, batch_id: int) -> None:
        canon = canonical_orders(batch)
        lines.append(canon, batch_id)
        headers.merge(ords.order_headers_first(canon), ["order_id"], replace=False, batch_id=batch_id)

    return start_batches(stream, apply, out, available_now)


def headers_from_stream(spark: SparkSession, out: str) -> DataFrame:
    h = VersionedTable(spark, f"{out}/order_headers").latest()
    cols = list(ords.HEADER_COLUMNS)
    return h.select(*cols) if h is not None else spark.createDataFrame([], _HEADER_SCHEMA)


_HEADER_SCHEMA = ("order_id string, store string, source_row bigint, email string, "
                  "financial_status string, fulfillment_status string, created_at timestamp, "
                  "fulfilled_at timestamp, cancelled_at timestamp, total double")


# ------------------------------------------------------------------ PO status

def po_status_stream(stream: DataFrame, pos: DataFrame, out: str,
                     available_now: bool = True) -> StreamRun:
    """Keep current PO status from status ticks arriving late or twice."""
    spark = stream.sparkSession
    events = VersionedTable(spark, f"{out}/events")
    status = VersionedTable(spark, f"{out}/status")
    cols = ["event_id", "po_id", "ts", "arrived", "completed"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*cols)
        history = events.update(new, ["po_id"], _with, batch_id)
        # The first batch also gives the orders without ticks.
        touched = (pos if status.state_before(batch_id) is None else new).select("po_id").distinct()
        fresh = po.po_status_from_events(pos.join(touched, "po_id", "left_semi"),
                                         history.join(touched, "po_id", "left_semi"))
        status.merge(fresh, ["po_id"], batch_id=batch_id)

    return start_batches(stream, each_once(apply, "event_id", spark, out), out, available_now)


def status_from_stream(spark: SparkSession, pos: DataFrame, out: str) -> DataFrame:
    s = VersionedTable(spark, f"{out}/status").latest()
    if s is None:
        empty = spark.createDataFrame([], "event_id bigint, po_id string, ts timestamp, "
                                          "arrived boolean, completed boolean")
        return po.po_status_from_events(pos, empty)
    return s


# ------------------------------------------------------------ shipment confirms

SHIP_COLUMNS = ["order_id", "status", "tracking", "carrier", "shipped_at", "confirm_id"]


def shipment_confirms_stream(stream: DataFrame, shipments: DataFrame, out: str,
                             available_now: bool = True) -> StreamRun:
    """Apply confirmations to shipping orders batch by batch; reject the rest."""
    spark = stream.sparkSession
    table = VersionedTable(spark, f"{out}/shipments")
    rejects = AppendLog(spark, f"{out}/rejected")
    start = shipments.select("order_id", "status", "tracking", "carrier", "shipped_at",
                             F.lit(None).cast("bigint").alias("confirm_id"), "location", "qty")

    def confirm(cur: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        ranked = sh.ranked_confirmations(cur, batch).persist()
        rejects.append(ranked.where(F.col("reason").isNotNull()).select(
            "confirm_id", "order_id", "tracking", "carrier", "confirmed_at", "reason"), batch_id)
        applied = ranked.where(F.col("reason").isNull()).select(
            "order_id", F.col("confirm_id").alias("c_id"), F.col("tracking").alias("c_tr"),
            F.col("carrier").alias("c_ca"), F.col("confirmed_at").alias("c_at"))
        j = cur.join(applied, "order_id", "left")
        hit = F.col("c_id").isNotNull()
        return j.select(
            "order_id", F.when(hit, F.lit(sh.FULFILLED)).otherwise(F.col("status")).alias("status"),
            F.when(hit, F.col("c_tr")).otherwise(F.col("tracking")).alias("tracking"),
            F.when(hit, F.col("c_ca")).otherwise(F.col("carrier")).alias("carrier"),
            F.when(hit, F.col("c_at")).otherwise(F.col("shipped_at")).alias("shipped_at"),
            F.coalesce(F.col("c_id"), F.col("confirm_id")).alias("confirm_id"),
            "location", "qty")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.state_before(batch_id) is None:  # all orders come in with the first batch
            table.update(start, ["order_id"], lambda old, orders: confirm(orders, batch, batch_id), batch_id)
        else:
            table.update(batch, ["order_id"], lambda old, new: confirm(start.limit(0) if old is None else old, new, batch_id), batch_id)

    return start_batches(stream, apply, out, available_now)


def shipments_from_stream(spark: SparkSession, shipments: DataFrame, out: str) -> DataFrame:
    t = VersionedTable(spark, f"{out}/shipments").latest()
    if t is None:
        return shipments.select("order_id", "status", "tracking", "carrier", "shipped_at",
                                F.lit(None).cast("bigint").alias("confirm_id"))
    return t.select(*SHIP_COLUMNS)
