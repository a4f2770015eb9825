"""The reconciliation of stores and warehouse, kept current while store exports arrive.

Only SKUs that a batch names are computed anew. Their figures are kept per
export file, so that a late export takes its place among the others, and a
file counts only once the checks on it pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import facts as fx
from shelfsync.operators import quality
from shelfsync.operators.reconcile import reconcile_classes
from shelfsync.operators.stock_views import current_stock_rows, export_figures
from shelfsync.sources.exports import canonical_inventory
from shelfsync.streaming.jobs import StreamRun, each_once, start_batches
from shelfsync.streaming.versioned import AppendLog, VersionedTable

_STATE = "sku_norm string, wh_stock bigint, online bigint, in_wh boolean, in_store boolean, has_online_row boolean, class string, delta bigint"


def _added(old: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both tables with the figures of equal keys added up."""
    both = new if old is None else old.unionByName(new)
    return both.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in new.columns if c not in keys))


def _classes(stock: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Reconciliation rows from current stock, each key counting as one inventory row."""
    unnamed = F.lit(None).cast("string")
    return reconcile_classes(fx.sku_facts(stock.select(
        "store", "sku_norm", "location", "on_hand", unnamed.alias("sku"), unnamed.alias("title"), F.lit(0).alias("source_row")), warehouse))


def exports_to_reconciliation(stream: DataFrame, warehouse: DataFrame, out: str, available_now: bool = True) -> StreamRun:
    """Keep the reconciliation below ``out`` current from a stream of store export rows.

    Rows are known by ``source_row``; one that comes again changes nothing.
    ``changes`` below ``out`` lists for every batch the SKUs whose row
    changed, with the values ``before`` and ``after``. A null ``before`` is a
    new SKU.
    """
    spark = stream.sparkSession
    files, figures, result = (VersionedTable(spark, f"{out}/{name}") for name in ("files", "figures", "reconciliation"))
    changes = AppendLog(spark, f"{out}/changes")
    of_file = ["sku_norm", "store", "location", "exported_at", "export_file"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = files.state_before(batch_id)
        totals = files.update(quality.file_totals(batch), ["file"], lambda old, new: _added(old, new, ["file"]), batch_id)
        blocked = quality.blocked_files(totals)
        new = export_figures(canonical_inventory(batch))
        held = figures.update(new, ["sku_norm"], lambda old, rows: _added(old, rows, of_file), batch_id)
        touched = new.select("sku_norm")
        if before is not None:  # files that pass or fail the checks only now bring all their SKUs
            was = quality.blocked_files(before)
            turned = was.exceptAll(blocked).union(blocked.join(before, "file", "left_semi").exceptAll(was))
            if not turned.isEmpty():
                touched = touched.union(held.join(turned.withColumnRenamed("file", "export_file"), "export_file", "left_semi").select("sku_norm"))
        else:  # the first batch also gives the SKUs that only the warehouse has
            touched = touched.union(warehouse.select("sku_norm"))
        touched = touched.distinct().persist()
        stock = current_stock_rows(held.join(touched, "sku_norm", "left_semi").join(
            blocked.withColumnRenamed("file", "export_file"), "export_file", "left_anti"))
        fresh = touched.join(_classes(stock, warehouse.join(touched, "sku_norm", "left_semi")), "sku_norm", "left")
        earlier = result.state_before(batch_id)
        now = result.update(fresh, ["sku_norm"], lambda old, rows: rows.where("class is not null") if old is None else
                            old.join(rows, "sku_norm", "left_anti").unionByName(rows.where("class is not null")), batch_id)
        values = lambda rows, name: rows.join(touched, "sku_norm", "left_semi").select(
            "sku_norm", F.struct(*(c for c in rows.columns if c != "sku_norm")).alias(name))
        columns = [c.split()[0] for c in _STATE.split(", ")]
        old_rows = spark.createDataFrame([], _STATE) if earlier is None else earlier.select(*columns)
        changes.append(values(old_rows, "before").join(values(now.select(*columns), "after"), "sku_norm", "full")
                       .where(~F.col("before").eqNullSafe(F.col("after"))), batch_id)
        touched.unpersist()

    return start_batches(stream, each_once(apply, "source_row", spark, out), out, available_now)


def reconciliation_from_stream(spark: SparkSession, warehouse: DataFrame, out: str) -> DataFrame:
    """The reconciliation as of the last batch; before the first, that of the warehouse alone."""
    rows = VersionedTable(spark, f"{out}/reconciliation").latest()
    if rows is None:
        return _classes(spark.createDataFrame([], "store string, sku_norm string, location string, on_hand bigint"), warehouse)
    return rows.select(*(c.split()[0] for c in _STATE.split(", ")))
