"""Reconciliation jobs over a folder of source tables.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
raw tables (``stock_export.parquet``, ``warehouse_master.parquet``, ...) and
returns a lazy DataFrame. The whole reconciliation job
(:func:`reconcile_stores_to_warehouse`) additionally validates and writes
the canonical tables, the per-SKU fact table and the five reports below the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import facts as fx
from shelfsync.operators import corrections, fuzzy, quality, reconcile
from shelfsync.session import run_dir
from shelfsync.sources import sinks
from shelfsync.sources.exports import (INVENTORY_COLUMNS, canonical_inventory,
                                       canonical_warehouse)
from shelfsync.sources.tables import STOCK_EXPORT, WAREHOUSE_MASTER, read_table


def checked_inventory(raw: DataFrame) -> DataFrame:
    """Inventory rows of the store export files that pass every check."""
    return canonical_inventory(quality.without_blocked_files(raw, quality.stock_export_checks(raw)))


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    return checked_inventory(read_table(spark, folder, STOCK_EXPORT))


def warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_warehouse(read_table(spark, folder, WAREHOUSE_MASTER))


def loadable_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical warehouse rows; none if a file check refuses the master."""
    raw = read_table(spark, folder, WAREHOUSE_MASTER)
    return canonical_warehouse(raw if quality.warehouse_checks(raw).isEmpty() else raw.limit(0))


def sku_facts_of(spark: SparkSession, folder: str) -> DataFrame:
    return fx.sku_facts(inventory(spark, folder), warehouse(spark, folder))


# ------------------------------------------------------------------ SKU facts

def store_totals_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per sku_norm store on-hand and online totals, first SKU/title preferring CC."""
    return fx.store_totals_by_sku(inventory(spark, folder))


def warehouse_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per sku_norm warehouse stock, first SKU, description and brand, bin rows."""
    return fx.warehouse_by_sku(warehouse(spark, folder)).select(
        "sku_norm", "wh_sku", "wh_desc", "wh_brand", "wh_stock", "bins")


def online_stock_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Online on-hand per store for every sku_norm with an 'Online' row."""
    return fx.online_stock_by_sku(inventory(spark, folder))


def wh_bins_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct warehouse bins per sku_norm."""
    return fx.wh_bins_by_sku(warehouse(spark, folder))


def store_membership_label(spark: SparkSession, folder: str) -> DataFrame:
    """Which stores list each sku_norm: 'CC + RR', 'CC 🚴' or 'RR 🏃'."""
    return fx.store_membership(inventory(spark, folder))


def sku_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The wide per-SKU fact table, persisted partitioned by class."""
    path = run_dir(spark, "sku_facts") + "/sku_facts"
    facts = sinks.write_and_read(spark, sku_facts_of(spark, folder), path, "class")
    return facts.select(*fx.SKU_FACTS_COLUMNS)


# ------------------------------------------------------------ cross-reference

def _xref(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.cross_reference_base(inventory(spark, folder), warehouse(spark, folder))


def cross_reference_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Valued store SKUs that the warehouse holds, with delta against online stock."""
    m = reconcile.cross_reference_matched(_xref(spark, folder))
    return m.orderBy(F.abs("delta").desc(), "sku_norm")


def cross_reference_store_only(spark: SparkSession, folder: str) -> DataFrame:
    """Valued store SKUs without any warehouse row."""
    return reconcile.cross_reference_store_only(_xref(spark, folder)).orderBy(
        F.col("shopify_on_hand").desc(), "sku_norm")


def cross_reference_wh_only(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse SKUs with stock that no store values."""
    return reconcile.cross_reference_wh_only(_xref(spark, folder)).orderBy(
        F.col("wh_stock").desc(), "sku_norm")


def cross_reference_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the cross-reference."""
    return reconcile.cross_reference_summary(_xref(spark, folder))


# ------------------------------------------------------------------ dashboard

def accuracy_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One-row accuracy scorecard of warehouse against online stock."""
    return reconcile.accuracy_kpis(sku_facts_of(spark, folder))


def pure_discrepancy(spark: SparkSession, folder: str) -> DataFrame:
    """Matched SKUs whose counts differ and whose units are not elsewhere in store."""
    return reconcile.pure_discrepancy(sku_facts_of(spark, folder))


def misassignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Matched SKUs whose difference may be units sitting in other store locations."""
    return reconcile.misassignment_report(sku_facts_of(spark, folder))


def discrepancy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Actionable pure discrepancies, also written as a header CSV folder."""
    rep = reconcile.discrepancy_report(sku_facts_of(spark, folder))
    order = [F.abs("delta").desc(), F.col("sku_norm")]
    path = run_dir(spark, "discrepancy_report") + "/discrepancy_report.csv"
    sinks.write_csv(rep, path, order_by=order)
    return rep.orderBy(*order)


def moves_to_online(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from other store locations to 'Online' that make up for units missing there."""
    inv = inventory(spark, folder)
    facts = fx.sku_facts(inv, warehouse(spark, folder))
    return reconcile.moves_to_online(reconcile.misassignment_report(facts), inv)


def wh_only_report(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse SKUs with stock that no store lists at all."""
    return reconcile.wh_only_report(sku_facts_of(spark, folder)).orderBy(
        F.col("wh_stock").desc(), "sku_norm")


def store_only_report(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs with positive online stock that the warehouse does not hold."""
    return reconcile.store_only_report(sku_facts_of(spark, folder)).orderBy(
        F.col("online").desc(), "sku_norm")


def sku_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected SKU typos between warehouse-only and store-only SKUs."""
    return fuzzy.sku_errors(sku_facts_of(spark, folder))


def sku_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of suspected SKU typos per match type."""
    return fuzzy.sku_error_counts(fuzzy.sku_errors(sku_facts_of(spark, folder))).orderBy(
        F.col("n").desc(), "match_type")


def export_sku_errors(spark: SparkSession, folder: str, match_type: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Write the typo report (optionally one match type) as a header CSV folder."""
    rep = fuzzy.filter_match_type(fuzzy.sku_errors(sku_facts_of(spark, folder)), match_type)
    path = out_path or run_dir(spark, "sku_errors") + "/sku_errors.csv"
    order = [F.col("wh_stock").desc(), F.col("wh_sku_norm")]
    sinks.write_csv(rep, path, order_by=order)
    return rep.orderBy(*order)


def correct_misspelled_skus(spark: SparkSession, folder: str) -> DataFrame:
    """A store SKU of its own for each misspelled warehouse SKU."""
    return corrections.correct_misspelled_skus(sku_facts_of(spark, folder))


def report_footers(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, splits and unit sums of the five reconciliation reports."""
    f = sinks.write_and_read(spark, sku_facts_of(spark, folder),
                             run_dir(spark, "sku_facts") + "/sku_facts", "class")
    return reconcile.report_footers(
        reconcile.discrepancy_report(f), reconcile.wh_only_report(f),
        reconcile.store_only_report(f), reconcile.misassignment_report(f),
        fuzzy.sku_errors(f))


# ------------------------------------------------------------------ whole job

def export_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings that block loading of store export files and the warehouse master."""
    return quality.export_file_checks(read_table(spark, folder, STOCK_EXPORT),
                                      read_table(spark, folder, WAREHOUSE_MASTER))


def run_reconciliation(spark: SparkSession, raw_stock: DataFrame, raw_wh: DataFrame,
                       out: str) -> dict[str, DataFrame]:
    """Validate, load, persist facts and write the five reports below ``out``.

    Returns the written tables read back, keyed by name.
    """
    checks = sinks.write_and_read(
        spark, quality.export_file_checks(raw_stock, raw_wh), f"{out}/file_checks")
    wh_blocked = checks.where(F.col("source") == "warehouse_master").limit(1).count() > 0
    inv = sinks.write_and_read(
        spark, canonical_inventory(quality.without_blocked_files(raw_stock, checks)),
        f"{out}/inventory", "store")
    wh = canonical_warehouse(raw_wh)
    if wh_blocked:
        wh = wh.limit(0)
    wh = sinks.write_and_read(spark, wh, f"{out}/warehouse")
    facts = sinks.write_and_read(spark, fx.sku_facts(inv, wh), f"{out}/sku_facts", "class")
    reports = {
        "discrepancy_report": reconcile.discrepancy_report(facts),
        "wh_only_report": reconcile.wh_only_report(facts),
        "store_only_report": reconcile.store_only_report(facts),
        "misassignment_report": reconcile.misassignment_report(facts),
        "sku_errors": fuzzy.sku_errors(facts),
    }
    result = {"file_checks": checks, "inventory": inv, "warehouse": wh, "sku_facts": facts}
    for name, df in reports.items():
        result[name] = sinks.write_and_read(spark, df, f"{out}/{name}")
    return result


def reconcile_stores_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Whole reconciliation job; returns the class of every normalised SKU."""
    out = run_dir(spark, "reconciliation")
    tables = run_reconciliation(spark, read_table(spark, folder, STOCK_EXPORT),
                                read_table(spark, folder, WAREHOUSE_MASTER), out)
    return reconcile.reconcile_classes(tables["sku_facts"])


def ingest_stock_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical inventory table, written partitioned by store after file checks."""
    out = run_dir(spark, "inventory") + "/inventory"
    inv = sinks.write_and_read(spark, inventory(spark, folder), out, "store")
    return inv.select(*INVENTORY_COLUMNS)


def ingest_warehouse_master(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical warehouse table, written after the file check."""
    out = run_dir(spark, "warehouse") + "/warehouse"
    return sinks.write_and_read(spark, loadable_warehouse(spark, folder), out)
