"""Stock views and load figures over a folder of source tables.

Every function takes ``(spark, folder)`` plus optional view parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import orders as ords
from shelfsync.operators import live_feed, search
from shelfsync.operators import stock_views as sv
from shelfsync.plans.reconciliation import checked_inventory, inventory, warehouse
from shelfsync.session import run_dir
from shelfsync.sources.exports import canonical_orders
from shelfsync.sources import sinks
from shelfsync.sources.tables import (INVENTORY_FEED, ORDER_LINES, PRODUCT_FEED, STOCK_EXPORT,
                                      STOCK_SNAPSHOTS, WAREHOUSE_MASTER, read_table)
from shelfsync.streaming.versioned import VersionedTable

# Pattern used by the default title search.
DEFAULT_TITLE_PATTERN = "jersey|bib"
# Words of the default product search.
DEFAULT_WORDS = "tempest rain shell"

#: What a stock figure belongs to.
STOCK_KEY = ["store", "sku_norm", "location"]


def inventory_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw store SKU: first title and variant, totals, on-hand by location."""
    return sv.inventory_by_sku(inventory(spark, folder))


def location_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stock by location with share of all units and availability percentages."""
    return sv.location_stats(inventory(spark, folder), store)


def store_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: SKUs with stock, stockouts, on-hand, available, committed."""
    return sv.store_stats(inventory(spark, folder))


def store_split_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Units per store at each stocked location and the CC share."""
    return sv.store_split_by_location(inventory(spark, folder))


def product_rollup(spark: SparkSession, folder: str, store: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Stock rolled up by product title for a store and location."""
    return sv.product_rollup(inventory(spark, folder), store, location).orderBy(
        F.col("on_hand").desc(), "title")


def product_page_totals(spark: SparkSession, folder: str, store: str | None = None,
                        location: str | None = None) -> DataFrame:
    """Headline totals of the product page."""
    return sv.product_page_totals(inventory(spark, folder), store, location)


def title_search(spark: SparkSession, folder: str, q: str = DEFAULT_TITLE_PATTERN,
                 store: str | None = None, location: str | None = None) -> DataFrame:
    """Product rollup rows whose title matches a case-insensitive pattern."""
    return sv.title_search(sv.product_rollup(inventory(spark, folder), store, location), q)


def product_search(spark: SparkSession, folder: str, q: str = DEFAULT_WORDS, index: str | None = None) -> DataFrame:
    """The ten products whose titles match the words of ``q`` best; rare words count more.

    ``index`` is the folder of the word index, which is built if it isn't
    there. Later searches reuse it, so name a new folder once the catalogue has changed.
    """
    index = index or run_dir(spark, "product_index")
    if not sinks.is_written(spark, f"{index}/size"):
        search.write_index(read_table(spark, folder, PRODUCT_FEED), index)
    return search.search_index(spark, index, q)


def variant_detail(spark: SparkSession, folder: str, title: str | None = None,
                   location: str | None = None, store: str | None = None) -> DataFrame:
    """All inventory rows of one product title (by default the title with most rows)."""
    inv = inventory(spark, folder)
    t = title if title is not None else sv.busiest_title(inv)
    return sv.variant_detail(inv, t, location, store)


def drop_blank_option_columns(spark: SparkSession, folder: str, title: str | None = None,
                              location: str | None = None, store: str | None = None) -> DataFrame:
    """Variant detail showing only the option columns that hold a value."""
    return sv.drop_blank_option_columns(variant_detail(spark, folder, title, location, store))


def _add_exports(spark: SparkSession, base: str, inv: DataFrame) -> DataFrame:
    """Add the figures of store exports, kept per file, to those loaded before; returns all figures of the keys that they name.

    A file that is loaded again gives the same figures.
    """
    figures = sinks.write_and_read(spark, sv.export_figures(inv), f"{run_dir(spark, 'exports')}/figures")
    of_file = [*STOCK_KEY, "exported_at", "export_file"]

    def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else new.unionByName(old.join(new.select(*of_file), of_file, "left_anti"))

    loaded = VersionedTable(spark, f"{base}/exports").update(figures, STOCK_KEY, combine)
    return loaded.join(figures.select(*STOCK_KEY).distinct(), STOCK_KEY, "left_semi")


def upsert_current_stock(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the store exports into the current-stock table (latest export per key).

    ``table`` is the folder of the current-stock table; when absent a new
    table is started below the shared folder. It also holds the figures of
    every file, since files exported at the same time add up. Only keys in the
    exports are computed anew, and a repeated run changes nothing.
    """
    base = table or run_dir(spark, "current_stock")
    return VersionedTable(spark, base).merge(sv.current_stock_rows(_add_exports(spark, base, inventory(spark, folder))), STOCK_KEY)


def stock_export_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Versions of the stock of every SKU and location over successive store exports.

    ``table`` holds the figures of every export loaded so far, the history
    made from them and the current stock. Files may arrive in any order, and
    loading one again changes nothing. Only keys in the exports are computed anew.
    """
    base = table or run_dir(spark, "stock_history")
    changed = _add_exports(spark, base, checked_inventory(read_table(spark, folder, STOCK_SNAPSHOTS)))
    versions = sinks.write_and_read(spark, sv.stock_versions(changed), f"{run_dir(spark, 'stock_versions')}/versions")
    history = VersionedTable(spark, f"{base}/history").merge(versions, STOCK_KEY)
    VersionedTable(spark, f"{base}/current_stock").merge(versions.where("valid_to is null").select(
        *STOCK_KEY, *sv.STOCK_COLUMNS, F.col("last_seen").alias("exported_at")), STOCK_KEY)
    return history


def refresh_stock_from_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Units per SKU and location that have changed since the export, by the platform's live feed.

    ``out`` gets the refreshed stock of all SKUs (``stock``) and the pages that can't be read (``unreadable_pages``).
    """
    out = out or run_dir(spark, "live_stock")
    pages = live_feed.read_pages(read_table(spark, folder, INVENTORY_FEED))
    sinks.write_table(pages.where("skus is null").drop("skus"), f"{out}/unreadable_pages")
    stock = sinks.write_and_read(spark, live_feed.refreshed_stock(pages.where("skus is not null"), inventory(spark, folder)), f"{out}/stock")
    return stock.where("live <> exported").select("sku_norm", "location", "exported", "live", (F.col("live") - F.col("exported")).alias("change"),
                                                  "fetched_at")


def stock_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines sold without stock, by the last weekly export before each order."""
    figures = sv.export_figures(checked_inventory(read_table(spark, folder, STOCK_SNAPSHOTS)))
    return sv.stock_at_order_time(canonical_orders(read_table(spark, folder, ORDER_LINES)), figures)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct SKUs, distinct orders and units per source and store."""
    return ords.load_counts(inventory(spark, folder), warehouse(spark, folder),
                            read_table(spark, folder, ORDER_LINES))


def normalize_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw SKU spelling per source with its matching key and row count."""
    return (ords.sku_spellings("stock_export", read_table(spark, folder, STOCK_EXPORT))
            .unionByName(ords.sku_spellings("warehouse_master",
                                            read_table(spark, folder, WAREHOUSE_MASTER)))
            .unionByName(ords.sku_spellings("order_lines", read_table(spark, folder, ORDER_LINES))))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct SKUs, orders and customers per store."""
    return ords.approx_distinct_counts(
        inventory(spark, folder), canonical_orders(read_table(spark, folder, ORDER_LINES)))
