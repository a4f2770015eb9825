"""Display labels used in reports: statuses, tiers, store tags, icons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsync.functions.text import _col, strip_ws, with_thousands, signed_thousands

# Location names of the store platform that reports show as fixed columns,
# in report order, with the column name each gets.
REPORT_LOCATIONS = (
    ("Online", "online"),
    ("In Store", "in_store"),
    ("Reserve Instore", "reserve_instore"),
    ("Reserve Warehouse", "reserve_warehouse"),
    ("SLG", "slg"),
    ("SLG Hong Kong", "slg_hong_kong"),
)
ONLINE = "Online"

# Store labels: both stores, only CC, only RR.
STORE_BOTH = "CC + RR"
STORE_CC = "CC 🚴"
STORE_RR = "RR 🏃"

# Purchase-order status icons.
PO_STATUS_ICONS = {
    "In Transit": "🚚",
    "Arrived": "📦",
    "Completed": "✅",
    "Cancelled": "❌",
}
PO_DEFAULT_ICON = "📋"


def variant_label(*options: str | Column) -> Column:
    """Option values joined by ' / ', skipping nulls, blanks and 'nan'."""
    arr = F.array(*[_col(o) for o in options])
    kept = F.filter(
        arr,
        lambda x: x.isNotNull() & ~strip_ws(x).isin("", "nan"),
    )
    return F.array_join(kept, " / ")


def delta_status(delta: str | Column) -> Column:
    d = _col(delta)
    return (
        F.when(d == 0, F.lit("✅ Match"))
        .when(d > 0, F.lit("⬆ WH > Shopify"))
        .otherwise(F.lit("⬇ WH < Shopify"))
    )


def store_label(in_cc: str | Column, in_rr: str | Column, none: str | None = None) -> Column:
    cc, rr = _col(in_cc), _col(in_rr)
    lab = (
        F.when(cc & rr, F.lit(STORE_BOTH))
        .when(cc, F.lit(STORE_CC))
        .when(rr, F.lit(STORE_RR))
    )
    return lab.otherwise(F.lit(none)) if none is not None else lab


def stock_tier(total: str | Column) -> Column:
    t = _col(total)
    return (
        F.when(t == 0, F.lit("🚫 Stockout"))
        .when(t < 5, F.lit("🔴 Low"))
        .when(t < 10, F.lit("🟡 Watch"))
        .otherwise(F.lit("🟢 OK"))
    )


def accuracy_band(match_pct: str | Column) -> Column:
    p = _col(match_pct)
    return F.when(p >= 80, F.lit("green")).when(p >= 50, F.lit("amber")).otherwise(F.lit("red"))


def discrepancy_action(delta: str | Column) -> Column:
    d = _col(delta)
    return F.when(
        d > 0, F.concat(F.lit("▲ Add "), signed_thousands(d), F.lit(" in Shopify Online"))
    ).otherwise(F.concat(F.lit("▼ Remove "), with_thousands(F.abs(d)), F.lit(" from Shopify Online")))


def misassignment_status(wh_stock: str | Column, all_locs: str | Column) -> Column:
    w, a = _col(wh_stock), _col(all_locs)
    n = with_thousands(F.abs(w - a))
    return (
        F.when(w == a, F.lit("✅ Total matches WH"))
        .when(w > a, F.concat(F.lit("⬆ WH has +"), n, F.lit(" more")))
        .otherwise(F.concat(F.lit("⬇ Shopify has +"), n, F.lit(" more")))
    )


def po_icon(status: str | Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in PO_STATUS_ICONS.items() for x in kv])
    return F.coalesce(F.try_element_at(m, _col(status)), F.lit(PO_DEFAULT_ICON))
