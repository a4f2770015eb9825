"""Stock ledger from the movement log: checks, levels, transfers, views.

Movements are validated against the catalogue (known SKU), the location
dimension (active location) and their own fields; valid movements become
signed deltas per (sku, location). Transfers that must not overdraw their
origin are decided in time order per SKU, the one step that is inherently
sequential (see ``replay``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.labels import stock_tier
from shelfsync.functions.numbers import whole_or_null
from shelfsync.operators.catalog import active_location_names
from shelfsync.operators.replay import replay_transfers

MOVE_TYPES = ("entrada", "salida", "traslado", "recepcion")
IN_TYPES = ("entrada", "recepcion")


def distinct_moves(moves: DataFrame) -> DataFrame:
    """Rows delivered twice carry the same move_id; keep one."""
    return moves.dropDuplicates(["move_id"])


def movement_checks(moves: DataFrame, variants: DataFrame, locations: DataFrame,
                    inv: DataFrame | None = None) -> DataFrame:
    """Issues, status and validity of every distinct movement.

    Without an inventory, outgoing moves are not held against the stock.
    """
    m = distinct_moves(moves)
    known = variants.where(F.col("sku").isNotNull()).select("sku").distinct() \
        .withColumn("known_sku", F.lit(True))
    active = active_location_names(locations).withColumn("active_loc", F.lit(True))
    # Hash joins stream the movements. A sort would hold all those of a best-selling SKU in one task.
    j = m.join(known.hint("shuffle_hash"), "sku", "left").join(active, "location", "left")
    short = F.lit(False)
    typ = F.lower(F.col("move_type"))
    q = whole_or_null(F.col("qty"))
    issues = F.filter(F.array(
        F.when(F.col("known_sku").isNull(), F.lit("SKU no existe en Shopify")),
        F.when(~typ.isin(*MOVE_TYPES) | typ.isNull(),
               F.concat(F.lit("Tipo inválido: "), F.coalesce(F.col("move_type"), F.lit("None")))),
        F.when(F.col("active_loc").isNull(),
               F.concat(F.lit("Location inválida: "), F.coalesce(F.col("location"), F.lit("None")))),
        F.when(q.isNull(), F.lit("Cantidad no numérica")),
        F.when(q.isNotNull() & (q <= 0), F.lit("Cantidad debe ser > 0")),
    ), lambda x: x.isNotNull())
    if inv is not None:
        stock = inv.where(F.col("sku").isNotNull() & F.col("location").isNotNull()).groupBy(
            "sku", "location").agg(F.sum("on_hand").cast("bigint").alias("stock"))
        j = j.join(stock.hint("shuffle_hash"), ["sku", "location"], "left")
        short = (typ == "salida") & (F.coalesce(F.col("stock"), F.lit(0).cast("bigint")) < q)
    status = (F.when(F.size(issues) > 0, F.concat(F.lit("❌ "), F.array_join(issues, " · ")))
              .when(short, F.lit("⚠️ Stock insuficiente"))
              .otherwise(F.lit("✅ Válido")))
    return j.select(
        "move_id", status.alias("status"), F.array_join(issues, " | ").alias("errors"),
        (F.size(issues) == 0).alias("valid"),
        "ts", "sku", "description", q.alias("qty_n"), typ.alias("type"), "location",
        "to_location", "reference",
    )


def valid_movements(checks: DataFrame, locations: DataFrame) -> DataFrame:
    """Movements without issues; transfers also need a different active destination."""
    dest = active_location_names(locations).select(
        F.col("location").alias("to_location"), F.lit(True).alias("dest_ok"))
    v = checks.where(F.col("valid")).join(dest, "to_location", "left")
    ok = (F.col("type") != "traslado") | (
        F.col("dest_ok").isNotNull() & (F.col("to_location") != F.col("location")))
    return v.where(ok).select("move_id", "ts", "sku", "description",
                              F.col("qty_n").alias("qty"), "type", "location", "to_location",
                              "reference")


def movement_deltas(valid: DataFrame) -> DataFrame:
    """Signed stock changes: one per movement, two per transfer."""
    q = F.col("qty")
    out_ = F.struct(F.col("location").alias("loc"), (-q).alias("delta"))
    in_ = F.struct(F.col("location").alias("loc"), q.alias("delta"))
    to_ = F.struct(F.col("to_location").alias("loc"), q.alias("delta"))
    t = F.col("type")
    arr = (F.when(t.isin(*IN_TYPES), F.array(in_))
           .when(t == "salida", F.array(out_))
           .otherwise(F.array(out_, to_)))
    return valid.select("move_id", "ts", "sku", F.explode(arr).alias("d")).select(
        "move_id", "ts", "sku", F.col("d.loc").alias("location"), F.col("d.delta").alias("delta"))


def latest_descriptions(valid: DataFrame) -> DataFrame:
    """Description of each SKU's latest valid movement (ts, then move_id)."""
    return valid.where(F.col("description").isNotNull()).groupBy("sku").agg(
        F.max(F.struct("ts", "move_id", "description")).getField("description")
        .alias("description"))


def ledger_levels(valid: DataFrame) -> DataFrame:
    d = movement_deltas(valid)
    levels = d.groupBy("sku", "location").agg(
        F.sum("delta").cast("bigint").alias("on_hand"),
        F.count(F.lit(1)).cast("bigint").alias("moves"))
    return levels.join(latest_descriptions(valid), "sku", "left").select(
        "sku", "location", "on_hand", "moves", "description")


def opening_balance(feed: DataFrame) -> DataFrame:
    """Units per SKU and location from text lines of nested JSON, ``{sku: {location: units}}``."""
    skus = feed.select(F.explode(F.from_json("value", "map<string, map<string, bigint>>"))
                       .alias("sku", "by_location"))
    units = skus.select("sku", F.explode("by_location").alias("location", "units"))
    return units.groupBy("sku", "location").agg(F.sum("units").alias("opening"))


def with_opening_balance(levels: DataFrame, opening: DataFrame) -> DataFrame:
    """Ledger that starts from an opening balance; SKUs and locations match by exact text."""
    moved = levels.select("sku", "location", F.col("on_hand").alias("moved"))
    zero = F.lit(0).cast("bigint")
    both = opening.join(moved, ["sku", "location"], "full").select(
        "sku", "location", F.coalesce("opening", zero).alias("opening"),
        F.coalesce("moved", zero).alias("moved"))
    return both.withColumn("on_hand", F.col("opening") + F.col("moved"))


def ledger_table_with_tier(levels: DataFrame) -> DataFrame:
    per = levels.groupBy("sku").agg(
        F.first("description").alias("description"),
        F.map_from_entries(F.collect_list(F.struct("location", "on_hand"))).alias("by_location"),
        F.sum("on_hand").cast("bigint").alias("total"))
    return per.select("sku", "description", "by_location", "total",
                      stock_tier("total").alias("tier"))


def ledger_kpis(table: DataFrame, pos: DataFrame, receipt_status: DataFrame) -> DataFrame:
    k = table.agg(
        F.count(F.lit(1)).cast("bigint").alias("skus"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("units"),
        F.count_if((F.col("total") > 0) & (F.col("total") < 5)).cast("bigint").alias("low_stock"),
        F.count_if(F.col("total") == 0).cast("bigint").alias("stockouts"))
    in_transit = pos.where(F.col("status") == "In Transit").agg(F.count(F.lit(1))).scalar()
    partial = receipt_status.where(F.col("receipt_status") == "Parcial").agg(
        F.count(F.lit(1))).scalar()
    return k.select("*", in_transit.cast("bigint").alias("pos_in_transit"),
                    partial.cast("bigint").alias("pos_partial"))


def ledger_location_share(levels: DataFrame) -> DataFrame:
    per = levels.groupBy("location").agg(F.sum("on_hand").cast("bigint").alias("units"))
    total = per.agg(F.coalesce(F.sum("units"), F.lit(0))).scalar()
    return per.select("location", "units",
                      (F.lit(100.0) * F.col("units") / F.greatest(total, F.lit(1))).alias("share"))


def ledger_at_location(table: DataFrame, location: str | None) -> DataFrame:
    """The ledger with each SKU's units at one location, without SKUs that have none there.

    Without a location every SKU stays, with its units everywhere.
    """
    units = F.col("total") if location is None else F.coalesce(
        F.try_element_at("by_location", F.lit(location)), F.lit(0).cast("bigint"))
    shown = table.select("sku", "description", units.alias("units"), "by_location", "total", "tier")
    return shown if location is None else shown.where("units <> 0")


def ledger_search(table: DataFrame, q: str) -> DataFrame:
    if q == "":
        return table
    hit = F.col("sku").contains(q.upper()) | F.coalesce(
        F.lower("description").contains(q.lower()), F.lit(False))
    return table.where(hit)


def stock_alerts(table: DataFrame, pos: DataFrame, receipt_status: DataFrame) -> DataFrame:
    t = F.col("total")
    sku_rows = table.where((t == 0) | (t < 5)).select(
        F.when(t == 0, "stockout").otherwise("low_stock").alias("kind"),
        F.col("sku").alias("ref"), F.coalesce("description", F.lit("—")).alias("detail"),
        t.alias("total"), F.lit(None).cast("string").alias("eta"))
    po = pos.select("po_id", "supplier", "eta", "status")
    transit = po.where(F.col("status") == "In Transit").select(
        F.lit("po_in_transit").alias("kind"), F.col("po_id").alias("ref"),
        F.coalesce("supplier", F.lit("—")).alias("detail"),
        F.lit(None).cast("bigint").alias("total"), "eta")
    partial = receipt_status.where(F.col("receipt_status") == "Parcial").join(po, "po_id").select(
        F.lit("po_partial").alias("kind"), F.col("po_id").alias("ref"),
        F.coalesce("supplier", F.lit("—")).alias("detail"),
        F.lit(None).cast("bigint").alias("total"), "eta")
    return sku_rows.unionByName(transit).unionByName(partial)


# ------------------------------------------------------------------- transfers

def apply_transfers(valid: DataFrame) -> DataFrame:
    """The decision on each transfer, with the balances before and after it."""
    return replay_transfers(valid).drop("turned")


def transfer_chains(valid: DataFrame, replayed: DataFrame) -> DataFrame:
    """Stock sent back and forth: one row per SKU and pair of locations with a transfer.

    ``loc_a`` is the name that sorts first. What is left at both ends counts all
    movements of the SKU there, not only those between the two.
    """
    moved = valid.where(F.col("type") == "traslado").join(
        replayed.select("move_id", "accepted", "turned"), "move_id")
    forth, units = F.col("location") < F.col("to_location"), F.col("qty").cast("bigint")
    sent = lambda way: F.sum(F.when(F.col("accepted") & way, units).otherwise(0))
    pairs = moved.groupBy("sku", F.least("location", "to_location").alias("loc_a"),
                          F.greatest("location", "to_location").alias("loc_b")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count_if("accepted").alias("accepted"),
        sent(forth).alias("a_to_b"), sent(~forth).alias("b_to_a"), F.count_if("turned").alias("turns"))
    refused = replayed.where(~F.col("accepted")).select("move_id")
    left = movement_deltas(valid.join(refused, "move_id", "left_anti")).groupBy("sku", "location").agg(
        F.sum("delta").cast("bigint").alias("left"))
    for end in ("a", "b"):
        pairs = pairs.join(left.toDF("sku", f"loc_{end}", f"{end}_left"), ["sku", f"loc_{end}"], "left")
    return pairs.select("sku", "loc_a", "loc_b", "transfers", "accepted", "a_to_b", "b_to_a", "turns",
                        *(F.coalesce(f"{end}_left", F.lit(0).cast("bigint")).alias(f"{end}_left") for end in ("a", "b")))


def accepted_transfers(decisions: DataFrame, valid: DataFrame) -> DataFrame:
    return decisions.where(F.col("accepted")).join(valid, "move_id").select(
        "move_id", "ts", "sku", "description", F.col("qty").cast("bigint").alias("qty"),
        F.col("location").alias("origin"), F.col("to_location").alias("destination"))


def latest_transfers(accepted: DataFrame, n: int = 10) -> DataFrame:
    return accepted.orderBy(F.col("ts").desc(), F.col("move_id").desc()).limit(n)


def ledger_month_end(deltas: DataFrame) -> DataFrame:
    """Opening stock, units in and out and closing stock per SKU, location and month, months without movement included.

    A SKU's rows at a location begin with its first movement and end with the
    last month of the whole ledger.
    """
    place, units = ["sku", "location"], F.col("delta")
    months = deltas.groupBy(*place, F.to_date(F.date_trunc("month", "ts")).alias("month")).agg(
        F.sum(F.greatest(units, F.lit(0))).alias("units_in"), F.sum(F.greatest(-units, F.lit(0))).alias("units_out"), F.count("*").alias("moves"))
    end = months.agg(F.max("month")).scalar()
    every = months.groupBy(*place).agg(F.min("month").alias("begin")).select(
        *place, F.explode(F.sequence("begin", end, F.expr("interval 1 month"))).alias("month"))
    full = every.join(months, [*place, "month"], "left").fillna(0, ["units_in", "units_out", "moves"])
    closing = F.sum(F.col("units_in") - F.col("units_out")).over(Window.partitionBy(*place).orderBy("month"))
    return full.withColumn("closing", closing).select(
        *place, "month", *(c.cast("bigint").alias(n) for n, c in (
            ("opening", F.col("closing") - F.col("units_in") + F.col("units_out")), ("units_in", F.col("units_in")),
            ("units_out", F.col("units_out")), ("closing", F.col("closing")), ("moves", F.col("moves")))))
