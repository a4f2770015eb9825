"""Replay of stock movements in time order, which decides the transfers.

A transfer is accepted only if its origin holds enough units at that moment, so
each decision rests on all earlier ones of the SKU. Movements are streamed
through Python functions in order, one SKU after the other.

A SKU with very many movements would be one long task. Its movements are cut
into time slices that are replayed at the same time, each from guessed
balances. Where the slice before ends with other balances, a slice is replayed
again from these, up to the movement after which both replays agree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.session import run_dir
from shelfsync.sources.sinks import write_and_read

#: Movements of a slice; a slice ends with an hour.
SLICE_MOVES = 50_000
_DECISION = "move_id long, accepted boolean, origin_before long, origin_after long, dest_after long, turned boolean"
_COLUMNS = ["sku", "slice", "exit", *(x.split()[0] for x in _DECISION.split(", "))]
_NO_DECISION = (0, False, 0, 0, 0, False)


class _Stock:
    """Units of one SKU by location, and for each two locations the origin of the last transfer between them."""

    def __init__(self, text: str | None = None):
        self.units, self.origins = json.loads(text) if text else ({}, {})

    def __eq__(self, other: _Stock) -> bool:
        return self.units == other.units and self.origins == other.origins

    def text(self) -> str:
        return json.dumps([self.units, self.origins], sort_keys=True)

    def add(self, location: str, units: int) -> int:
        left = self.units.get(location, 0) + units
        if left:
            self.units[location] = left
        else:
            self.units.pop(location, None)
        return left

    def move(self, kind: str, location: str, to: str | None, units: int) -> tuple | None:
        """Apply a movement; for a transfer, the decision and the balances before and after it."""
        if kind != "traslado":
            self.add(location, -units if kind == "salida" else units)
            return None
        before, pair = self.units.get(location, 0), "\t".join(sorted((location, to)))
        if units > before:
            return False, before, before, self.units.get(to, 0), False
        turned = self.origins.get(pair) == to
        self.origins[pair] = location
        return True, before, self.add(location, -units), self.add(to, units), turned


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decisions on movements sorted by SKU, slice, time and id.

    A slice may begin with a row without ``type``: ``location`` then holds the
    stock to start from and ``to_location`` that of an earlier replay. Such a
    slice ends with a row that holds the stock left, unless both agree before.
    """
    current, now, before, begun, agreed = None, _Stock(), None, False, False
    for batch in batches:
        out = []
        for sku, part, move_id, kind, location, to, units in zip(*(batch[c] for c in ("sku", "slice", "move_id", "type", "location", "to_location", "qty"))):
            if (sku, part) != current:
                if begun and not agreed:
                    out.append((*current, now.text(), *_NO_DECISION))
                current, now, before, begun, agreed = (sku, part), _Stock(), None, False, False
            if kind is None:
                now, before, begun = _Stock(location), to and _Stock(to), True
                agreed = before is not None and now == before
            elif not agreed:
                decision = now.move(kind, location, to, int(units))
                if decision:
                    out.append((sku, part, None, move_id, *decision))
                if before:
                    before.move(kind, location, to, int(units))
                    agreed = now == before
        yield pd.DataFrame(out, columns=_COLUMNS)
    if begun and not agreed:
        yield pd.DataFrame([(*current, now.text(), *_NO_DECISION)], columns=_COLUMNS)


def _in_order(rows: DataFrame) -> DataFrame:
    return (rows.repartition("sku", "slice").sortWithinPartitions("sku", "slice", F.col("ts").asc_nulls_first(), "move_id")
            .mapInPandas(_replay, f"sku string, slice long, exit string, {_DECISION}"))


def _guessed_stock(rows: DataFrame) -> DataFrame:
    """The stock before each slice (``entry``) as if no transfer had taken place, which has the right total."""
    change = F.when(F.col("type") == "salida", -F.col("qty")).when(F.col("type") == "traslado", 0).otherwise(F.col("qty"))
    changes = rows.groupBy("sku", "slice", "location").agg(F.sum(change).alias("units"))
    every = changes.select("sku", "slice").distinct().join(changes.select("sku", "location").distinct(), "sku")
    earlier = Window.partitionBy("sku", "location").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    held = every.join(changes, ["sku", "slice", "location"], "left").withColumn("units", F.coalesce(F.sum("units").over(earlier), F.lit(0)).cast("long"))
    stock = F.map_from_entries(F.collect_list(F.when(F.col("units") != 0, F.struct("location", "units"))))
    return held.groupBy("sku", "slice").agg(F.concat(F.lit("["), F.to_json(stock), F.lit(", {}]")).alias("entry"))


def replay_transfers(valid: DataFrame, slice_moves: int = SLICE_MOVES) -> DataFrame:
    """Accept each transfer only if its origin holds enough units at that moment.

    Only SKUs that have a transfer take part. Those with more than
    ``slice_moves`` movements are cut into slices. Returns one row per
    transfer: the decision, the balances before and after it, and whether it
    turned back the way of the accepted one before it between its locations.
    """
    spark = valid.sparkSession
    columns = [x.split()[0] for x in _DECISION.split(", ")]
    with_transfer = valid.where(F.col("type") == "traslado").select("sku").distinct()
    rows = valid.join(with_transfer, "sku", "left_semi").select("sku", "move_id", "ts", "type", "location", "to_location", F.col("qty").cast("long").alias("qty"))
    many = rows.groupBy("sku").agg(F.count("*").alias("n")).where(F.col("n") > slice_moves)
    out, hour = run_dir(spark, "transfer_replay"), F.date_trunc("hour", "ts").alias("hour")
    earlier = Window.partitionBy("sku").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    slices = write_and_read(spark, rows.join(many, "sku", "left_semi").groupBy("sku", hour).agg(F.count("*").alias("n")).select(
        "sku", "hour", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / slice_moves).alias("slice")), f"{out}/slices")
    if slices.isEmpty():
        return _in_order(rows.withColumn("slice", F.lit(0).cast("long"))).select(*columns)

    few = _in_order(rows.join(slices.select("sku").distinct(), "sku", "left_anti").withColumn("slice", F.lit(0).cast("long"))).select(*columns)
    rows = write_and_read(spark, rows.withColumn("hour", hour).join(slices, ["sku", "hour"]).drop("hour"), f"{out}/movements")
    todo = _guessed_stock(rows).withColumn("used", F.lit(None).cast("string"))
    ends, rounds = None, []
    while ends is None or not todo.isEmpty():
        path = f"{out}/round-{len(rounds)}"
        todo = write_and_read(spark, todo, f"{path}/slices")
        starts = todo.select("sku", "slice", F.col("entry").alias("location"), F.col("used").alias("to_location"),
                             F.lit(0).cast("long").alias("qty"), F.lit(0).cast("long").alias("move_id"))
        replayed = write_and_read(spark, _in_order(rows.join(todo.select("sku", "slice"), ["sku", "slice"], "left_semi")
                                                   .unionByName(starts, allowMissingColumns=True)), f"{path}/decisions")
        rounds.append(replayed.where("exit is null").select(F.lit(len(rounds)).alias("round"), *columns))
        new = todo.select("sku", "slice", "entry").join(replayed.where("exit is not null").select("sku", "slice", "exit"), ["sku", "slice"], "left")
        if ends is not None:  # what agreed ends as before
            new = (ends.join(new.toDF("sku", "slice", "new_entry", "new_exit"), ["sku", "slice"], "left")
                   .select("sku", "slice", F.coalesce("new_entry", "entry").alias("entry"), F.coalesce("new_exit", "exit").alias("exit")))
        ends = write_and_read(spark, new, f"{path}/ends")
        before = F.lag("exit").over(Window.partitionBy("sku").orderBy("slice"))
        todo = ends.withColumn("used", F.col("entry")).withColumn("entry", before).where("entry <> used").select("sku", "slice", "entry", "used")
    decisions = rounds[0]
    for more in rounds[1:]:
        decisions = decisions.union(more)
    last = decisions.groupBy("move_id").agg(F.max_by(F.struct(*columns[1:]), "round").alias("d")).select("move_id", "d.*")
    return few.union(last)
