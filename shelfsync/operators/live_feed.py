"""The store platform's live stock, pages of nested JSON, against exported stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.text import sku_norm

_PLACE = ["sku_norm", "location"]


def read_pages(feed: DataFrame) -> DataFrame:
    """Pages (page_id, fetched_at, body) with their ``skus``, a map {sku: {location: units}}.

    ``skus`` is null where the body isn't complete JSON of this form with whole units.
    """
    skus = F.from_json("body", "map<string, map<string, string>>")
    whole = lambda units: F.forall(F.map_values(units), lambda u: u.isNull() | u.rlike(r"\A-?[0-9]+\z"))
    right = F.forall(F.map_values(skus), lambda units: units.isNotNull() & whole(units))
    return feed.select("page_id", "fetched_at", "body", F.when(F.try_parse_json("body").isNotNull() & right, skus).alias("skus"))


def latest_units(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """SKUs with the page that was fetched last for them, and the units per SKU and location on these pages.

    Spellings of a SKU on one page add up; missing units are 0.
    """
    found = pages.select("fetched_at", "page_id", F.explode("skus").alias("sku", "units")).withColumn("sku_norm", sku_norm("sku"))
    last = found.groupBy("sku_norm").agg(F.max(F.struct("fetched_at", "page_id")).alias("p")).select("sku_norm", "p.*")
    units = found.join(last, ["sku_norm", "fetched_at", "page_id"], "left_semi").select("sku_norm", F.explode("units").alias("location", "n"))
    return last, units.groupBy(*_PLACE).agg(F.coalesce(F.sum(F.col("n").cast("bigint")), F.lit(0)).alias("live"))


def refreshed_stock(pages: DataFrame, inv: DataFrame) -> DataFrame:
    """Units per SKU and location: ``exported``, ``live`` and ``units``, the live ones where the feed has the SKU.

    A page is the whole stock of its SKUs, so a location that it doesn't name
    holds 0. ``live`` is null for SKUs that the feed lacks.
    """
    last, units = latest_units(pages)
    exported = inv.where(F.col("location").isNotNull()).groupBy(*_PLACE).agg(F.sum("on_hand").alias("exported"))
    zero = F.lit(0).cast("bigint")
    return (exported.join(units, _PLACE, "full").join(last, "sku_norm", "left")
            .withColumn("exported", F.coalesce("exported", zero))
            .withColumn("live", F.when(F.col("fetched_at").isNotNull(), F.coalesce("live", zero)))
            .select(*_PLACE, "exported", "live", F.coalesce("live", "exported").alias("units"), "fetched_at"))
