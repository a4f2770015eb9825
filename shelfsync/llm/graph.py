"""Connected components of a link table, by repeated min-label stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node``, ``root``, one row per node that has a link to another
    node. Each pass hangs all neighbours of a node on its smallest neighbour,
    first the larger ones, then the smaller ones, until the links form stars.
    Minima are aggregated before the shuffle, so a node with very many links
    does not gather them in one task. Passes are cut off by reliable
    checkpoints, so a lost executor repeats at most one of them.
    """
    shared_dir(links.sparkSession)
    stars = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("u <> v").distinct())
    state = None
    while True:
        both = stars.union(stars.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = (large.join(low, "u")
                 .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
                 .select("e.u", F.col("e.m").alias("v")).filter("u <> v").distinct().checkpoint())
        last, state = state, stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if last == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
