"""Consecutive numbering of rows in a global order without a single-task sort.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into one task. Here rows are range-sorted across partitions, each row
takes ``monotonically_increasing_id`` (partition index in the upper bits,
position in the partition in the lower bits), the ids are materialised with a
reliable checkpoint so both passes see the same ids, and each partition's
offset comes from a tiny per-partition count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.session import shared_dir

_LOW_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str], start: int = 1,
                name: str = "n") -> DataFrame:
    """Add column ``name`` = start, start+1, ... following ``order_cols`` ascending."""
    shared_dir(df.sparkSession)
    ids = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    counts = ids.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_p", (F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per partition of the sorted data: a bounded table.
    j = ids.join(F.broadcast(offsets), part == F.col("_p"))
    return j.withColumn(name, (F.lit(start) + F.coalesce("_off", F.lit(0)) + pos).cast("bigint")) \
        .drop("_mid", "_p", "_off")
