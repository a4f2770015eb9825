"""Writing result tables: Parquet tables, header CSV folders, JSON lines.

Writers return the path they wrote so that callers can read the table back
(cutting the lineage of long plans) and hand it to the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Persist a table and continue from the written copy."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path`` completely."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def write_csv(df: DataFrame, path: str, order_by=None, partition_by=None) -> str:
    """Header CSV folder; rows sorted when an order is given. A partition value has one file."""
    out = df
    if partition_by:
        out = df.repartition(partition_by).sortWithinPartitions(partition_by, *(order_by or []))
    elif order_by:
        out = df.orderBy(*order_by)
    w = out.write.mode("overwrite").option("header", True).option("emptyValue", "")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").json(path)
    return path


def write_text_lines(df: DataFrame, column: str, path: str) -> str:
    """One line per row with the text of ``column`` (for JSON request records)."""
    df.select(column).write.mode("overwrite").text(path)
    return path
