"""Ranked search of product titles through a stored index of words.

The index has one row per product and word, sorted by word over all files,
so that a search reads only the parts that hold its words. A word that very many
titles share spans several files and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfsync.functions.text import _col
from shelfsync.sources.sinks import write_table


def distinct_words(text: str | Column) -> Column:
    """The distinct words of a text: runs of letters and digits of any script, in lower case. Null has none."""
    found = F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(found)


def write_index(products: DataFrame, path: str) -> None:
    """Index the titles of products (product_id, title) below ``path``; the number of products is written last."""
    words = products.select("product_id", "title", distinct_words("title").alias("words"))
    rows = words.select(F.explode("words").alias("word"), "product_id", "title", F.size("words").alias("n_words"))
    write_table(rows.repartitionByRange("word", "product_id").sortWithinPartitions("word"), f"{path}/words")
    write_table(products.agg(F.count("*").alias("products")), f"{path}/size")


def search_index(spark: SparkSession, path: str, q: str, top: int = 10) -> DataFrame:
    """The ``top`` products whose titles match the words of ``q`` best.

    A word shared with the title adds ln(1 + products / products with the
    word). Ties go to titles with fewer words, then to the smaller product_id.
    """
    asked = spark.range(1).select(distinct_words(F.lit(q))).first()[0]
    size = spark.read.parquet(f"{path}/size").first()[0]
    hits = spark.read.parquet(f"{path}/words").where(F.col("word").isin(asked))
    # One row per word of the query.
    weights = F.broadcast(hits.groupBy("word").agg(F.log(1 + F.lit(size) / F.count("*")).alias("weight")))
    scored = hits.join(weights, "word").groupBy("product_id").agg(
        F.first("title").alias("title"), F.first("n_words").alias("n_words"), F.round(F.sum("weight"), 6).alias("score"))
    order = [F.col("score").desc(), F.col("n_words"), F.col("product_id")]
    return scored.orderBy(*order).limit(top).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "product_id", "title", "score")
