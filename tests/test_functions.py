"""Scalar expressions on small frames with odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsync.functions.labels import variant_label
from shelfsync.functions.numbers import invoice_qty, number, qty
from shelfsync.functions.text import sku_norm, strip_ws


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_qty_reads_only_plain_decimal_text(spark):
    values = ["12", " 12 ", "7.0", "7.9", "-7.9", "1,234", "n/a", "1d", "NaN", "", None, "-",
              " 5\t", "+3", ".5", "5.", "99999999999999999999"]
    assert _one(spark, values, qty) == [12, 12, 7, 7, -7, 0, 0, 0, 0, 0, 0, 0, 5, 0, 0, 0, 0]


def test_number_keeps_fractions(spark):
    assert _one(spark, ["764.91", " 1 ", "1,234", None, "inf"], number) == [764.91, 1.0, 0.0, 0.0, 0.0]


def test_strip_matches_python(spark):
    values = ["  ab  ", "\tx\n", "  ", None, "\x1c y \x1f"]
    assert _one(spark, values, strip_ws) == [v.strip() if v is not None else None for v in values]


def test_sku_norm_examples(spark):
    values = ["MAP-WAV080_BGRN_XS", "3MF10263318-10.5", None, " --- ", "Ab C-1"]
    assert _one(spark, values, sku_norm) == ["mapwav080bgrnxs", "3mf10263318105", "nan", "", "abc1"]


def test_invoice_qty(spark):
    values = ["1,621", " 12 ", "0", "-4", "abc", None, "2.9", "1e3"]
    assert _one(spark, values, invoice_qty) == [1621, 12, 1, 1, 1, 1, 2, 1000]


def test_variant_label_skips_blank_and_nan(spark):
    df = spark.createDataFrame([("S", None, "Red"), (" ", "nan", "x"), (None, None, None)],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(variant_label("a", "b", "c")).collect()]
    assert got == ["S / Red", "x", ""]
