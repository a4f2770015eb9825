"""Raw export files: per-file character sets, header discovery, sheet items.

Store exports and spreadsheets arrive as CSV files whose character set
differs per file and whose real header row may sit below a title block.
Everything is decided per file with grouped aggregations over a distributed
text or CSV scan; only per-file decisions (one row per file) or one header
row reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.numbers import invoice_qty
from shelfsync.functions.text import JUNK_SKUS, strip_ws
from shelfsync.operators.invoices import DESC_KEYWORDS, QTY_KEYWORDS, SKU_KEYWORDS
from shelfsync.sources.sheets import CP1252, LATIN1, UTF8, read_sheets

# Bytes 0x80-0x9F: ISO-8859-1 reads them as C1 controls, windows-1252 as
# printable characters. The mapping comes from Python's own codecs; the five
# bytes windows-1252 leaves undefined are reported separately.
_HIGH = bytes(range(0x80, 0xA0))
_LATIN1_CHARS = _HIGH.decode("latin-1")
_CP1252_CHARS = _HIGH.decode("cp1252", errors="replace")
CP1252_FROM = "".join(a for a, b in zip(_LATIN1_CHARS, _CP1252_CHARS) if b != "�")
CP1252_TO = "".join(b for b in _CP1252_CHARS if b != "�")
CP1252_UNDEFINED = [f"{x:02X}" for x, b in zip(_HIGH, _CP1252_CHARS) if b == "�"]


def detect_charsets(spark: SparkSession, paths) -> DataFrame:
    """(file, charset) per file: UTF-8 if every line is valid UTF-8, else
    windows-1252 unless a byte undefined there occurs, else Latin-1."""
    t = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), "value")
    pairs = "|".join(CP1252_UNDEFINED)
    odd = F.hex(F.col("value").cast("binary")).rlike(f"^(..)*?({pairs})")
    per = t.groupBy("file").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
                                F.bool_or(odd).alias("undefined"))
    cs = F.when(F.col("utf8"), F.lit(UTF8)).when(F.col("undefined"), F.lit(LATIN1)) \
        .otherwise(F.lit(CP1252))
    return per.select("file", cs.alias("charset"))


def route_export_charsets(spark: SparkSession, paths, header: bool = True) -> DataFrame:
    """Read CSV exports whose character set differs per file into one table.

    UTF-8 files are read as UTF-8; the others as ISO-8859-1, and windows-1252
    files then have their 0x80-0x9F characters translated. Columns
    ``source_file`` and ``charset`` tell where each row came from.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    decided = {r["file"]: r["charset"] for r in detect_charsets(spark, paths).collect()}
    parts = []
    for enc, files in ((UTF8, [f for f, c in decided.items() if c == UTF8]),
                       ("ISO-8859-1", [f for f, c in decided.items() if c != UTF8])):
        if not files:
            continue
        df = (spark.read.option("header", header).option("encoding", enc)
              .option("multiLine", True).csv(files)
              .withColumn("source_file", F.col("_metadata.file_path")))
        if enc != UTF8:
            cp = [f for f in files if decided[f] == CP1252]
            is_cp = F.col("source_file").isin(cp)
            df = df.select(*[
                F.when(is_cp, F.translate(F.col(f"`{c}`"), CP1252_FROM, CP1252_TO))
                .otherwise(F.col(f"`{c}`")).alias(c) if c != "source_file" else F.col(c)
                for c in df.columns])
        charset = F.create_map(*[F.lit(x) for kv in decided.items() for x in kv])
        parts.append(df.withColumn("charset", F.element_at(charset, F.col("source_file"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# ------------------------------------------------------------ header discovery

# Warehouse headers accepted for each canonical column, in priority order.
WAREHOUSE_HEADER_SYNONYMS = {
    "sku": ["sku#", "sku", "item code", "article", "ref"],
    "upc": ["upc/ean#", "upc", "ean", "barcode"],
    "wh_bin": ["location", "bin", "bin name", "loc"],
    "stock_qty": ["stock qty", "stock_qty", "qty", "quantity", "stock", "on hand", "on_hand"],
    "brand": ["brand"],
    "product_type": ["type"],
    "description": ["description", "desc", "name"],
    "gender": ["gender"],
    "color": ["color", "colour"],
    "size": ["size"],
}


def warehouse_headers(rows: DataFrame) -> DataFrame:
    """Header row of each sheet: ``file``, ``head_row`` and ``places`` (canonical column -> cell number).

    The header is the first row that names both an SKU and a stock column, so
    titles and notes above it do not matter. Where several cells name the same
    column, the synonym listed first decides, then the leftmost cell.
    """
    known = [(name, target, rank) for target, names in WAREHOUSE_HEADER_SYNONYMS.items()
             for rank, name in enumerate(names)]
    synonyms = rows.sparkSession.createDataFrame(known, "name string, target string, rank int")
    named = (rows.select("file", "_row", F.posexplode("cells").alias("pos", "cell"))
             .withColumn("name", F.lower(strip_ws("cell"))).join(F.broadcast(synonyms), "name"))
    best = named.groupBy("file", "_row", "target").agg(F.min(F.struct("rank", "pos")).alias("b"))
    places = best.groupBy("file", "_row").agg(
        F.map_from_entries(F.collect_list(F.struct("target", F.col("b.pos") + 1))).alias("places"))
    return (places.where(F.map_contains_key("places", "sku") & F.map_contains_key("places", "stock_qty"))
            .groupBy("file").agg(F.min("_row").alias("head_row"), F.min_by("places", "_row").alias("places")))


def discover_warehouse_header(rows: DataFrame) -> DataFrame:
    """Warehouse rows below each sheet's header, columns mapped by synonyms.

    Returns the raw warehouse layout (``source_row``, a file and a row in it,
    plus the canonical text columns) ready for ``canonical_warehouse``; a sheet without an SKU or a
    stock column is refused.
    """
    heads = warehouse_headers(rows)
    refused = rows.select("file").distinct().join(heads, "file", "left_anti").first()
    if refused:
        raise ValueError(f"warehouse sheet {refused['file']}: no header with an SKU and a stock column")
    data = rows.join(heads, "file").where(F.col("_row") > F.col("head_row"))
    return data.select(F.struct("file", "_row").alias("source_row"), *[
        F.when(F.map_contains_key("places", t), F.try_element_at("cells", F.try_element_at("places", F.lit(t))))
        .otherwise(F.lit(None if t == "upc" else "")).alias(t) for t in WAREHOUSE_HEADER_SYNONYMS])


# ---------------------------------------------------------------- sheet items

def _first_header(headers: Column, keywords) -> Column:
    """1-based index of the first header (column order) containing any keyword."""
    def hit(h):
        lowered = F.lower(F.coalesce(h, F.lit("")))
        out = F.lit(False)
        for kw in keywords:
            out = out | lowered.contains(kw)
        return out
    return F.array_position(F.transform(headers, hit), True)


def sheet_items_from_files(spark: SparkSession, paths) -> DataFrame:
    """Invoice spreadsheet items from many CSV files, each with its own header."""
    return sheet_items(read_sheets(spark, paths))


def sheet_items(rows: DataFrame) -> DataFrame:
    """Invoice items in rows of sheets (``file``, ``_row``, ``cells``).

    Each file's first row is its header; SKU, description and quantity
    columns are the first columns (in column order) whose header contains a
    keyword. Rows with a junk SKU are dropped.
    """
    heads = rows.groupBy("file").agg(F.min_by(F.struct("_row", "cells"), "_row").alias("h"))
    cols = heads.select("file", F.col("h._row").alias("head_row"),
                        _first_header(F.col("h.cells"), SKU_KEYWORDS).alias("si"),
                        _first_header(F.col("h.cells"), DESC_KEYWORDS).alias("di"),
                        _first_header(F.col("h.cells"), QTY_KEYWORDS).alias("qi"))
    body = rows.join(cols, "file").where(F.col("_row") > F.col("head_row"))

    def cell(idx, missing):
        v = F.try_element_at("cells", idx.cast("int"))
        return F.when(idx > 0, strip_ws(F.coalesce(v, F.lit("nan")))).otherwise(F.lit(missing))

    qi = F.col("qi")
    qty = F.when(qi > 0, invoice_qty(F.coalesce(F.try_element_at("cells", qi.cast("int")),
                                                F.lit("nan")))).otherwise(F.lit(1).cast("bigint"))
    out = body.select("file", F.col("_row").alias("row"), cell(F.col("si"), "").alias("sku"),
                      cell(F.col("di"), "").alias("description"), qty.alias("qty"))
    return out.where(~F.lower("sku").isin(*JUNK_SKUS))
