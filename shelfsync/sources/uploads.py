"""Uploaded stock files: CSV of any character set and header layout, kept as bytes in a table.

Each file is decoded and parsed as a whole within one task, because quoted
cells may hold line breaks and the header may stand below a title block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.sources.files import WAREHOUSE_HEADER_SYNONYMS
from shelfsync.sources.sheets import csv_rows, decode

INVENTORY, WAREHOUSE, INVOICE = "inventory", "warehouse", "invoice"

_OPTIONS = {f"option{k}_{part}": [f"option{k} {part}"] for k in (1, 2, 3) for part in ("name", "value")}
_SKU = WAREHOUSE_HEADER_SYNONYMS["sku"]
#: Headings accepted for each column, the first present one counting.
HEADINGS = {
    INVENTORY: {"sku": _SKU, "on_hand": ["on hand (current)"], "handle": ["handle"], "title": ["title"], "location": ["location"],
                "bin_name": ["bin name"], **_OPTIONS,
                **{c: [f"{c} (not editable)", c] for c in ("incoming", "unavailable", "committed", "available")}},
    WAREHOUSE: WAREHOUSE_HEADER_SYNONYMS,
}
_STOCK = {INVENTORY: "on_hand", WAREHOUSE: "stock_qty"}
CELLS = sorted({c for columns in HEADINGS.values() for c in columns})
_SCHEMA = pa.schema([("file_id", pa.int64()), ("kind", pa.string()), ("store", pa.string()), ("export_file", pa.string()),
                     ("exported_at", pa.timestamp("us", tz="UTC")), ("charset", pa.string()), ("problem", pa.string()),
                     ("row_no", pa.int64()), *((c, pa.string()) for c in CELLS)])
_ROWS_AT_ONCE = 10_000


def _places(header: list[str], kind: str) -> dict[str, int]:
    """The cell of each known column."""
    names = [h.strip().lower() for h in header]
    found = {c: next((names.index(h) for h in headings if h in names), None) for c, headings in HEADINGS[kind].items()}
    return {c: k for c, k in found.items() if k is not None}


def parse(text: str, kind: str) -> tuple[str | None, Iterator[dict[str, str | None]]]:
    """Why a file cannot be loaded, if so, and its rows below the header."""
    rows = csv_rows(text)
    header = next((r for r in rows if sum(bool(c.strip()) for c in r) >= 3), None)
    if header is None:
        return "no header", iter(())
    places = _places(header, kind)
    missing = [c for c in ("sku", _STOCK[kind]) if c not in places]
    if missing:
        return f"missing column(s) {', '.join(missing)}", iter(())
    return None, ({c: r[k] or None if k < len(r) else None for c, k in places.items()} for r in rows)


def read_uploads(uploads: DataFrame) -> DataFrame:
    """All rows of the uploaded inventory and warehouse files, as text.

    Each file also gives one row without ``row_no``, with its ``charset`` and
    the ``problem`` that keeps it from being read, if any.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                file = {c: batch[c][k].as_py() for c in ("file_id", "kind", "store", "export_file", "exported_at")}
                text, charset = decode(batch["content"][k].as_py() or b"")
                problem, rows = parse(text, file["kind"])
                out = [file | {"charset": charset, "problem": problem}]
                for row_no, row in enumerate(rows, 1):
                    out.append(file | row | {"row_no": row_no})
                    if len(out) == _ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(out, _SCHEMA)
                        out = []
                yield pa.RecordBatch.from_pylist(out, _SCHEMA)

    files = uploads.where(F.col("kind").isin(INVENTORY, WAREHOUSE)).select(
        F.col("file_id").cast("bigint").alias("file_id"), "kind", "store", F.col("file_name").alias("export_file"),
        F.col("uploaded_at").cast("timestamp").alias("exported_at"), "content")
    tasks = 4 * uploads.sparkSession.sparkContext.defaultParallelism
    return files.repartition(tasks, "file_id").mapInArrow(
        read, "file_id bigint, kind string, store string, export_file string, exported_at timestamp, charset string, "
              "problem string, row_no bigint, " + ", ".join(f"{c} string" for c in CELLS))
