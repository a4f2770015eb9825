"""Sheets kept as CSV: whole files turned into rows of cells.

A file is decoded and parsed as a whole within one task, because quoted cells
may hold line breaks. Rows are as wide as they are in the file.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

UTF8, CP1252, LATIN1 = "utf-8", "windows-1252", "latin-1"
_ROWS_AT_ONCE = 10_000


def decode(content: bytes) -> tuple[str, str]:
    """The text of a file, and the first character set that reads all of its bytes."""
    for charset in (UTF8, CP1252):
        try:
            return content.decode(charset), charset
        except UnicodeDecodeError:
            pass
    return content.decode(LATIN1), LATIN1


def csv_rows(text: str) -> Iterator[list[str]]:
    """The rows of a CSV text without its empty lines."""
    csv.field_size_limit(sys.maxsize)
    return (r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if r)


def sheet_rows(files: DataFrame) -> DataFrame:
    """Rows of sheets given as ``file`` (any key, as text) and ``content``: ``file``, ``_row`` (from 1) and ``cells``.

    Empty cells are null. A file without rows gives none.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(file: str, first: int, cells: list[list[str | None]]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([file] * len(cells), pa.string()), pa.array(range(first, first + len(cells)), pa.int64()),
                                    pa.array(cells, pa.list_(pa.string()))], ["file", "_row", "cells"])

        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                first, cells = 1, []
                for row in csv_rows(decode(content.as_py() or b"")[0]):
                    cells.append([c or None for c in row])
                    if len(cells) == _ROWS_AT_ONCE:
                        yield batch_of(file, first, cells)
                        first, cells = first + len(cells), []
                yield batch_of(file, first, cells)

    return files.select("file", "content").mapInArrow(read, "file string, _row bigint, cells array<string>")


def read_sheets(spark: SparkSession, paths) -> DataFrame:
    """Rows of all CSV sheets below these paths; ``file`` is a sheet's path."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return sheet_rows(files.withColumnRenamed("path", "file"))
