"""Packing of documents into token sequences of fixed length, online and in bounded space.

Each task keeps a fixed number of open sequences. A document's tokens are cut
at the sequence length; full pieces are sequences of their own, and the rest
goes to the open sequence that it fills best. If it fits none, the fullest
one is closed. What is open at the end of a task is merged: its pieces are
packed again, longest first, together with those of other tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import words
from shelfsync.llm.tokens import encoder
from shelfsync.session import shared_dir

OPEN_SEQUENCES = 64
#: Tasks whose leftovers are merged together.
MERGED_TASKS = 16
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLACED = _PIECE + ", sequence_id long, offset long, closed boolean"


class _Packer:
    """Places pieces; ``closed`` holds the finished ones with their sequence and offset."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.rooms: list[tuple[int, int]] = []  # free tokens and id of each open sequence, fullest first
        self.held: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []

    def place(self, piece: tuple) -> None:
        length = piece[2]
        if length == self.size:  # needs no open sequence
            self.closed.append((*piece, self.next_id, 0))
            self.next_id += 1
            return
        at = bisect_left(self.rooms, (length, -1))
        if at < len(self.rooms):
            room, sequence = self.rooms.pop(at)
        else:
            if len(self.rooms) >= OPEN_SEQUENCES:
                self._close(self.rooms.pop(0)[1])
            room, sequence = self.size, self.next_id
            self.next_id += 1
        self.held.setdefault(sequence, []).append((*piece, sequence, self.size - room))
        if room == length:
            self._close(sequence)
        else:
            insort(self.rooms, (room - length, sequence))

    def _close(self, sequence: int) -> None:
        self.closed += self.held.pop(sequence)

    def take(self, closed: bool = True) -> pa.RecordBatch:
        """The finished pieces since the last call, or with ``closed=False`` those still open."""
        rows = self.closed if closed else [p for pieces in self.held.values() for p in pieces]
        if closed:
            self.closed = []
        columns = list(zip(*rows)) or [()] * 7
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array([closed] * len(rows), pa.bool_())],
                               [x.split()[0] for x in _PLACED.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into sequences of ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and still gives its end token. Returns one row per
    piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit numbers,
    ``doc_tokens``, and its place, ``sequence_id`` and ``offset``. Repeated
    rows are packed as often as they occur; rows without ``doc_id`` are packed
    with a null id. ``tokenizer`` is a file that every executor can open.
    """
    shared_dir(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), _Packer(size, TaskContext.get().partitionId() << 33)
        for batch in words.slices(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    packer.place((doc, start, len(part), zlib.crc32(part), len(ids)))
            yield packer.take()
        yield packer.take(closed=False)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(size, (1 << 62) + (TaskContext.get().partitionId() << 33))
        for batch in batches:
            for piece in zip(*(c.to_pylist() for c in batch.columns)):
                packer.place(piece)
            yield packer.take()
        for _, sequence in packer.rooms:
            packer._close(sequence)
        yield packer.take()

    placed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(pack, _PLACED).checkpoint())
    left = placed.filter("not closed").withColumn("team", F.shiftright("sequence_id", 33))
    teams = (left.agg(F.max("team")).first()[0] or 0) // MERGED_TASKS + 1
    columns = [x.split()[0] for x in _PIECE.split(", ")]
    merged = (left.repartition(teams, F.pmod("team", F.lit(teams)))
              .sortWithinPartitions(F.desc("length"), "doc_id", "start", "sequence_id", "offset")
              .select(*columns).mapInArrow(merge, _PLACED))
    return placed.filter("closed").union(merged).drop("closed")
