"""Packing of whole documents into few token sequences, by patterns fitted to the histogram of their lengths.

A pattern is a handful of lengths that fill a sequence, such as 1200 + 600 +
248. Non-negative least squares finds how often each pattern must repeat to
use up the documents of every length. The rounded counts are packed, the last
document of each sequence being the longest that still fits, and what remains
goes where it fits best. Documents are dealt at random to teams of a fixed
size that pack on their own, so no task holds more than one team.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import words
from shelfsync.llm.tokens import encoder
from shelfsync.session import run_dir
from shelfsync.sources.sinks import write_and_read

#: Pieces that are packed together. Padding falls with more of them, by under one sequence a team.
TEAM_PIECES = 1 << 16
#: Steps of the histogram, and the most documents of a pattern.
STEPS, MOST_PARTS = 128, 4
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECE + ", sequence_id long, offset long"
_NAMES = [x.split()[0] for x in _PLACED.split(", ")]


@lru_cache(maxsize=1)
def full_patterns(steps: int = STEPS, most: int = MOST_PARTS) -> np.ndarray:
    """All ways to fill a sequence of ``steps`` steps with up to ``most`` lengths: one column each, one row per length."""
    found, growing = [], [((), steps)]
    for _ in range(most):
        longer = []
        for parts, room in growing:
            top = min(room, parts[-1] if parts else steps)
            if room <= top:
                found.append((*parts, room))
            longer += [((*parts, x), room - x) for x in range(1, min(top, room - 1) + 1)]
        growing = longer
    out = np.zeros((steps + 1, len(found)))
    for column, parts in enumerate(found):
        np.add.at(out[:, column], list(parts), 1)
    return out[1:]


def fit_repeats(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the patterns whose sum is closest to ``wanted``, by the active-set method."""
    repeats = np.zeros(patterns.shape[1])
    active: list[int] = []
    for _ in range(4 * len(wanted)):
        gain = patterns.T @ (wanted - patterns[:, active] @ repeats[active])
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] < 0.5:  # no pattern would use up another document
            break
        active.append(best)
        while True:
            free = np.linalg.lstsq(patterns[:, active], wanted, rcond=None)[0]
            low = free <= 0
            if not low.any():
                break
            now = repeats[active]
            step = (now[low] / np.maximum(now[low] - free[low], 1e-12)).min()
            moved = now + step * (free - now)
            repeats[active] = np.where(moved > 1e-9, moved, 0)
            active = [p for p in active if repeats[p] > 0]
            if not active:
                return repeats
        repeats[active] = free
    return repeats


class _Stock:
    """Documents still to be packed, by length."""

    def __init__(self, lengths: list[int]):
        self.held = defaultdict(list)
        for k, length in enumerate(lengths):
            self.held[length].append(k)
        self.lengths = sorted(self.held)

    def take(self, most: int, over: int = 0) -> tuple[int, int] | None:
        """The longest document of at most ``most`` and more than ``over`` tokens, with its length."""
        at = bisect_right(self.lengths, most) - 1
        if at < 0 or self.lengths[at] <= over:
            return None
        length = self.lengths[at]
        own = self.held[length]
        document = own.pop()
        if not own:
            self.lengths.pop(at)
        return document, length

    def give_back(self, documents: Iterable[tuple[int, int]]) -> None:
        for document, length in documents:
            if not self.held[length]:
                insort(self.lengths, length)
            self.held[length].append(document)


def pack_lengths(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """The sequence and offset of each of these lengths, none of which is cut."""
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    stock, rooms, used = _Stock(lengths), [], 0

    def put(document: int, length: int, into: int, room: int) -> int:
        sequence[document], offset[document] = into, size - room
        return room - length

    step = -(-size // STEPS)
    steps = np.clip((np.array(lengths, np.int64) + step // 2) // step, 1, STEPS)
    patterns = full_patterns()
    repeats = fit_repeats(patterns, np.bincount(steps, minlength=STEPS + 1)[1:STEPS + 1].astype(float))
    for p in np.argsort(-repeats, kind="stable"):
        parts = np.repeat(np.arange(1, STEPS + 1), patterns[:, p].astype(int))[::-1].tolist()
        for _ in range(round(repeats[p])):
            taken, room = [], size
            for part in parts[:-1]:
                taken.append(stock.take(min(part * step + (step - 1) // 2, room), over=part * step - step // 2 - 1))
                room -= taken[-1][1] if taken[-1] else 0
            taken.append(stock.take(room, over=room - 2 * step))  # the last one fills the room as far as it can
            if None in taken:  # no longer in stock
                stock.give_back(filter(None, taken))
                break
            room = size
            for document, length in taken:
                room = put(document, length, used, room)
            if room:
                insort(rooms, (room, used))
            used += 1
    while taken := stock.take(size):  # the rest, longest first, each where it fits best
        at = bisect_left(rooms, (taken[1], -1))
        if at < len(rooms):
            room, into = rooms.pop(at)
        else:
            room, into, used = size, used, used + 1
        room = put(*taken, into, room)
        if room:
            insort(rooms, (room, into))
    return sequence, offset


def pack_whole_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into few sequences of up to ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Only a
    document longer than a sequence is cut: its last pieces are full, the
    first takes what is left. Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (tokens before it), ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``sequence_id``
    and ``offset``. A null text counts as empty and gives its end token.
    Repeated rows are packed as often as they occur, rows without ``doc_id``
    with a null id. An empty table gives no rows. ``tokenizer`` is a file that
    every executor can open.
    """
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, full, seen = encoder(tokenizer), TaskContext.get().partitionId() << 33, 0, 0
        for batch in words.slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start, end, piece = 0, len(ids) % size or size, 0
                while start < len(ids):
                    part = ids[start:end]
                    whole = len(part) == size
                    rows.append((doc, piece, start, len(part), zlib.crc32(part), task + full if whole else None, 0, task + seen))
                    start, end, piece, full, seen = end, end + size, piece + 1, full + whole, seen + 1
            yield pa.RecordBatch.from_pylist([dict(zip([*_NAMES, "deal"], r)) for r in rows], schema=pieces)

    pieces = pa.schema([(n, pa.int32() if n == "piece" else pa.int64()) for n in [*_NAMES, "deal"]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team = pa.Table.from_batches(list(batches), schema=pa.schema(list(pieces)[:-1]))
        if team.num_rows:
            sequence, offset = pack_lengths(team["length"].to_pylist(), size)
            first = (1 << 62) + (TaskContext.get().partitionId() << 33)
            team = team.set_column(5, "sequence_id", pa.array(np.array(sequence) + first)).set_column(6, "offset", pa.array(offset, pa.int64()))
        yield from team.to_batches()

    cut_up = write_and_read(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                            .mapInArrow(cut, _PLACED + ", deal long"), f"{run_dir(spark, 'packing')}/pieces")
    left = cut_up.filter("sequence_id is null")
    teams = left.count() // TEAM_PIECES + 1
    packed = left.repartition(teams, "deal").sortWithinPartitions("deal").select(*_NAMES).mapInArrow(pack, _PLACED)
    return cut_up.filter("sequence_id is not null").select(*_NAMES).union(packed)
