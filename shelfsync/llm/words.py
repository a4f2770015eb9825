"""Vectorised word and shingle arithmetic on Arrow batches of text.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return. All arrays here are flat: the words of the
documents of a batch follow each other, and ``starts`` (one longer than the
batch) says where each document begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Odd 64-bit multipliers, one per word of a shingle, and the finisher's.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)
_SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and orders of them look random."""
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[1]
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``most`` bytes of text (1 MB); a longer text stands alone.

    After each batch, memory that Arrow keeps for reuse goes back to the system.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where each text's words start. A null has no words."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = parts.offsets.to_numpy().astype(np.int64)
    flat = parts.flatten()
    full = np.concatenate([[0], np.cumsum(pc.greater(pc.binary_length(flat), 0)
                                          .to_numpy(zero_copy_only=False))]).astype(np.int64)
    starts = full[ends - ends[0]]
    return (flat if starts[-1] == len(flat) else flat.filter(pc.greater(pc.binary_length(flat), 0))), starts


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every process, from eight bytes at a time."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = words.offsets.to_numpy() if hasattr(words, "offsets") else np.frombuffer(
        words.buffers()[1], np.int32, len(words) + 1, words.offset * 4)
    data = np.frombuffer(words.buffers()[2], np.uint8, ends[-1] - ends[0], ends[0])
    return hash_spans(data, (ends[:-1] - ends[0]).astype(np.int64), np.diff(ends).astype(np.int64))


def hash_spans(data: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes that begins at ``at`` and is ``left`` long."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
    out = left.astype(np.uint64)
    todo = slice(None)
    while len(at):
        bits = (np.minimum(left, 8) * 8).astype(np.uint64)
        part = eights[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - bits))
        out[todo] = mix(out[todo] * _FACTORS[2] + part)
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def window_hashes(words: np.ndarray) -> np.ndarray:
    """A hash per window of five words, also of windows that cross documents."""
    n = len(words) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n] * _FACTORS[0]
    for k in range(1, SHINGLE_WORDS):
        out = (out ^ (out >> np.uint64(29))) * _FACTORS[k] + words[k:n + k]
    return mix(out)


def inside(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of the first ``n`` windows of five words lie within one document."""
    whole = np.ones(max(n, 0), dtype=bool)
    for back in range(1, SHINGLE_WORDS):  # a window that starts up to four words before a document's end
        at = starts[1:] - back
        at = at[(at >= starts[:-1]) & (at < len(whole))]
        whole[at] = False
    return whole


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one per word or line) for each document."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles as 64-bit hashes, unsorted and with repeats, and where each text's start.

    A-Z count as lower case. A text of one to four words has its whole word
    sequence as its only shingle; a text without words has none.
    """
    words, starts = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    windows = window_hashes(hashes)
    keep = inside(starts, len(windows))
    n = np.diff(starts)
    counts = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(ends[-1], np.uint64)
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    whole = np.ones(len(out), dtype=bool)
    whole[ends[short]] = False
    out[whole] = windows[keep]
    for i in short:
        value = np.array([n[i]], np.uint64)
        for word in hashes[starts[i]:starts[i + 1]]:
            value = mix(value * _FACTORS[2] + word)
        out[ends[i]] = value[0]
    return out, ends
