"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree: its leaves are runs of whole words with
their characters and tokens, its inner nodes the sums below them. An edit finds
its leaves by the sums of characters; only these are encoded again, with a
neighbour where the edit touches the border between two leaves.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import words
from shelfsync.llm.tokens import encoder

LEAF_CHARS = 512
#: In byte-level vocabularies, a token always starts at a single space between words, and at a word after a full-width sign.
_BORDER = re.compile(r"(?<=[^\W_]|[.,;]) (?=[^\W_])|(?<=[。、，！？])(?=[^\W_])")


def leaf_lengths(text: str) -> list[int]:
    """Characters of each leaf: cut at the first border after every ``LEAF_CHARS`` characters."""
    out, at = [], 0
    while cut := _BORDER.search(text, at + LEAF_CHARS):
        out.append(cut.start() - at)
        at = cut.start()
    return [*out, len(text) - at]


class CountTree:
    """Segment tree over the leaves of one text."""

    def __init__(self, text: str, chars: list[int], tokens: list[int], encode: Callable[[str], np.ndarray]):
        self.encode, self.encoded = encode, 0
        self.size = 1 << max(len(chars) - 1, 0).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        ends = np.cumsum([0, *chars]).tolist()
        self.text = [text[a:b] for a, b in zip(ends[:-1], ends[1:])] + [""] * (self.size - len(chars))
        self.chars[self.size:self.size + len(chars)] = chars
        self.tokens[self.size:self.size + len(chars)] = tokens
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the place in it; the last filled leaf for the text's end."""
        at, rest, node = min(at, self.chars[1]), 0, 1
        if at == self.chars[1] and at:
            at, rest = at - 1, 1
        while node < self.size:
            node *= 2
            if at >= self.chars[node]:
                at -= self.chars[node]
                node += 1
        return node - self.size, at + rest

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text in a direction."""
        leaf += step
        while 0 <= leaf < self.size and not self.text[leaf]:
            leaf += step
        return leaf if 0 <= leaf < self.size else None

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start``; what lies beyond the text's end is ignored."""
        start = min(max(start, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - start)
        first, at = self._find(start)
        last = max(first, self._find(start + removed)[0])
        old = "".join(self.text[first:last + 1])
        new = old[:at] + inserted + old[at + removed:]
        while (before := self._beside(first, -1)) is not None and not _BORDER.match((self.text[before][-1:] + new)[:3], 1):
            first, new = before, self.text[before] + new
        while (after := self._beside(last, 1)) is not None and not _BORDER.match(new[-1:] + self.text[after][:2], 1):
            last, new = after, new + self.text[after]
        self.encoded += len(new)
        for leaf in range(first, last + 1):
            self.text[leaf] = new if leaf == first else ""
            self.chars[self.size + leaf] = len(self.text[leaf])
            self.tokens[self.size + leaf] = len(self.encode(new)) if leaf == first else 0
        low, high = (self.size + first) // 2, (self.size + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def index_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``leaf_chars`` and ``leaf_tokens``, the leaves of each document's tree, to be stored with it.

    ``docs`` has ``doc_id``, ``text`` and ``edits``; other columns are dropped.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in words.slices(batches):
            chars, tokens = [], []
            for text in batch["text"].to_pylist():
                lengths = leaf_lengths(text or "")
                ends = np.cumsum([0, *lengths]).tolist()
                chars.append(lengths)
                tokens.append([len(encode(text[a:b])) if text else 0 for a, b in zip(ends[:-1], ends[1:])])
            kind = pa.list_(pa.int32())
            yield pa.record_batch([*batch.columns, pa.array(chars, kind), pa.array(tokens, kind)],
                                  [*batch.schema.names, "leaf_chars", "leaf_tokens"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.col("edits").cast("array<struct<start:long,removed:long,inserted:string>>").alias("edits"))
    return docs.mapInArrow(index, "doc_id long, text string, edits array<struct<start:long,removed:long,inserted:string>>, "
                                  "leaf_chars array<int>, leaf_tokens array<int>")


def count_edited(indexed: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts before and after each document's ``edits``, applied in order.

    Takes what ``index_tokens`` returns, fresh or stored. An edit replaces
    ``removed`` characters from ``start`` by ``inserted``. Returns one row per
    input row: ``doc_id``, ``n_tokens``, ``n_tokens_after``, ``n_chars_after``
    and ``n_chars_encoded``, the characters that had to be encoded again. Null
    texts count as empty; null edits, or null numbers in them, change nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in words.slices(batches):
            rows = []
            for doc, text, edits, chars, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                tree = CountTree(text or "", chars, tokens, encode)
                before = tree.tokens[1]
                for e in edits or ():
                    if e and e["start"] is not None and e["removed"] is not None:
                        tree.edit(e["start"], e["removed"], e["inserted"] or "")
                rows.append((doc, before, tree.tokens[1], tree.chars[1], tree.encoded))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                  ["doc_id", "n_tokens", "n_tokens_after", "n_chars_after", "n_chars_encoded"])

    return indexed.select("doc_id", "text", "edits", "leaf_chars", "leaf_tokens").mapInArrow(
        count, "doc_id long, n_tokens long, n_tokens_after long, n_chars_after long, n_chars_encoded long")
