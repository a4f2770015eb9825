"""Packing by length patterns: every token in one place, few sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfsync.llm import patterns
from shelfsync.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, sequence_id string, n string"


def test_every_token_is_packed_once_and_only_long_documents_are_cut(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["river", "stone", "a", "house"]) for _ in range(rng.choice([0, 3, 20, 60, 63, 200, 900]))) for _ in range(300)]
    texts += [None, "", " " * 600_000, "the " * 63, "the " * 64]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    size, encode = 64, encoder(tokenizer_path())
    out = patterns.pack_whole_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_path(), size=size).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for i, own in pieces.items():
        ids = np.append(encode(texts[i] or ""), 0).astype("<u4")
        at = 0
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length]))
            assert r.length == size or k == 0
            at += r.length
        assert at == len(ids) and len(own) == -(-len(ids) // size)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= size
    assert len(places) <= 1.02 * sum(r.length for r in out) / size + 1


@pytest.mark.parametrize("low,high,count", [(1, 900, 20_000), (300, 1900, 5000), (1, 2047, 400)])
def test_few_sequences(low, high, count):
    lengths = np.random.default_rng(count).integers(low, high, count)
    sequence, offset = patterns.pack_lengths(lengths.tolist(), 2048)
    fill = np.bincount(sequence, lengths)
    assert fill.max() <= 2048 and sorted(zip(sequence, offset)) == sorted(set(zip(sequence, offset)))
    # No fewer sequences are possible than all tokens fill, nor than there are documents over half of one.
    assert len(fill) <= 1.015 * max(lengths.sum() / 2048, (lengths > 1024).sum()) + 1


def test_repeats_use_up_the_histogram():
    all_patterns = patterns.full_patterns()
    assert (np.arange(1, patterns.STEPS + 1) @ all_patterns == patterns.STEPS).all() and all_patterns.sum(axis=0).max() == patterns.MOST_PARTS
    used = np.zeros(all_patterns.shape[1])
    used[[7, 900, 12_000]] = 40, 11, 300
    repeats = patterns.fit_repeats(all_patterns, all_patterns @ used)
    assert (repeats >= 0).all() and np.abs(all_patterns @ (repeats - used)).max() < 1


def test_an_empty_table_gives_no_sequences(spark):
    assert patterns.pack_whole_documents(spark.createDataFrame([], SCHEMA), tokenizer_path()).count() == 0
