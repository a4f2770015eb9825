"""Collocations, compared with counting all phrases of small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfsync.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def texts():
    rng = random.Random(3)
    words = ["the", "of", "river", "Stone", "ÉTÉ", "house-boat", "x" * 40, "日本", "new", "york", "city"]
    for k in range(300):
        parts = []
        for _ in range(rng.randint(0, 60)):
            parts.append(rng.choice(["new york", "New York City", "the the", "of the"]) if rng.random() < 0.2 else
                         rng.choice(words) if rng.random() < 0.8 else f"w{rng.randrange(400)}")
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " "]))
        yield "".join(parts), rng.choice(["en", "en", "de", None, ""])
    yield from [(None, "en"), ("", None), (" \n. ", "fr"), ("new york " * 5000, "en"), ("end", "en"), ("york", "en"), ("lonely", "xx")]


def brute_force(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for m in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= least]
        around = Counter()
        for p in found:
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    around[p[i:i + m]] = max(around[p[i:i + m]], f[p])
        rows = []
        for p in found:
            if 100 * around[p] < 50 * f[p]:
                score, k = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, t.decode(), -a, left, right, totals[lang], -s) for i, (s, a, t, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest,top,common", [(3, 2000, 2048), (3, 15, 50), (2, 2000, 20), (4, 2000, 20)])
def test_collocations_are_those_of_counting_everything(spark, monkeypatch, longest, top, common):
    monkeypatch.setattr(C, "COMMON_SHARE", common)
    monkeypatch.setattr(C, "ROUTE_WORDS", 5000)
    monkeypatch.setattr(C, "_RANKED_ROWS", 60)
    rows = list(texts())
    docs = spark.createDataFrame([(i, t, lang, None, "clash") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = C.collocations(docs, longest=longest, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, 10, top)


def test_no_texts_give_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert C.collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0


def test_quicksort_counts_weighted_prefixes():
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 6, (3, 500)).astype(np.uint64)
    keys[2, ::3] = 0
    n = rng.integers(1, 4, 500)
    got = {tuple(keys[:m, i].tolist()): int(c) for one, m, total in C.frequent_prefixes(keys, n, 20, 1) for i, c in zip(one, total)}
    right = Counter()
    for row, c in zip(keys.T.tolist(), n.tolist()):
        for m in (1, 2, 3):
            if row[m - 1]:
                right[tuple(row[:m])] += c
    assert got == {p: c for p, c in right.items() if c >= 20}


def test_counting_words_needs_memory_for_a_slice_only():
    text = " ".join(f"word{k % 50}" for k in range(400))
    batch = pa.record_batch([pa.array([text] * 2500), pa.array(["en"] * 2500)], ["text", "lang"])
    tracemalloc.start()
    for _ in C._count_words(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * batch.nbytes
