"""Operators on documents, compared with plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsync.llm import edits, jaccard, licences, packing, personal, pieces, quality
from shelfsync.llm.tokens import encoder, tokenizer_path

DOCS = "doc_id long, text string, lang string, component_id string, n string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: originals, exact and edited copies, a shared passage, and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9)))
    passage = " ".join(word() for _ in range(60))
    out = []
    for k in range(40):
        words = [word() for _ in range(rng.choice([5, 30, 120, 400]))]
        out.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, len(words) // 25)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy).title() if rng.random() < 0.2 else " \t".join(copy))
        if k % 2:
            out.append(passage + "\n" + " ".join(word() for _ in range(80)))
    odd = [None, "", " \n\t ", "one two", "ONE  two", "é ü x", "same line\nsame line\nsame line", "a b c d e f " * 40, "x" * 60_000]
    return dict(enumerate(out + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash", "clash") for i, t in texts.items()], DOCS).repartition(3).cache()


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_similar_documents_are_those_of_brute_force(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_many_near_copies_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 300)
    rng = random.Random(8)
    first = [f"w{k}" for k in range(240)]
    texts = {}
    for i in range(2000):  # made-up copies with 3 to 12 words replaced, so that few pairs link
        words = list(first)
        for _ in range(rng.choice([3, 6, 9, 9, 9, 12, 12])):
            words[rng.randrange(len(words))] = f"x{i}-{rng.randrange(9)}"
        texts[i] = " ".join(words[rng.choice([0, 0, 60]):])
    ids = {}
    rows = [[ids.setdefault(s, len(ids)) for s in shingles(t)] for t in texts.values()]
    table = np.zeros((len(rows), len(first)), np.float32)
    common = {ids[s]: k for k, s in enumerate(sorted(shingles(" ".join(first)))) if s in ids}
    for i, row in enumerate(rows):
        table[i, [common[s] for s in row if s in common]] = 1
    both, size = table @ table.T, np.array([len(r) for r in rows])
    links = 100 * both >= 75 * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(links, True)
    root = np.arange(len(rows))
    while (new := np.where(links, root[None, :], len(rows)).min(axis=1, initial=len(rows))).tolist() != root.tolist():
        root = np.minimum(new, root)
    got = jaccard.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root.tolist()))
    assert 100 < len(set(root.tolist())) < 1900


def test_one_of_similar_documents_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = spark.createDataFrame([(3, text), (1, text), (1, text), (2, "other words here"), (4, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in jaccard.keep_one_of_similar(rows).collect()) == [1, 2, 4]


def test_packing_covers_every_token_once(docs, texts):
    size, encode = 64, encoder(tokenizer_path())
    rows = packing.pack_documents(docs, tokenizer_path(), size=size).collect()
    pieces_, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces_[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces_) == set(texts)
    for i, own in pieces_.items():
        ids = [*encode(texts[i] or "").tolist(), 0]
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            part = b"".join(x.to_bytes(4, "little") for x in ids[r.start:r.start + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= size
    assert sum(r.length for r in rows) >= 0.9 * size * len(places)


def test_fast_token_ids_are_the_librarys():
    from tokenizers import Tokenizer
    slow, encode = Tokenizer.from_file(tokenizer_path()), encoder(tokenizer_path())
    for text in [" " * 1_000_000 + "x", "", "  a  b\n\n c's 12,5  ", "a<|endoftext|>b", "日本語 العربية ½ ²", "🎉 x", "don't LL'", "\x00\r\n é́"]:
        assert encode(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_quality_thresholds_count_all_labelled_documents(spark):
    """Made-up texts: the last 1,000 of 7,000 good documents, in the order of their hashes, are full of symbols."""
    ids = [r.id for r in spark.range(7000).orderBy(F.xxhash64("id"), "id").collect()]
    plain = "one two three four five six seven eight nine ten eleven "
    rows = [(i, plain + ("twelve" if k < 6000 else "# $ % * " * (1 + k % 3))) for k, i in enumerate(ids)]
    labels = spark.createDataFrame([(i, 1) for i in ids], "doc_id long, quality int")
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert got.filter("not base_failed and not kept").count() <= 35


def test_quality_counts_and_verdicts(spark, docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(got[i])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                     len(lines) - len(set(lines)), len(repeated), failed, not failed)


def test_forest_rejects_unusual_texts_it_has_not_seen(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice(["the", "river", "stone", "walked", "early", "in", "house"]) + str(rng.randrange(99)) for _ in range(80))
    noisy = lambda: plain().replace(" ", "### ")
    rows = [(i, noisy() if i % 8 == 0 else plain()) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 8 != 0)) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    new = range(400, 800)
    assert sum(kept[i] for i in new if i % 8) >= 0.95 * 350
    assert sum(kept[i] for i in new if i % 8 == 0) <= 5


def test_short_lines_repeated_between_different_ones_are_rejected(spark):
    rng = random.Random(2)
    line = lambda: " ".join(rng.choice(["river", "stone", "early", "house"]) + str(rng.randrange(999)) for _ in range(8))
    # Usual texts repeat a line at most; the others have one after each line.
    rows = [(i, "\n".join(x for k in range(20) for x in [line()] + ["read more"] * (i % 8 == 0 or k < 2 * (i % 5 == 0)))) for i in range(800)]
    labels = spark.createDataFrame([(i, 1) for i in range(400) if i % 8], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert not any(r.base_failed for r in got.values())
    assert sum(got[i].kept for i in range(400, 800) if i % 8) >= 0.95 * 350
    assert not any(got[i].kept for i in range(400, 800) if i % 8 == 0)


def test_personal_data_in_strict_and_loose_formats(spark):
    # Made-up addresses and numbers.
    rows = {1: "mail ann.b@mail.example.com, not a@b; 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +1 (017) 555-7713",
            2: "call (017) 555-7713 now", 3: "isbn 978-3-16-148410-0", 4: None, 5: "", 6: "12345678901234 1.2.3.4.5.6.7.8",
            7: "x@" * 3000 + "y.z", 8: "9" * 50_000}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in personal.find_personal_data(df).collect()}
    assert got[1].spans == "email:5:27,ip:49:58,card:60:79,phone:80:97"
    assert (got[2].n_phone, got[2].spans) == (0, "phone:5:19")
    assert [got[i].spans for i in (3, 4, 5, 8)] == [""] * 4
    assert got[6].spans == "ip:15:22,ip:23:30"
    clean = {r.doc_id: r.text for r in personal.redact_personal_data(df).collect()}
    assert clean[1] == "mail [EMAIL], not a@b; 10.0.0.256 [IP], [CARD] [PHONE]"
    assert clean[2] == "call [PHONE] now" and clean[4] is None and clean[5] == ""


@pytest.mark.parametrize("text,found", [  # made-up numbers
    ("Tel 030 1234567 0171 2345678", ["030 1234567", "0171 2345678"]),
    ("call 017 555 7713 10.30", ["017 555 7713"]),
    ("call (017) 555-7713 12 people", ["(017) 555-7713"]),
    ("tel 06 12 34 56 78", ["06 12 34 56 78"]),
    ("call 017 555 7713 017 555 7714 017 555 7715", ["017 555 7713", "017 555 7714", "017 555 7715"]),
    ("call +1 (826) 555-4081 190.137.2.1234", ["+1 (826) 555-4081"]),
    ("order 12345678 2020", []),
])
def test_phone_numbers_next_to_other_numbers(text, found):
    spans = personal.find_spans(text, *personal.fit_candidates())[1]
    assert [(personal.KINDS[k], text[s:e]) for s, k, e in spans] == [("phone", x) for x in found]


def test_every_chunk_is_compared_with_the_original_library():
    from types import SimpleNamespace

    from sentencepiece import SentencePieceProcessor
    path = tokenizer_path("piece_bpe_32k.model")
    own, right = pieces.PieceCodec(path), SentencePieceProcessor(model_file=path)
    own.fast = SimpleNamespace(encode_batch_fast=lambda chunks, add_special_tokens: [SimpleNamespace(ids=[5]) for _ in chunks])
    for text in ["stock", "left", "shelves", "warehouse", "a count"]:
        assert own.encode([text])[0].tolist() == right.encode(text)


def test_pieces_are_those_of_the_original_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer_path("piece_bpe_32k.model")
    right = SentencePieceProcessor(model_file=path)
    odd = ["  two  spaces ", "日本 語🎉", "▁", "     five", "<s> <unk>", " "]
    own = pieces.codec(path)
    assert [i.tolist() for i in own.encode(odd)] == right.encode(odd) and own.differing == 0
    for r in pieces.encode_pieces(docs, path).collect():
        ids = right.encode(texts[r.doc_id] or "")
        assert (r.n_pieces, r.ids_crc32) == (len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        assert r.restored


def test_counts_after_edits_are_those_of_the_edited_text(spark, texts):
    rng, encode, rows, after = random.Random(2), encoder(tokenizer_path()), [], {}
    for i, text in texts.items():
        new, own = text or "", []
        for _ in range(5):
            start, removed = rng.randint(0, len(new) + 3), rng.choice([0, 1, 9, 800])
            inserted = rng.choice(["", " ", "word", " new words ", "\n\n", "'s"])
            own.append((start, removed, inserted))
            start = min(start, len(new))
            new = new[:start] + inserted + new[start + removed:]
        rows.append((i, text, own))
        after[i] = (len(encode(text or "")), len(encode(new)), len(new))
    df = spark.createDataFrame([*rows, (-1, "no edits", None)], "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    got = edits.count_edited(edits.index_tokens(df, tokenizer_path()), tokenizer_path()).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in got if r.doc_id >= 0} == after
    assert next(r for r in got if r.doc_id == -1).n_chars_encoded == 0


def test_edits_of_text_without_spaces_encode_a_part_only(spark):
    text = "今日は天気がとても良いので散歩しました。" * 1200
    df = spark.createDataFrame([(1, text, [(12_000, 0, "雨")]), (2, " " * 1_000_000, [(5, 1, "x")])],
                               "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    got = {r.doc_id: r for r in edits.count_edited(edits.index_tokens(df, tokenizer_path()), tokenizer_path()).collect()}
    encode = encoder(tokenizer_path())
    assert got[1].n_tokens_after == len(encode(text[:12_000] + "雨" + text[12_000:])) and got[1].n_chars_encoded < 2000
    assert got[2].n_tokens_after == len(encode(" " * 5 + "x" + " " * 999_994))


def test_licence_notices_are_named_and_lookalikes_are_not(spark):
    rows = [(1, "intro\nReleased under the MIT License.\nend"), (2, "Licensed under the Apache License, Version 2.0."),
            (3, "My driving licence was lost."), (4, None), (5, ""), (6, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0."),
            (7, "This work is licensed under the GNU General Public License, version 3.")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [
        (1, 1, "mit"), (2, 0, "apache"), (6, 0, "cc-by-nc"), (6, 1, "cc-by-nc"), (7, 0, "gpl")]


def test_reserved_rights_and_unlisted_licences_are_notices(spark):
    # Made-up notices.
    texts = {1: "Some text.\nAll rights reserved.", 2: "Copyright 2020 A. Writer. All rights reserved.", 3: "Licensed under the Eclipse Public License 2.0.",
             4: "Released under the Frobnicate License.", 5: "His licence to fish was revoked.", 6: "SPDX-License-Identifier: Zlib",
             7: "Licensed under CC BY-ND 4.0.", 8: "Released under the BSD License.", 9: "The license plate was lost.",
             10: "Dieses Werk steht unter der MIT-Lizenz.", 11: "This program is free software under the GPLv3.", 12: "Nothing is to be said about this."}
    got = {r.doc_id: r.family for r in licences.find_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: "all-rights-reserved", 2: "all-rights-reserved", 3: "unknown", 4: "unknown", 6: "unknown", 7: "cc-by-nd", 8: "bsd", 10: "mit", 11: "gpl"}


def test_licence_classifiers_are_small(spark):
    # The driver keeps dozens of copies of all coefficients while it fits them. The words are made up for the test.
    rng = random.Random(5)
    texts = [(k, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(300))) for k in range(60)]
    notice, family, *_ = licences._train(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sum(m.coefficientMatrix.numRows * m.coefficientMatrix.numCols for m in (notice, family.stages[-1])) < 150_000


def test_lines_of_unknown_words_are_no_notices(spark):
    # Made-up words.
    ordinary = "\n".join(f"wa{k} wo{k} wi{k % 7} we{k % 5}." for k in range(300))
    docs = spark.createDataFrame([(1, ordinary), (2, "Xyzzy plugh.\nOnhaed erin.\nReleased under the MIT License.")], "doc_id long, text string")
    assert [(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).collect()] == [(2, 2, "mit")]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (jaccard.similar_documents(none), packing.pack_documents(none, tokenizer_path()), quality.judge_quality(none, labels),
                personal.find_personal_data(none), pieces.encode_pieces(none, tokenizer_path("piece_bpe_32k.model")), licences.find_licences(none)):
        assert out.count() == 0


def test_similarity_join_leaves_no_shuffle_files(spark, docs):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
        found = set()
        while files.hasNext():
            name = files.next().getName()
            if name.startswith("shuffle_"):
                found.add(name)
        return found

    before = shuffles()
    jaccard.similar_documents(docs)
    end = time.time() + 20  # files are removed in the background
    while shuffles() - before and time.time() < end:
        time.sleep(0.5)
    assert not shuffles() - before
