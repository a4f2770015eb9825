"""Operators on web pages, URLs and embeddings, and the whole pipeline."""

from __future__ import annotations

import math
import os
import time
from fractions import Fraction

import numpy as np
import pytest

from shelfsync.llm import neighbours, urls, webpages


def exact(rows, k):
    """Brute-force neighbours of every fifth id."""
    out = {}
    for q, v in rows:
        if q % 5 == 0:
            score = [(-sum(a * b for a, b in zip(v, w)) / math.sqrt(sum(a * a for a in v)) / math.sqrt(sum(b * b for b in w)), i)
                     for i, w in rows if i != q]
            out[q] = [i for s, i in sorted((round(s, 12), i) for s, i in score)[:k]]
    return out


@pytest.mark.parametrize("exactness,recall", [(1.0, 1.0), (0.6, 0.9)])
def test_neighbours_against_brute_force(spark, exactness, recall):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + 0.4 * rng.normal(size=12)).tolist()) for i in range(1500)]
    rows += [(1500 + i, rows[0][1]) for i in range(300)]  # many equal vectors
    odd = [(2000, None), (2005, []), (2010, [0.0] * 12), (2015, [float("nan")] * 12), (2020, [None] * 12), (2025, [float("inf")] * 12), (2030, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    want, got = exact(rows, 5), {}
    for r in neighbours.nearest_vectors(df, df.filter("vec_id % 5 = 0"), exactness=exactness).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(want)
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= recall
    assert got[0] == want[0]


def test_repeated_rows_and_parallel_vectors_leave_all_neighbours(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(200)]
    rows += [(1000 - i, [x * (i + 1) for x in rows[0][1]]) for i in range(40)]  # one direction, many lengths
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want, got = exact(rows, 5), {}
    for r in neighbours.nearest_vectors(once.union(once).union(once), once.filter("vec_id % 5 = 0"), exactness=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == want


def test_scores_are_cosines_of_the_original_vectors(spark):
    rng = np.random.default_rng(6)
    rows = {i: (rng.normal(size=7) * 10.0 ** rng.choice([-150, 0, 200])).tolist() for i in range(60)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(df, df.filter("vec_id % 5 = 0"), exactness=1.0).collect()
    assert len(got) == 60
    for r in got:
        a, b = ([Fraction(x) / Fraction(max(map(abs, v))) for x in v] for v in (rows[r.query_id], rows[r.vec_id]))
        right = float(sum(x * y for x, y in zip(a, b))) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
        assert abs(r.score - right) < 1e-15


def test_article_text_with_odd_names_and_attributes_stays():
    # Made-up pages.
    text = lambda k: f"Sentence number {k} of this text is long enough to count as prose. " * 3
    page = (f"<body><nav class=menu><a href=/>Home</a></nav><article><h1>Title</h1><p title=it's>{text(1)}</p>"
            f"<section class='social-policy'><p>{text(2)}</p></section><div class='social-links'>Follow us</div><p>It's {text(3)}</p></article></body>")
    got = webpages.main_text(page).split("\n")
    assert got == ["Title", text(1).strip(), text(2).strip(), "It's " + text(3).strip()]


def test_deeply_nested_pages_take_seconds():
    begun = time.monotonic()
    for tag in ("div", "span", "li", "b"):
        assert webpages.main_text(f"<{tag}>" * 100_000 + "word " * 50 + f"</{tag}>" * 100_000) == ("word " * 50).strip()
    assert time.monotonic() - begun < 60


def test_neighbours_of_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in neighbours.nearest_vectors(df, df.filter("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert neighbours.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    rows = [(1, "http://A.Example.com/en/1?x=1"), (2, "https://www.example.com/en/"), (3, "http://b.net/es/2#t"), (4, "http://x.com"),
            (5, None), (6, "no scheme"), (7, "http://buy-cheap-now-4-u.org/1?a=1&b=2"), (8, "http://library.org/history/"), (9, "http://notexample.com/en/")]
    labelled = [(f"http://buy-{i}-cheap-{w}.org/{i}?a={i}&b=2", True) for i in range(60) for w in ("x", "now")]
    labelled += [(f"http://{w}.org/{w}/", False) for i in range(60) for w in ("museum" + "abcdefgh"[i % 8], "press" + "ijklmnop"[i % 8] * (i % 5))]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                                spark.createDataFrame(labelled, "url string, blocked boolean"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (1, 2, 3)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.net", "/es/2", "net/es/", "block")]
    assert (got[4].path, got[4].rule) == ("", None) and got[9].rule == "com/"
    assert [(got[i].host, got[i].path) for i in (5, 6)] == [("", "")] * 2
    assert (got[7].verdict, got[8].verdict) == ("block", "allow")


@pytest.mark.parametrize("page,text", [
    ("<body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class='ad'>Buy this now, it is cheap.</div>"
     "<article><h1>A &amp; B</h1><p><b>First  part.<br><p>Second\n part &lt;i&gt; 1 < 2.</article><footer>&copy; x</footer>",
     "A & B\nFirst part.\nSecond part <i> 1 < 2."),
    ("<div id=menu><a>one</a> <a>two</a></div><div id=content><p>Long enough text of the page.</p><p>More text of the page.</p></div>"
     "<div class=comments><p>I think this is wrong, said a reader at length.</p></div>", "Long enough text of the page.\nMore text of the page."),
    ("<body><div class=post><h1>A headline</h1><section class=intro><p>" + "An introduction of some length. " * 4 + "</p></section><div class=entry>"
     + "<p>This is one of five paragraphs of the entry.</p>" * 5 + "</div></div><div class=links><a href=/>Home</a> or <a href=/b>back</a></div>",
     "A headline\n" + ("An introduction of some length. " * 4).strip() + "\nThis is one of five paragraphs of the entry." * 5),
    ("<body><div class='container no-sidebar'><p>The text of the page.</p></div></body>", "The text of the page."),
    ("<body><form action=/><div id=content><p>The text of the page.</p></div></form></body>", "The text of the page."),
    ("<script>var a = '</p>';</script>", ""), ("", ""), (None, ""), ("just text", "just text"), ("<p", ""),
])
def test_main_text(spark, page, text):
    row = webpages.extract_main_text(spark.createDataFrame([(1, None, page, 0)], "page_id long, url string, html string, text int")).first()
    assert (row.page_id, row.url, row.text, row.n_chars) == (1, None, text, len(text))


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    base = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, base, "en", "s", 1), (2, base + " more", "en", "s", 1), (3, "too short", "en", "s", 1), (4, None, "en", "s", None),
            (5, " ".join(f"other{i} text" for i in range(40)) + " ann@mail.example.com", "en", "s", 1)]  # made-up address
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 5}
