"""SKU corrections, hours of waiting and product search against plain versions, on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta

import pytest

from shelfsync.operators import corrections, search, waiting
from shelfsync.plans import stock


def one_slip(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours makes ``a`` into ``b``."""
    if abs(len(a) - len(b)) == 1:
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    if len(a) != len(b):
        return False
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


@pytest.mark.parametrize("seed", [1, 2])
def test_corrections_use_each_sku_once(spark, seed):
    rnd = random.Random(seed)
    keys = list({"".join(rnd.choice("ab1") for _ in range(rnd.randrange(0, 6))) for _ in range(150)})
    facts = [(k, rnd.choice(["wh_only", "store_only", "matched"]), f"W {k}", f"S {k}", rnd.randrange(6), rnd.randrange(6)) for k in keys]
    left = [r for r in facts if r[1] == "wh_only"]
    right = [r for r in facts if r[1] == "store_only"]
    want, used = set(), set()
    for gap, w, s in sorted((abs(a[4] - b[5]), a[0], b[0]) for a in left for b in right if one_slip(a[0], b[0])):
        if ("w", w) not in used and ("s", s) not in used:
            used |= {("w", w), ("s", s)}
            want.add((w, s, f"W {w}", f"S {s}", gap))
    table = spark.createDataFrame(facts, "sku_norm string, class string, wh_sku string, shopify_sku string, wh_stock long, online long")
    got = corrections.correct_misspelled_skus(table).collect()
    assert len(got) == len(want) > 5
    assert {(r.wh_sku_norm, r.shopify_sku_norm, r.wh_sku, r.shopify_sku, r.gap) for r in got} == want
    assert corrections.correct_misspelled_skus(table.limit(0)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_waiting_hours_equal_a_double_loop(spark, seed):
    rnd = random.Random(seed)
    day = datetime(2025, 3, 1)
    moment = lambda: day + timedelta(minutes=10 * rnd.randrange(2000))
    end = day + timedelta(days=12)
    deltas = [(rnd.choice(["a", "A ", "b", "c"]), moment(), rnd.randrange(-4, 5)) for _ in range(120)]
    headers = [(f"#{i}", moment(), rnd.choice([None, moment()]), rnd.choice([None, None, moment()])) for i in range(80)]
    headers.append(("#none", None, None, None))
    lines = [(h[0], rnd.choice(["a", "a ", "B", "c", "d"])) for h in headers for _ in range(3)]

    want = {}
    for key in "ABC":
        moves = sorted((t, d) for sku, t, d in deltas if sku.strip().upper() == key and t <= end)
        times = sorted({t for t, _ in moves})
        gone = [(t, after) for t, after in zip(times, times[1:] + [end]) if sum(d for at, d in moves if at <= t) <= 0]
        hours = []
        for order, start, done, off in headers:
            if start and any(o == order and sku.strip().upper() == key for o, sku in lines):
                stop = min(x for x in (done, off, end) if x)
                both = sum(max(0.0, (min(stop, b) - max(start, a)).total_seconds()) for a, b in gone)
                if stop > start and both > 0:
                    hours.append(both / 3600)
        if hours:
            want[key] = (len(hours), sum(hours), sum((b - a).total_seconds() for a, b in gone) / 3600)

    got = waiting.waiting_during_stockouts(
        spark.createDataFrame(deltas, "sku string, ts timestamp, delta long"),
        spark.createDataFrame(headers, "order_id string, created_at timestamp, fulfilled_at timestamp, cancelled_at timestamp"),
        spark.createDataFrame(lines, "order_id string, sku string"), end.isoformat()).collect()
    assert {r.sku_key for r in got} == set(want) and want
    for r in got:
        assert (r.orders, r.waiting_hours, r.stockout_hours) == pytest.approx(want[r.sku_key])


def test_search_equals_a_full_scan(spark, tmp_path):
    rnd = random.Random(3)
    words = ["rain", "Shell", "TEMPEST", "Über", "größe", "防水", "42", "jacket", "sock"]
    titles = [(i, rnd.choice([" ", "-", " / "]).join(rnd.choices(words, weights=range(1, 10), k=rnd.randrange(0, 6)))) for i in range(300)] + [(300, None)]
    bag = lambda text: set(re.findall(r"[^\W_]+", (text or "").lower()))
    spark.createDataFrame(titles, "product_id long, title string").write.parquet(f"{tmp_path}/product_feed.parquet")
    for q in ("tempest rain shell", "RAIN, über rain!", "防水 unknown", "unknown", ""):
        count = {w: sum(w in bag(t) for _, t in titles) for w in bag(q)}
        scores = [(round(sum(math.log(1 + len(titles) / count[w]) for w in bag(q) & bag(t)), 6), len(bag(t)), i) for i, t in titles]
        want = [(i, s) for s, _, i in sorted((x for x in scores if x[0] > 0), key=lambda x: (-x[0], x[1], x[2]))[:10]]
        got = stock.product_search(spark, str(tmp_path), q, index=f"{tmp_path}/index").collect()
        assert [(r.product_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == want
        assert sorted(r["rank"] for r in got) == list(range(1, len(want) + 1))
    assert len(list((tmp_path / "index" / "size").glob("*.parquet"))) == 1
