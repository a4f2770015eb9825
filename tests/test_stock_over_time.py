"""Stock and activity over time, compared with plain loops over made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from shelfsync.operators import ledger, orders
from shelfsync.plans import ledger as ledger_jobs
from shelfsync.plans import orders as order_jobs
from shelfsync.plans import stock

T0 = datetime(2025, 1, 30)


def test_month_ends_carry_the_stock_on(spark):
    deltas = [(1, datetime(2025, 1, 31, 23, 59), "A", "Online", 5), (2, datetime(2025, 1, 2), "A", "Online", -7), (3, datetime(2025, 3, 1), "A", "Online", 1),
              (4, datetime(2025, 4, 30), "B", "SLG", 2)]
    got = ledger.ledger_month_end(spark.createDataFrame(deltas, "move_id long, ts timestamp, sku string, location string, delta long")).collect()
    assert sorted(map(tuple, got)) == [
        ("A", "Online", date(2025, 1, 1), 0, 5, 7, -2, 2), ("A", "Online", date(2025, 2, 1), -2, 0, 0, -2, 0),
        ("A", "Online", date(2025, 3, 1), -2, 1, 0, -1, 1), ("A", "Online", date(2025, 4, 1), -1, 0, 0, -1, 0), ("B", "SLG", date(2025, 4, 1), 0, 2, 0, 2, 1)]


def test_month_ends_of_the_tables_end_with_the_ledger(spark, sf0001):
    last = {}
    for r in sorted(ledger_jobs.ledger_month_end(spark, sf0001).collect(), key=lambda r: r.month):
        assert r.opening == last.get((r.sku, r.location), 0) and r.closing == r.opening + r.units_in - r.units_out
        last[r.sku, r.location] = r.closing
    assert last == {(r.sku, r.location): r.on_hand for r in ledger_jobs.ledger_levels(spark, sf0001).collect()}


def test_active_customers_count_each_once_in_any_period(spark):
    rnd = random.Random(2)
    lines = [("CC" if i % 4 else "RR", f"#{i // 3}", None if i % 3 else f" C{rnd.randrange(3000)}@x.com", rnd.choice(["nan", "", "a", f"s{i % 700}"]),
              T0 + timedelta(days=rnd.choice([0, 1, 2, 9, 14]))) for i in range(20_000)]
    df = spark.createDataFrame(lines + lines[:500], "store string, order_id string, email string, sku_norm string, created_at timestamp")
    halves = [orders.daily_activity(df.where(f"hash(order_id) % 2 {sign} 0")) for sign in ("=", "<>")]
    for activity, days in ((orders.daily_activity(df), 3), (orders.merged_activity(halves[0].union(halves[1])), 10)):
        got = {(r.store, r.day): r for r in orders.active_in_period(activity, days).collect()}
        assert len(got) == 30
        for (store, day), r in got.items():
            exact = defaultdict(set)
            for s, order, email, sku, at in lines:
                if s == store and 0 <= (day - at.date()).days < days:
                    exact["orders"].add(order)
                    exact["customers"].add((email or "").strip().lower())
                    exact["skus"].add(sku)
            for name in ("customers", "orders", "skus"):
                n = len(exact[name] - {"", "nan"} if name != "orders" else exact[name])
                assert abs(r[name] - n) <= 0.05 * n


def test_jobs_over_the_tables(spark, sf0001, sf001, tmp_path):
    once = order_jobs.active_customers(spark, sf0001, summary=str(tmp_path / "a")).collect()
    again = order_jobs.active_customers(spark, sf0001, summary=str(tmp_path / "a")).collect()
    assert once and sorted(once) == sorted(again)
    sold = stock.stock_at_order_time(spark, sf001)
    assert sold.where("oversold").count() and sold.where("available is null").count()
