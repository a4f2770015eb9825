"""Promises to open order lines and reorders, on small made-up tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from shelfsync.operators import replenishment as rp
from shelfsync.plans import replenishment
from shelfsync.streaming.versioned import VersionedTable

LINES = "source_row long, order_id string, sku string, fulfillment_status string, created_at timestamp, qty_ordered double"
STOCK = "sku string, available long"
ORDERS = ("po_id string, brand string, supplier string, location string, status string, eta string, "
          "lines array<struct<sku: string, descr: string, qty: long, received: long>>")


def promised(lines, stock, orders):
    """The same promises, one queue after the other."""
    out = {}
    for key in {r[2].strip().upper() for r in lines}:
        have = max(0, sum(n for sku, n in stock if sku.strip().upper() == key))
        coming = sorted((eta == "TBD", eta, po, sum(max(0, q or 0) for s, _, q, _ in items if s.strip().upper() == key))
                        for po, _, _, _, status, eta, items in orders if status == "In Transit")
        need = 0
        queue = [r for r in lines if r[2].strip().upper() == key and r[3] != "fulfilled"]
        for row, _, _, _, _, qty in sorted(queue, key=lambda r: (r[4] is None, r[4] or datetime.min, r[0])):
            need += max(0, int(qty))
            reach, cover = have, ("stock", None, None) if need <= have else ("none", None, None)
            for undated, eta, po, units in coming:
                reach += units
                if cover[0] == "none" and need <= reach:
                    cover = ("po", po, None if undated else date.fromisoformat(eta))
            out[row] = (key, need, *cover)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_promises_follow_the_queue(spark, seed, monkeypatch):
    monkeypatch.setattr(rp, "CELL_UNITS", 4)
    rnd = random.Random(seed)
    skus = ["a-1", " A-1", "B", "c "]
    lines = [(i, f"#{i}", rnd.choice(skus), rnd.choice(["", "partial", "fulfilled"]),
              rnd.choice([None, datetime(2025, 3, 1) + timedelta(hours=rnd.randrange(90))]), float(rnd.choice([-2, 0, 1, 2.9, 7])))
             for i in range(300)]
    stock = [(rnd.choice(skus), rnd.randrange(-20, 40)) for _ in range(6)]
    orders = [(f"P{i}", None, None, None, rnd.choice(["In Transit", "Arrived"]), rnd.choice(["TBD", "2025-04-01", "2025-04-09"]),
               [(rnd.choice(skus), None, rnd.choice([None, -3, 0, 5, 30]), None) for _ in range(4)]) for i in range(20)]
    got = rp.order_promise_dates(spark.createDataFrame(lines, LINES), spark.createDataFrame(stock, STOCK),
                                 spark.createDataFrame(orders, ORDERS)).collect()
    want = promised(lines, stock, orders)
    assert len(got) == len(want)
    assert {r.source_row: (r.sku, r.need, r.cover, r.po_id, r.eta_date) for r in got} == want


def test_reorders_are_added_once(spark, sf0001, tmp_path):
    for _ in range(2):
        drafts = replenishment.reorder_purchase_orders(spark, sf0001, po_table=f"{tmp_path}/orders").collect()
    table = {r.po_id: r for r in VersionedTable(spark, f"{tmp_path}/orders").latest().collect()}
    assert drafts and len({r.sku for r in drafts}) == len(drafts)
    assert {(r.po_id, r.brand) for r in drafts} == {(r.po_id, r.brand) for r in table.values()}
    assert len({r.brand for r in drafts}) == len(table)
    assert sum(r.qty for r in drafts) == sum(line.qty for r in table.values() for line in r.lines)
