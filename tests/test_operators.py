"""Operators against brute-force Python versions on small made-up frames."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfsync.operators import fuzzy, ledger, purchasing


def _brute_match(ws, ss):
    out = {}
    for w in ws:
        hit = None
        if w[:1] in "mwuk" and w[:1] and w[1:] in ss:
            hit = (w[1:], f"Gender prefix ({w[0].upper()} stripped)")
        if hit is None:
            for p in "mwuk":
                if p + w in ss:
                    hit = (p + w, f"Gender prefix ({p.upper()} added)")
                    break
        if hit is None:
            z = w.lstrip("0")
            if z and z != w and z in ss:
                hit = (z, "Leading zero (WH extra)")
        if hit is None and "0" + w in ss:
            hit = ("0" + w, "Leading zero (Shopify extra)")
        if hit is None and len(w) >= 5:
            cand = sorted(s for s in ss if s != w and (w in s or s in w))
            if cand:
                hit = (cand[0], "Substring")
        if hit:
            out[w] = hit
    return out


@pytest.mark.parametrize("more", [set(), {"", "foo9"}])
def test_fuzzy_rules_match_brute_force(spark, more):
    rng = random.Random(7)
    base = ["3mf00012345", "abc12", "xyz9876", "00777", "kfoo99", "ab", "q1234567"]
    ws, ss = set(), set()
    for b in base:
        ws.add(b)
        ss.add(rng.choice(["m", "w", "0", "", "k"]) + b + rng.choice(["", "x", "1"]))
    ws |= {"m" + "abc12x", "0" + "xyz9876", "u00777", "12345", "1"}
    ss |= {"1", "234", "abc12x", "777"}
    ss = (ss | more) - ws
    w_df = spark.createDataFrame([(w,) for w in sorted(ws)], "w string")
    s_df = spark.createDataFrame([(s,) for s in sorted(ss)], "s string")
    got = {r["w"]: (r["s"], r["match_type"])
           for r in fuzzy.match_candidates(w_df, s_df).collect()}
    assert got == _brute_match(ws, ss)


def _replay(events):
    status, arr, comp = "In Transit", None, None
    for ts, _eid, a, c in sorted(set(events)):
        arrived = status in ("Arrived", "Completed")
        completed = status == "Completed"
        if c and not completed:
            status, comp, arr = "Completed", ts, arr or ts
        elif not c and completed:
            status, comp = "Arrived", None
        elif a and not arrived:
            status, arr = "Arrived", ts
        elif not a and arrived and not completed:
            status, arr = "In Transit", None
    return status, arr, comp


def test_po_status_replay_matches_sequential_rules(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2025, 1, 1)
    rows, pos = [], []
    eid = 0
    for p in range(60):
        pos.append((f"PO-{p}", "Cancelled" if p == 59 else "In Transit"))
        for _ in range(rng.randint(0, 7)):
            eid += 1
            ts = t0 + dt.timedelta(hours=rng.randint(0, 20))
            rows.append((eid, f"PO-{p}", ts, rng.random() < 0.6, rng.random() < 0.3))
    rows += rows[:5]  # the same event delivered twice
    ev = spark.createDataFrame(rows, "event_id bigint, po_id string, ts timestamp, "
                                     "arrived boolean, completed boolean")
    po = spark.createDataFrame(pos, "po_id string, status string")
    got = {r["po_id"]: (r["status"], r["arrived_at"], r["completed_at"])
           for r in purchasing.po_status_from_events(po, ev).collect()}
    for p, st in pos:
        evs = [(ts, e, a, c) for e, pid, ts, a, c in rows if pid == p]
        want = ("Cancelled", None, None) if st == "Cancelled" else _replay(evs)
        assert got[p] == want, p


def test_transfers_never_overdraw_and_conserve_units(spark):
    rng = random.Random(11)
    locs = ["A", "B", "C"]
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    for i in range(200):
        sku = rng.choice(["s1", "s2"])
        typ = rng.choice(["entrada", "salida", "traslado", "traslado"])
        a, b = rng.sample(locs, 2)
        rows.append((i, t0 + dt.timedelta(minutes=rng.randint(0, 300)), sku, None,
                     rng.randint(1, 9), typ, a, b if typ == "traslado" else None, None))
    valid = spark.createDataFrame(rows, "move_id bigint, ts timestamp, sku string, "
                                        "description string, qty bigint, type string, "
                                        "location string, to_location string, reference string")
    dec = {r["move_id"]: r for r in ledger.apply_transfers(valid).collect()}
    bal = {}
    for mid, ts, sku, _d, q, typ, a, b, _r in sorted(rows, key=lambda r: (r[1], r[0])):
        if typ == "traslado":
            before = bal.get((sku, a), 0)
            assert dec[mid]["origin_before"] == before
            assert dec[mid]["accepted"] == (q <= before)
            if q <= before:
                bal[(sku, a)] = before - q
                bal[(sku, b)] = bal.get((sku, b), 0) + q
            assert dec[mid]["origin_after"] >= 0 or not dec[mid]["accepted"]
        else:
            bal[(sku, a)] = bal.get((sku, a), 0) + (q if typ == "entrada" else -q)


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001):
    from shelfsync.plans import reconciliation
    for fn in (reconciliation.sku_errors, reconciliation.accuracy_kpis,
               reconciliation.cross_reference_summary):
        plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_movement_checks_do_not_sort_the_movements_of_a_sku(spark):
    moves = spark.range(3000).selectExpr(
        "id as move_id", "timestamp'2025-01-01' as ts", "concat('A', id div 3000) as sku", "'d' as description", "string(id % 9) as qty", "'salida' as move_type",
        "concat('SLG', id div 3000) as location", "'' as to_location", "'' as reference")
    stock = spark.createDataFrame([("A0", "SLG0", 5)], "sku string, location string, on_hand bigint")
    known = spark.createDataFrame([("A0",)], "sku string")
    places = spark.createDataFrame([("SLG0", True)], "name string, active boolean")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as with tables too large to send to every task
    try:
        checks = ledger.movement_checks(moves, known, places, stock)
        plan = checks._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ShuffledHashJoin") == 2
        assert checks.where("status like '%Stock insuficiente'").count() == 3000 // 9 * 3
    finally:
        spark.conf.set(name, before)
