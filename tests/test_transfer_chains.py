"""Transfers back and forth, against a plain replay on made-up movements."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from shelfsync.operators import ledger
from shelfsync.operators.replay import replay_transfers
from shelfsync.plans import ledger as jobs

MOVES = ("move_id long, ts timestamp, sku string, description string, qty long, type string, "
         "location string, to_location string, reference string")


def chains(moves):
    """The same rows, one movement after the other."""
    left, out, last = Counter(), defaultdict(lambda: [0] * 5), {}
    for _, _, sku, _, qty, kind, loc, dest, _ in sorted(moves, key=lambda m: (m[1], m[0])):
        if kind != "traslado":
            left[sku, loc] += -qty if kind == "salida" else qty
            continue
        pair = (sku, *sorted((loc, dest)))
        row = out[pair]
        row[0] += 1
        if qty <= left[sku, loc]:
            left[sku, loc] -= qty
            left[sku, dest] += qty
            row[1] += 1
            row[2 if loc == pair[1] else 3] += qty
            row[4] += last.get(pair, loc) != loc
            last[pair] = loc
    return {(*k, *v, left[k[0], k[1]], left[k[0], k[2]]) for k, v in out.items()}


def test_chains_follow_the_replay(spark):
    rnd = random.Random(3)
    moves = []
    for i in range(600):
        loc, dest = rnd.sample(["Online", "In Store", "SLG", "Ático"], 2)
        kind = rnd.choice(["entrada", "salida", "recepcion"] + ["traslado"] * 5)
        moves.append((i, datetime(2025, 5, 1) + timedelta(hours=rnd.randrange(80)), rnd.choice("PQR"), None,
                      rnd.randrange(1, 9), kind, loc, dest if kind == "traslado" else None, None))
    rnd.shuffle(moves)
    valid = spark.createDataFrame(moves, MOVES)
    got = [tuple(r) for r in ledger.transfer_chains(valid, replay_transfers(valid)).collect()]
    assert len(got) == len(set(got)) and set(got) == chains(moves)


@pytest.mark.parametrize("slice_moves", [150, 400])
def test_a_replay_in_slices_decides_like_one_in_order(spark, slice_moves):
    rnd = random.Random(slice_moves)
    moves = []
    for i in range(1500):
        loc, dest = rnd.sample(["Online", "SLG", 'a "b"'][:2 + (i > 900)], 2)
        kind = rnd.choice(["entrada", "salida"] + ["traslado"] * 9) if i else "entrada"
        moves.append((i, datetime(2025, 5, 1) + timedelta(minutes=i // 2 * 7), rnd.choice("PPPPPQR"), None, rnd.choice([1, 3, 8, 40]),
                      kind, loc, dest if kind == "traslado" else None, None))
    valid = spark.createDataFrame(moves, MOVES)
    decided = replay_transfers(valid, slice_moves).cache()
    split, whole = ([tuple(r) for r in d.orderBy("move_id").collect()] for d in (decided, replay_transfers(valid)))
    assert split == whole and len(split) == sum(m[5] == "traslado" for m in moves)
    assert {r[1] for r in split} == {True, False}
    assert {tuple(r) for r in ledger.transfer_chains(valid, decided).collect()} == chains(moves)


def test_refused_transfers_still_make_a_row(spark):
    valid = spark.createDataFrame(
        [(1, datetime(2025, 5, 1), "P", None, 4, "traslado", "SLG", "Online", None)], MOVES)
    assert [tuple(r) for r in ledger.transfer_chains(valid, replay_transfers(valid)).collect()] == [
        ("P", "Online", "SLG", 1, 0, 0, 0, 0, 0, 0)]


def test_chains_of_the_tables(spark, sf0001):
    rows = jobs.movement_transfer_chains(spark, sf0001).collect()
    assert rows and len({r[:3] for r in rows}) == len(rows)
    assert all(r.accepted <= r.transfers and r.turns < max(r.accepted, 1) for r in rows)
