"""Streaming jobs stopped and restarted give the batch result.

Input rows are made up for the test and land as several files; the stream
first sees some of them, stops, then restarts on the same checkpoint after
more files (including late rows and repeated ids) have landed.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from compare import normalized
from shelfsync.operators import catalog, ledger, orders, purchasing
from shelfsync.plans import streams
from shelfsync.plans.streams import read_stream
from shelfsync.sources.exports import canonical_orders
from shelfsync.streaming import jobs

T0 = dt.datetime(2025, 3, 1, 12, 0)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _files(folder):
    return os.path.join(folder, "*", "*.parquet")


def test_ledger_stream_restart_matches_batch(spark):
    src = tempfile.mkdtemp(prefix="moves-")
    out = tempfile.mkdtemp(prefix="ledger-")
    schema = ("move_id bigint, ts timestamp, recorded_at timestamp, sku string, "
              "description string, qty string, move_type string, location string, "
              "to_location string, reference string, user_name string")
    rows = []
    for i in range(40):
        ts = T0 + dt.timedelta(hours=i)
        typ = ["entrada", "Salida ", "traslado", "recepcion", "bogus"][i % 5]
        rows.append((i, ts, ts, f"SKU-{i % 4}", f"desc {i}", str(1 + i % 6), typ,
                     "Online" if i % 3 else "SLG", "In Store" if typ == "traslado" else None,
                     None, "u"))
    rows.append((2, T0, T0, "SKU-2", "late copy", "5", "entrada", "Online", None, None, "u"))
    rows.append((99, T0 - dt.timedelta(days=3), T0 + dt.timedelta(days=9), "SKU-1",
                 "late row", "4", "entrada", "Online", None, None, "u"))
    variants = spark.createDataFrame(
        [(1, "p", "active", [(f"SKU-{k}", 100 + k, "t", None) for k in range(4)])],
        "product_id bigint, title string, status string, "
        "variants array<struct<sku:string,inventory_item_id:bigint,title:string,barcode:string>>")
    locs = spark.createDataFrame([(1, "Online", "online", True), (2, "In Store", "store", True),
                                  (3, "SLG", "store", True)],
                                 "location_id bigint, name string, kind string, active boolean")
    inv = spark.createDataFrame([], "sku string, location string, on_hand bigint")
    var = catalog.product_variants(variants)
    for n, part in enumerate([rows[:15], rows[15:30]]):
        _land(spark.createDataFrame(part, schema), src, f"part{n}")
    stream = read_stream(spark, _files(src))
    jobs.movements_to_ledger(stream, var, locs, inv, out).wait()
    _land(spark.createDataFrame(rows[30:], schema), src, "part2")
    jobs.movements_to_ledger(read_stream(spark, _files(src)), var, locs, inv, out).wait()
    got = jobs.ledger_from_stream(spark, out)
    checks = ledger.movement_checks(spark.createDataFrame(rows, schema), var, locs, inv)
    want = ledger.ledger_levels(ledger.valid_movements(checks, locs))
    assert normalized(got.collect()) == normalized(want.collect())


def test_order_header_stream_keeps_first_line(spark):
    src = tempfile.mkdtemp(prefix="orders-")
    out = tempfile.mkdtemp(prefix="headers-")
    schema = ("source_row bigint, store string, order_id string, email string, "
              "financial_status string, fulfillment_status string, created_at string, "
              "fulfilled_at string, cancelled_at string, sku string, qty_ordered string, "
              "item_name string, total string")
    rows = [(1, "CC", "#1", "a@x", "paid", "fulfilled", "2025-01-01 10:00:00 -0500", None, None,
             "A-1", "1", "i", "10.0"),
            (2, "CC", "#1", None, None, None, "2025-01-01 10:00:00 -0500", None, None, "B", "2",
             "j", None),
            (3, "RR", "#2", "b@x", "pending", " Unfulfilled ", "2025-03-04T18:22:10Z", None, None,
             None, "1,234", "k", "5")]
    copies = [(10 + r[0],) + r[1:] for r in rows]
    _land(spark.createDataFrame(rows[:2], schema), src, "a")
    jobs.order_lines_to_headers(read_stream(spark, _files(src)), out).wait()
    _land(spark.createDataFrame(rows[2:] + copies, schema), src, "b")
    jobs.order_lines_to_headers(read_stream(spark, _files(src)), out).wait()
    got = jobs.headers_from_stream(spark, out)
    want = orders.order_headers_first(canonical_orders(
        spark.createDataFrame(rows + copies, schema)))
    assert normalized(got.collect()) == normalized(want.collect())


def test_po_status_stream_handles_late_and_repeated_ticks(spark):
    src = tempfile.mkdtemp(prefix="ticks-")
    out = tempfile.mkdtemp(prefix="status-")
    schema = ("event_id bigint, po_id string, ts timestamp, recorded_at timestamp, "
              "arrived boolean, completed boolean, user_name string")
    h = dt.timedelta(hours=1)
    early = [(1, "P1", T0, T0, True, False, "u"), (2, "P1", T0 + 2 * h, T0 + 2 * h, True, True, "u")]
    late = [(3, "P1", T0 + h, T0 + 5 * h, False, False, "u"), (1, "P1", T0, T0, True, False, "u"),
            (4, "P2", T0, T0 + 6 * h, True, False, "u")]
    pos = spark.createDataFrame([("P1", "In Transit"), ("P2", "In Transit"), ("P3", "Cancelled")],
                                "po_id string, status string")
    _land(spark.createDataFrame(early, schema), src, "a")
    jobs.po_status_stream(read_stream(spark, _files(src)), pos, out).wait()
    _land(spark.createDataFrame(late, schema), src, "b")
    jobs.po_status_stream(read_stream(spark, _files(src)), pos, out).wait()
    got = jobs.status_from_stream(spark, pos, out)
    want = purchasing.po_status_from_events(pos, spark.createDataFrame(early + late, schema))
    assert normalized(got.collect()) == normalized(want.collect())


@pytest.mark.parametrize("job", [streams.stream_movements_to_ledger, streams.stream_order_lines_ingest, streams.stream_po_status, streams.stream_shipment_confirms])
def test_a_stream_goes_on_in_its_folder(spark, sf0001, job):
    out = tempfile.mkdtemp(prefix="stream-")
    first = normalized(job(spark, sf0001, out).collect())
    versions = lambda: sorted(os.listdir(f"{out}/_checkpoint/commits"))
    done = versions()
    assert first and normalized(job(spark, sf0001, out).collect()) == first and versions() == done


def test_small_files_that_wait_together_are_one_batch(spark, sf0001):
    src, out = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="headers-")
    spark.read.parquet(f"{sf0001}/order_lines.parquet").repartition(5).write.parquet(f"{src}/order_lines.parquet")
    streams.stream_order_lines_ingest(spark, src, out)
    assert os.listdir(f"{out}/order_lines") == ["batch=000000000000"]


@pytest.mark.parametrize("job", [streams.stream_po_status, streams.stream_movements_to_ledger, streams.stream_reconciliation])
def test_a_small_batch_is_written_in_few_files(spark, sf0001, job):
    out = tempfile.mkdtemp(prefix="stream-")
    job(spark, sf0001, out)
    for folder, _, names in os.walk(out):
        assert len([n for n in names if n.endswith(".parquet")]) <= 1 or "_bucket=" not in folder, folder
    assert not os.path.exists(f"{out}/_checkpoint/state")
