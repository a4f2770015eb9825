"""Jobs on small made-up tables: checked files, stock history, moves to 'Online', tables updated in place."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfsync.operators import ledger as ledger_rows
from shelfsync.plans import ledger, purchasing, reconciliation, stock
from shelfsync.streaming.versioned import VersionedTable

STOCK = ("source_row long, export_file string, store string, exported_at timestamp, sku string, title string, location string, "
         "on_hand string, available string, committed string, incoming string, unavailable string, "
         "option1_value string, option2_value string, option3_value string")
WAREHOUSE = "source_row long, sku string, stock_qty string, brand string, description string, wh_bin string"
ORDERS = ("po_id string, brand string, supplier string, eta string, location string, status string, created timestamp, "
          "po_number string, ship_via string, tracking string, arrived_at timestamp, completed_at timestamp, "
          "lines array<struct<sku: string, descr: string, qty: long, received: long>>")
DAY = [datetime(2025, 3, d) for d in range(1, 10)]


def save(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def stock_row(n, file, store, sku, location, on_hand, at=DAY[0], available="0"):
    return (n, file, store, at, sku, f"Title {sku}", location, on_hand, available, "0", "0", "0", "M", None, None)


@pytest.fixture
def shop(spark, tmp_path):
    save(spark, tmp_path, "stock_export", STOCK, [
        stock_row(1, "cc", "CC", "A-1", "Online", "3"), stock_row(2, "cc", "CC", "A-1", "In-Store", "4"),
        stock_row(3, "rr", "RR", "A-1", "Online", "1"), stock_row(4, "rr", "RR", "A-1", "SLG", "2"),
        stock_row(5, "cc", "CC", "B-2", "Online", "5"), stock_row(6, "cc", "CC", "E-5", "Online", "6"),
        stock_row(7, "zero", "RR", "D-4", "Online", "0", available="9"), stock_row(8, "zero", "RR", "F-6", "Online", "0")])
    save(spark, tmp_path, "warehouse_master", WAREHOUSE, [
        (1, "A-1", "9", "Acme", "Hat", "B1"), (2, "B-2", "5", "Acme", "Cap", "B2"), (3, "D-4", "2", "Acme", "Sock", "B3")])
    return str(tmp_path)


def test_a_blocked_file_is_out_of_every_report(spark, shop):
    assert [r.file for r in reconciliation.export_file_checks(spark, shop).collect()] == ["zero"]
    classes = {r["sku_norm"]: r["class"] for r in reconciliation.reconcile_stores_to_warehouse(spark, shop).collect()}
    assert classes == {"a1": "matched", "b2": "matched", "d4": "wh_only", "e5": "store_only"}
    kpi = reconciliation.accuracy_kpis(spark, shop).first()
    assert (kpi.matched, kpi.exact, kpi.wh_higher, kpi.wh_only, kpi.store_only, kpi.misassigned) == (2, 1, 1, 1, 1, 1)
    assert {r.sku for r in stock.inventory_by_sku(spark, shop).collect()} == {"A-1", "B-2", "E-5"}
    assert reconciliation.ingest_stock_exports(spark, shop).count() == 6
    assert [r.sku_norm for r in reconciliation.wh_only_report(spark, shop).collect()] == ["d4"]


def test_misplaced_units_move_online_from_the_largest_holding(spark, shop):
    report = reconciliation.misassignment_report(spark, shop).first()
    assert (report.sku_norm, report.wh_stock, report.online, report.all_locs) == ("a1", 9, 4, 10)
    moves = {tuple(r) for r in reconciliation.moves_to_online(spark, shop).collect()}
    assert moves == {("a1", "CC", "In-Store", 4, 0), ("a1", "RR", "SLG", 1, 1)}


def test_stock_history_joins_equal_exports_in_any_order(spark, tmp_path):
    def load(*rows):
        save(spark, tmp_path, "stock_snapshots", STOCK, list(rows))
        return {(r.location, r.valid_from, r.valid_to, r.last_seen, r.exports, r.on_hand)
                for r in stock.stock_export_history(spark, str(tmp_path), f"{tmp_path}/history").collect()}

    late = [stock_row(1, "d3", "CC", "A-1", "Online", "5", DAY[2])]
    early = [stock_row(2, "d1", "CC", "A-1", "Online", "1", DAY[0]), stock_row(3, "d1", "CC", "a1", "Online", "1", DAY[0]),
             stock_row(4, "d2", "CC", "A-1", "Online", "2", DAY[1]), stock_row(5, "d2", "CC", "A-1", "SLG", "7", DAY[1])]
    assert load(*late) == {("Online", DAY[2], None, DAY[2], 1, 5)}
    both = {("Online", DAY[0], DAY[2], DAY[1], 2, 2), ("Online", DAY[2], None, DAY[2], 1, 5), ("SLG", DAY[1], None, DAY[1], 1, 7)}
    assert load(*early) == both
    assert load(*early) == both
    current = VersionedTable(spark, f"{tmp_path}/history/current_stock").latest()
    assert {(r.location, r.on_hand, r.exported_at) for r in current.collect()} == {("Online", 5, DAY[2]), ("SLG", 7, DAY[1])}


def test_current_stock_takes_the_latest_exports_in_any_order(spark, tmp_path):
    save(spark, tmp_path, "warehouse_master", WAREHOUSE, [(1, "A-1", "1", None, None, None)])

    def load(*rows):
        save(spark, tmp_path, "stock_export", STOCK, list(rows))
        return {(r.sku_norm, r.location): (r.on_hand, r.exported_at)
                for r in stock.upsert_current_stock(spark, str(tmp_path), f"{tmp_path}/stock").collect()}

    first = [stock_row(1, "a", "CC", "A-1", "Online", "5"), stock_row(2, "a", "CC", "A-1", "Online", "5"), stock_row(3, "a", "CC", "B-1", None, "3")]
    assert load(*first) == load(*first) == {("a1", "Online"): (10, DAY[0])}
    # Another file of the same time adds up, a newer one counts alone, an older one not at all.
    assert load(stock_row(4, "b", "CC", "a1", "Online", "7"), stock_row(5, "b", "CC", "C", "SLG", "1"))["a1", "Online"] == (17, DAY[0])
    assert load(stock_row(6, "c", "CC", "A-1", "Online", "2", DAY[3])) == {("a1", "Online"): (2, DAY[3]), ("c", "SLG"): (1, DAY[0])}
    assert load(*first) == {("a1", "Online"): (2, DAY[3]), ("c", "SLG"): (1, DAY[0])}


def test_a_merge_rewrites_the_touched_buckets_only(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v long")
    table.merge(rows(*((f"k{i}", i) for i in range(500))), ["k"])
    files = lambda: {f for f in (tmp_path / "t").rglob("*.parquet") if "_bucket=" in str(f)}
    before = files()
    assert {r.k: r.v for r in table.merge(rows(("k7", -1)), ["k"]).collect()} == {f"k{i}": i if i != 7 else -1 for i in range(500)}
    assert len({f.parent for f in files() - before}) == 1 and before <= files()

    def stop(old, new):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.update(rows(("k7", 5)), ["k"], stop)
    broken = rows(("k7", 5)).selectExpr("k", "if(v = 5, raise_error('stopped'), v) as v")
    with pytest.raises(Exception, match="stopped"):
        table.update(rows(("k7", 5)), ["k"], lambda old, new: broken)
    assert table.latest().where("k = 'k7'").first().v == -1 and table.latest().count() == 500
    table.update(rows(("k7", 0)), ["k"], lambda old, new: old.where("k <> 'k7'"))
    assert table.latest().count() == 499


def test_a_table_written_as_a_whole_is_cut_into_buckets_by_its_first_merge(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), buckets=4)
    table.write(spark.range(20).selectExpr("id as k", "id as v"), 0)
    table.merge(spark.createDataFrame([(3, 0), (30, 1)], "k long, v long"), ["k"], replace=False)
    assert {r.k: r.v for r in table.latest().collect()} == {**{i: i for i in range(20)}, 30: 1}


@pytest.fixture
def orders(spark, tmp_path):
    def order(po_id, eta, status, received=None):
        return (po_id, "Acme", None, eta, "SLG", status, DAY[0], None, None, None, None, None, [("x-1", "Hat", 3, received)])

    save(spark, tmp_path, "purchase_orders", ORDERS, [
        order("P1", "2025-03-02", "In Transit"), order("P2", "2025-03-09", "In Transit"), order("P3", "2025-03-01", "Arrived", 2)])
    save(spark, tmp_path, "po_events", "event_id long, po_id string, ts timestamp, arrived boolean, completed boolean",
         [(1, "P2", DAY[3], True, False), (2, "P2", DAY[4], True, True), (2, "P2", DAY[4], True, True)])
    return str(tmp_path)


def test_arrivals_stay_in_the_order_table(spark, orders):
    table = f"{orders}/table"
    first = purchasing.po_auto_arrival(spark, orders, "2025-03-05T08:00:00+00:00", table)
    assert {r.po_id for r in first.collect() if r.changed} == {"P1"}
    again = purchasing.po_auto_arrival(spark, orders, "2025-03-06T08:00:00+00:00", table)
    assert not [r for r in again.collect() if r.changed]
    kept = {r.po_id: (r.status, r.arrived_at) for r in VersionedTable(spark, table).latest().collect()}
    assert kept == {"P1": ("Arrived", datetime(2025, 3, 5, 8)), "P2": ("In Transit", None), "P3": ("Arrived", None)}


def test_status_ticks_update_the_order_table(spark, orders):
    for _ in range(2):
        got = {r.po_id: (r.status, r.events) for r in purchasing.po_status_from_events(spark, orders, f"{orders}/table").collect()}
        assert got == {"P1": ("In Transit", 0), "P2": ("Completed", 2), "P3": ("In Transit", 0)}
    kept = {r.po_id: (r.status, r.arrived_at, r.completed_at, len(r.lines)) for r in VersionedTable(spark, f"{orders}/table").latest().collect()}
    assert kept["P2"] == ("Completed", DAY[3], DAY[4], 1) and len(kept) == 3


def test_receipts_are_logged_once(spark, orders):
    for _ in range(2):
        row = purchasing.apply_receipts(spark, orders, f"{orders}/log").first()
        assert tuple(row) == ("X-1", "SLG", 2, 1, "Hat")
    assert [(r.reference, r.qty) for r in VersionedTable(spark, f"{orders}/log").latest().collect()] == [("P3", "2")]


def test_transfers_are_logged_once(spark, sf0001, tmp_path):
    for _ in range(2):
        accepted = ledger.apply_transfers(spark, sf0001, f"{tmp_path}/log").where("accepted")
    log = VersionedTable(spark, f"{tmp_path}/log").latest()
    assert log.count() == accepted.count() == log.join(accepted, "move_id").count()
    latest = [(r.ts, r.move_id) for r in ledger.latest_transfers(spark, sf0001).collect()]
    assert latest == sorted(((r.ts, r.move_id) for r in log.collect()), reverse=True)[:10]


INVOICE_LINE = "doc_id long, page int, line_no int, text string"
INVOICE_ROW = "doc_id long, page int, table_no int, row_no int, cells array<string>"


def test_publishing_again_adds_no_order(spark, tmp_path):
    save(spark, tmp_path, "invoice_lines", INVOICE_LINE, [
        (7, 1, 1, "Banking Info: Acme GmbH, Berlin"), (8, 1, 1, "Banking Info: Other"), (9, 1, 1, "Banking Info: Last GMBH,"),
        (9, 1, 2, "Customer PO No.: C-12"), (9, 1, 3, "Ship Via"), (9, 1, 4, "by DHL Express PO 5")])
    save(spark, tmp_path, "invoice_cells", INVOICE_ROW, [
        (d, 1, 1, n, cells) for d in (7, 9) for n, cells in enumerate([["SKU", "Description", "Qty"], ["K-1", "Hat", "3"], ["K-1 ", "Hat", "4"], ["K-2", "Cap", "1"]])])
    table, day = f"{tmp_path}/orders", "2025-03-05T08:00:00+00:00"
    published = [purchasing.publish_purchase_orders(spark, str(tmp_path), day, po_table=table).orderBy("po_id").collect() for _ in range(2)][1]
    assert [(r.po_id, r.doc_id) for r in published] == [("PO-20250305-001", 7), ("PO-20250305-002", 9)]
    assert [(r.brand, r.po_number, r.ship_via) for r in published] == [("Acme", "—", "—"), ("Last GMBH", "C-12", "DHL Express")]
    assert [tuple(s) for s in published[0].skus] == [("K-1", "Hat", 3), ("K-2", "Cap", 1)]
    kept = VersionedTable(spark, table).latest().orderBy("po_id").collect()
    assert [(r.po_id, r.status, r.created, r["lines"][0].qty) for r in kept] == [
        (p.po_id, "In Transit", datetime(2025, 3, 5, 8), 3) for p in published]
    with pytest.raises(ValueError, match="taken"):
        purchasing.publish_purchase_orders(spark, str(tmp_path), day, start_seq=2, po_table=table)


def test_ledger_starts_from_the_nested_feed(spark):
    feed = spark.createDataFrame([('{"A-1": {"Online": 3, "SLG": 0}, "B": {}}',), ('{"a-1": {"SLG": 4}}',)], "value string")
    levels = spark.createDataFrame([("A-1", "Online", -5), ("C", "SLG", 2)], "sku string, location string, on_hand long")
    rows = ledger_rows.with_opening_balance(levels, ledger_rows.opening_balance(feed)).collect()
    assert {tuple(r) for r in rows} == {
        ("A-1", "Online", 3, -5, -2), ("A-1", "SLG", 0, 0, 0), ("a-1", "SLG", 4, 0, 4), ("C", "SLG", 0, 2, 2)}
