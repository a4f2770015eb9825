"""Values of the sheet readers and of the views on shipping, ledger and suppliers."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfsync.operators import ledger, purchasing, shipping
from shelfsync.sources import files


def write(folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_warehouse_sheets_of_any_shape_keep_all_cells(spark, tmp_path):
    write(tmp_path, "a.csv", ",,", "Warehouse report", "Brand,SKU#,Desc,Loc,Stock Qty,Colour", 'Acme,A-1,"Hat, big",B1,5,red', "Acme,A-2")
    write(tmp_path, "b.csv", "qty,ref,quantity", "7,X-1,8")
    rows = files.discover_warehouse_header(files.read_sheets(spark, str(tmp_path)))
    got = {r.sku: (r.brand, r.description, r.wh_bin, r.stock_qty, r.color) for r in rows.collect()}
    assert got == {"A-1": ("Acme", "Hat, big", "B1", "5", "red"), "A-2": ("Acme", None, None, None, None), "X-1": ("", "", "", "7", "")}


def test_warehouse_sheet_without_sku_heading_is_refused(spark, tmp_path):
    write(tmp_path, "a.csv", "brand,qty", "Acme,5")
    with pytest.raises(ValueError, match="a.csv"):
        files.discover_warehouse_header(files.read_sheets(spark, str(tmp_path)))


def test_invoice_sheets_of_mixed_widths(spark, tmp_path):
    write(tmp_path, "wide.csv", "No,Item Code,Description,Colour,Qty", "1,FM.1,Helmet,red,3")
    write(tmp_path, "narrow.csv", "Ref,Other", "Z9,x", "nan,y", "Z8,x")
    got = {(r.sku, r.description, r.qty) for r in files.sheet_items_from_files(spark, str(tmp_path)).collect()}
    assert got == {("FM.1", "Helmet", 3), ("Z9", "", 1), ("Z8", "", 1)}


def test_cells_of_sheets_keep_line_breaks_and_any_width(spark, tmp_path):
    write(tmp_path, "a.csv", "Ref,Name,Qty," + ",".join(f"c{i}" for i in range(400)) + ",Total", 'A.1,"Red', 'helmet",5' + "," * 400 + ",9")
    assert [tuple(r)[2:] for r in files.sheet_items_from_files(spark, str(tmp_path)).collect()] == [("A.1", "Red\nhelmet", 5)]
    assert {len(r.cells) for r in files.read_sheets(spark, str(tmp_path)).collect()} == {404}


def test_shipped_orders_are_old_and_newly_confirmed_ones(spark):
    at = datetime(2025, 5, 1, 10, 30, 59)
    orders = [("1", "n1", "c", "s", "d", 1, "L", "unfulfilled", at, None, None, None),
              ("2", "n2", "c", "s", "d", 1, "L", "fulfilled", at, "", None, None),
              ("3", "n3", "c", "s", "d", 1, "L", "unfulfilled", at, None, None, None)]
    ships = spark.createDataFrame(orders, "order_id string, order_number string, cliente string, sku string, descripcion string, qty long, "
                                          "location string, status string, created_at timestamp, tracking string, carrier string, shipped_at timestamp")
    confirms = spark.createDataFrame([(1, "1", "T1", "UPS", at), (2, "3", "", "UPS", at)],
                                     "confirm_id long, order_id string, tracking string, carrier string, confirmed_at timestamp")
    got = {r.order_id: (r.carrier, r.tracking, r.shipped_at) for r in shipping.shipped_orders(ships, confirms).collect()}
    assert got == {"1": ("UPS", "T1", "2025-05-01 10:30"), "2": ("—", "", "—")}


def test_ledger_at_one_location(spark):
    table = spark.createDataFrame([("A", "a", {"X": 2, "Y": 0}, 2, "t"), ("B", "b", {"Y": -1}, -1, "t")],
                                  "sku string, description string, by_location map<string,long>, total long, tier string")
    units = lambda where: {r.sku: r.units for r in ledger.ledger_at_location(table, where).collect()}
    assert (units("X"), units("Y"), units("x"), units(None)) == ({"A": 2}, {"B": -1}, {}, {"A": 2, "B": -1})


def test_supplier_scorecard(spark):
    day = lambda d: datetime(2025, 3, d, 23, 0)
    rows = [("1", "S", "2025-03-05", "Arrived", day(4), [("a", 10, 10)]), ("2", "S", "2025-03-05", "Completed", day(8), [("a", 10, 5)]),
            ("3", "S", "TBD", "Arrived", day(8), [("a", 0, 1)]), ("4", "S", "2025-03-05", "In Transit", None, [("a", 9, 0)]),
            ("5", None, "TBD", "Arrived", None, [])]
    pos = spark.createDataFrame(rows, "po_id string, supplier string, eta string, status string, arrived_at timestamp, "
                                      "lines array<struct<sku:string,qty:long,received:long>>")
    got = {r.supplier: tuple(r)[1:] for r in purchasing.supplier_scorecard(pos).collect()}
    assert got == {"S": (3, 2, 1, 1.0, 20, 16, 80.0, 1, 1), "—": (1, 0, 0, None, 0, 0, None, 0, 0)}
