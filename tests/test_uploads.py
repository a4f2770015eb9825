"""Uploaded files of several character sets and layouts, loaded or refused. All files are made up for the test."""

from __future__ import annotations

from shelfsync.plans.uploads import import_invoices, load_uploads

FILES = [
    (1, "inventory", "CC", 'Title,SKU,Location,On hand (current)\r\n"Größe, ""M""\nblue",A-1,Online,3\r\n\r\nB,,Online,4\r\nC,  ,Online,9\r\nD,a1,Online,2,more\r\n'.encode("cp1252")),
    (2, "inventory", "RR", b"Title,SKU,Location,On hand (current)\nA,A-1,Online,0\n"),
    (3, "warehouse", None, "Stock count,é\n\nArticle ,Bin, QTY,Stock\nA-1,B1,n/a,\nA-2,B2,5,7\n,B3,6,1\nA-3\n".encode()),
    (4, "warehouse", None, b"Model,Bin,Qty\nA-1,\x90,5\n"),
    (5, "warehouse", None, None),
    (6, "invoice", None, b"SKU,Bin,Qty\nA-1,B1,5\n"),
]


def test_uploads_are_loaded_or_refused_with_a_reason(spark, tmp_path):
    uploads = spark.createDataFrame([(i, f"{i}.csv", kind, store, None, content) for i, kind, store, content in FILES],
                                    "file_id long, file_name string, kind string, store string, uploaded_at timestamp, content binary")
    got = {r.file_id: tuple(r)[1:] for r in load_uploads(spark, uploads, str(tmp_path)).collect()}
    assert got == {1: ("windows-1252", 3, 2, 9, "loaded"), 2: ("utf-8", 1, 1, 0, "rejected"), 3: ("utf-8", 3, 3, 5, "loaded"),
                   4: ("latin-1", 0, 0, 0, "rejected"), 5: ("utf-8", 0, 0, 0, "rejected")}
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert {(r.file_id, r.source_row, r.title, r.on_hand) for r in read("inventory").collect()} == {
        (1, 1, 'Größe, "M"\nblue', 3), (1, 2, "B", 4), (1, 4, "D", 2)}
    assert {(r.file_id, r.sku, r.wh_bin, r.stock_qty) for r in read("warehouse").collect()} == {
        (3, "A-1", "B1", 0), (3, "A-2", "B2", 5), (3, "A-3", None, 0)}
    assert {r.file_id: r.reason for r in read("rejects").collect()} == {2: "no stock", 4: "missing column(s) sku", 5: "no header"}


def test_uploaded_invoices_become_draft_orders(spark, tmp_path):
    sheets = {1: 'Line,Artículo,Cant.,Product name\n1," A.1 ","1,200","Red\nhelmet, ""M"""\n2,#REF!,3,x\n3,A.1,0,\n4,B.2,2.9'.encode("cp1252"),
              2: b"\nSKU\nnan\n\nNone\n", 3: None, 4: b"Colour,Units\nred,x\n", 5: b"Code\n" + b"Z9\n" * 12_000}
    uploads = spark.createDataFrame([(i, f"{i}.csv", "invoice", None, None, c) for i, c in sheets.items()] + [(6, "6.csv", "warehouse", None, None, b"SKU\nA\n")],
                                    "file_id long, file_name string, kind string, store string, uploaded_at timestamp, content binary")
    got = [tuple(r) for r in import_invoices(spark, uploads, str(tmp_path)).collect()]
    assert sorted(r for r in got if r[0] != 5) == [(1, 1, "A.1", 'Red\nhelmet, "M"', 1200), (1, 2, "A.1", "nan", 1), (1, 3, "B.2", "nan", 2)]
    assert sorted(r[1] for r in got if r[0] == 5) == list(range(1, 12_001))
    drafts = {r.file_id: [x.sku for x in r.lines] for r in spark.read.parquet(f"{tmp_path}/drafts").collect()}
    assert drafts == {1: ["A.1", "A.1", "B.2"], 5: ["Z9"] * 12_000}
    assert {r.file_id for r in spark.read.parquet(f"{tmp_path}/without_items").collect()} == {2, 3, 4}
