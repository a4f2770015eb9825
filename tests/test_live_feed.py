"""Exported stock brought up to date with made-up pages of the live feed."""

from __future__ import annotations

from datetime import datetime

from shelfsync.operators import live_feed


def test_the_last_readable_page_is_a_skus_whole_stock(spark):
    day = lambda d: datetime(2025, 3, d)
    pages = live_feed.read_pages(spark.createDataFrame([
        (1, day(2), '{"A-1": {"Online": 4, "SLG": null}, "a1": {"Online": 1}, "B": {}}'),
        (2, day(1), '{"A-1": {"Online": 9}, "C": {"SLG": 2}}'),  # fetched before page 1
        (3, day(3), '{"A-1": {"Online": 7}, "C": {"SL'),  # cut off
        (4, day(3), '{"A-1": 5}'), (5, day(3), '{"A-1": {"Online": "many"}}'), (6, day(3), '{"A-1": null}'), (7, day(3), None), (8, day(3), "{}"),
        (9, day(1), '{"c": {"SLG": -1, "Online": 3}}')],  # fetched with page 2
        "page_id long, fetched_at timestamp, body string"))
    assert {r.page_id for r in pages.where("skus is null").collect()} == {3, 4, 5, 6, 7}
    inv = spark.createDataFrame([("a1", "Online", 3), ("a1", "Online", 2), ("a1", "In Store", 6), ("a1", None, 9), ("b", "SLG", 8), ("d", "SLG", 1)],
                                "sku_norm string, location string, on_hand long")
    got = {(r.sku_norm, r.location): (r.exported, r.live, r.units, r.fetched_at) for r in live_feed.refreshed_stock(pages, inv).collect()}
    assert got == {("a1", "Online"): (5, 5, 5, day(2)), ("a1", "SLG"): (0, 0, 0, day(2)), ("a1", "In Store"): (6, 0, 0, day(2)),
                   ("b", "SLG"): (8, 0, 0, day(2)), ("c", "SLG"): (0, -1, -1, day(1)), ("c", "Online"): (0, 3, 3, day(1)),
                   ("d", "SLG"): (1, None, 1, None)}
