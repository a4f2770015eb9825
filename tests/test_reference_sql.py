"""Each job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_rows
from shelfsync.plans import ledger, orders, purchasing, reconciliation, shipping, stock
from shelfsync.plans.reference_sql import REFERENCE_SQL

JOBS = {}
for module in (reconciliation, stock, orders, purchasing, ledger, shipping):
    for name in REFERENCE_SQL:
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    rows = df.collect()
    cols, expected = duckdb_rows(sf001, REFERENCE_SQL[name])
    assert_same(df.columns, rows, cols, expected)
