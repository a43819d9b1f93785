"""Queries without an exact answer: sketches against brute-force counts, and
recommendations against held-out purchases."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from recordsync.plans import sales
from tests.oracle import duckdb_over

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_customers_estimate_within_bounds(spark, root):
    estimate = {r.store: r.customers_estimate for r in sales.store_distinct_customers_approx_job(spark, root).collect()}
    exact = dict(duckdb_over(root).sql(sales.STORE_DISTINCT_CUSTOMERS_SQL).fetchall())
    assert set(estimate) == set(exact)
    for store, n in exact.items():
        allowed = 0.05 * n if n >= 100 else 5
        assert abs(estimate[store] - n) <= allowed, store


def test_quantiles_rank_within_one_percent(spark, root):
    con = duckdb_over(root)
    rows = con.sql(f"SELECT lower(trim(storeLocation)), sale_total FROM ({sales.SALE_TOTALS_SQL}) t "
                   "WHERE sale_total IS NOT NULL").fetchall()
    values = defaultdict(list)
    for store, total in rows:
        values[store].append(total)
    for r in sales.sale_total_quantiles_approx_job(spark, root).collect():
        got = sorted(values[r.store])
        n = len(got)
        assert r.sales == n
        for fraction, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in got
            below = sum(1 for v in got if v < value)
            at_most = sum(1 for v in got if v <= value)
            assert below <= fraction * n + 0.01 * n + 1 and at_most >= fraction * n - 0.01 * n - 1


def test_frequent_items_guarantees(spark, root):
    con = duckdb_over(root)
    counts = dict(con.sql("SELECT lower(trim(e.name)), count(*) FROM (SELECT unnest(items) AS e FROM sale_documents) l "
                          "WHERE e.name IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    found = {r.item_name: r.lines_estimate for r in sales.item_frequency_approx_job(spark, root).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(found)
    for item, estimate in found.items():
        assert counts[item] >= 0.009 * n
        assert counts[item] <= estimate <= counts[item] + 0.001 * n
