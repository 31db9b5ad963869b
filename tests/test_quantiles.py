"""Approximate return quantiles are real returns whose rank is within 1% of the count
of the exact rank, checked against every return computed by the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest

from auspex.plans import queries, reference_sql


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quantile_ranks(spark, name):
    data = os.path.join(os.environ["TEST_DATA_DIR"], name)
    con = duckdb.connect()
    for table in ("quotes", "fx_quotes", "instruments", "forecast_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(data, table)}.parquet'")
    returns = con.execute(reference_sql.DAILY_RETURNS_SQL).df().dropna(subset=["return_pct"])
    got = {r["symbol"]: r for r in queries.approx_return_quantiles(spark, data).collect()}
    assert set(got) == set(returns["symbol"].unique())
    for symbol, g in returns.groupby("symbol"):
        values = np.sort(g["return_pct"].to_numpy())
        n = len(values)
        row = got[symbol]
        assert row["n_returns"] == n
        for q, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            target = math.ceil(q * n)
            v = row[col]
            low = np.searchsorted(values, v - 1e-9 * max(1.0, abs(v)), side="left") + 1
            high = np.searchsorted(values, v + 1e-9 * max(1.0, abs(v)), side="right")
            assert low <= high, (symbol, col, v)
            assert low - 0.01 * n <= target <= high + 0.01 * n, (symbol, col, v, target, low, high)
