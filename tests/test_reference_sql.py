"""Every analysis with reference SQL returns the same rows as that SQL run by DuckDB over
the same landed tables: the small scale set and the set with nulls, repeats and repeated
keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from auspex.plans import jobs, queries, reference_sql
from tests.compare import differences

TABLES = ("quotes", "fx_quotes", "instruments", "forecast_requests")

QUERY_FUNCTIONS = {
    "ingest_prices": jobs.ingest_prices,
    "merge_quote_revisions": jobs.merge_quote_revisions,
    "ingest_fx": jobs.ingest_fx,
    **{name: getattr(queries, name) for name in reference_sql.BY_NAME
       if name not in ("ingest_prices", "merge_quote_revisions", "ingest_fx")},
}


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(reference_sql.BY_NAME))
@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, data_set):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data_set)
    got = QUERY_FUNCTIONS[name](spark, data_dir)
    expected = duckdb_rows(data_dir, reference_sql.BY_NAME[name])
    rows = got.collect()
    assert len(got.columns) == len(expected[0]) if expected else True
    assert not differences(rows, expected), differences(rows, expected)
