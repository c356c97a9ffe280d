"""Each job with stated SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from scorewright.plans import jobs
from scorewright.plans.oracles import oracle_queries
from scorewright.sources.tables import BANK_TABLES
from tests.frames import same_rows


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in BANK_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = oracle_queries()[name]
    con = duck(data_dir)
    rel = con.sql(sql)
    expected = rel.fetchall()
    cols = rel.columns
    got_df = getattr(jobs, name)(spark, data_dir)
    assert sorted(got_df.columns) == sorted(cols), (got_df.columns, cols)
    got = [tuple(r[c] for c in cols) for r in got_df.collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
