"""Every query with stating SQL returns the rows DuckDB computes from that SQL."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_same_rows
from zoneflow.plans import jobs
from zoneflow.plans.oracle import oracle_queries
from zoneflow.streaming import jobs as stream_jobs

TABLES = ["athlete_bio", "event_results", "result_messages", "landing_files"]
STATEMENTS = oracle_queries()


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    """The regular data set, and a small copy with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, tables_dir, duck, name):
    df = job(name)(spark, tables_dir)
    expected = duck.execute(STATEMENTS[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected)
