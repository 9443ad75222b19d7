"""Every query that has a SQL statement of its result gives the same rows as
DuckDB running that statement over the same Parquet tables."""

import duckdb
import pytest

from marketlens.plans import jobs
from marketlens.statements import statement, statement_names
from marketlens.sources.schemas import TABLE_NAMES
from marketlens.testing.compare import compare_frames


def _duckdb_over(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in (*TABLE_NAMES, "events"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="module")
def con(sf001):
    return _duckdb_over(sf001)


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_sql(spark, sf001, con, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    want = con.sql(statement(name)).df()
    assert compare_frames(got, want, rel=1e-7, abs_tol=1e-7) == []
