"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from arrears.plans import feeds, feeds_sql, landed, landed_sql, loads, portfolio, portfolio_sql
from arrears.streaming import jobs, jobs_sql
from compare import diff, duckdb_connection, duckdb_rows, spark_rows

CASES = ([(name, getattr(landed, name), sql) for name, sql in landed_sql.BY_JOB.items()]
         + [(name, getattr(feeds, name), sql) for name, sql in feeds_sql.BY_JOB.items()]
         + [(name, getattr(portfolio, name, None) or getattr(loads, name), sql) for name, sql in portfolio_sql.BY_JOB.items()]
         + [(name, getattr(jobs, name), sql) for name, sql in jobs_sql.BY_JOB.items()])


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, con, name, job, sql):
    cols, got = spark_rows(job(spark, folder))
    expected = duckdb_rows(con, sql, cols)
    assert got == expected, diff(got, expected)
