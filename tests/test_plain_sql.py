"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from pathlib import Path

import pytest

import tillroll
from tests.comparing import assert_same_table, run_duckdb_query
from tillroll.cli import BATCH_JOBS
from tillroll.plans.plain_sql import load_sql

JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(tillroll.__file__).parent.rglob("*.sql")}
    & set(BATCH_JOBS)
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb_query(data_dir, load_sql(name))
    assert expected.num_rows > 0
    assert_same_table(BATCH_JOBS[name](spark, data_dir), expected)
