"""Compare corpus jobs with their equivalent SQL queries in DuckDB."""

import pytest

from cohortsmith.llm import jobs, jobs_sql
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_JOB = {
    jobs.near_duplicate_classes: jobs_sql.NEAR_DUPLICATE_CLASSES_SQL,
    jobs.repeated_passages: jobs_sql.WORDS_WITHOUT_REPEATS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_duckdb(spark, medium_dir, job):
    expected = connect_duckdb(medium_dir).sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_same_rows(job(spark, medium_dir).toArrow(), expected)
