"""Tests that compare Spark jobs with their equivalent SQL queries in DuckDB."""

import pytest

from featuretable.expected_sql import build_statement
from featuretable.llm import queries
from tests.support import assert_rows_equal, connect_duckdb


@pytest.mark.parametrize(
    "job", [queries.benchmark_overlap, queries.url_verdicts, queries.warc_round_trip]
)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    result_df = job(spark, str(data_dir))
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_statement(job.__name__))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
