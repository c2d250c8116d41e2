"""Tests that corpus queries with a SQL equivalent match the DuckDB results."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillwatch.llm import queries, queries_sql


@pytest.mark.parametrize("name", ["substring_dedup", "near_duplicates", "top_k_search"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)
