"""Check that every query expressible in SQL returns the same columns and rows as its DuckDB reference."""

import pytest

from keepline.plans.catalog import QUERIES
from tests.support import REFERENCE_SQL, assert_matches_sql, session_settings

parametrize_queries = pytest.mark.parametrize("name", REFERENCE_SQL)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, tiny_dir, name):
    assert_matches_sql(QUERIES[name](spark, tiny_dir), tiny_dir, REFERENCE_SQL[name])


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcasts_in_another_time_zone(
    spark, odd_dir, as_if_large, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, REFERENCE_SQL[name])


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, REFERENCE_SQL[name])
