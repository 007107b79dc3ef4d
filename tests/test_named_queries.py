"""Check that every named query with a reference SQL statement returns exactly the same result as that SQL."""

import pytest

from pulseband.cli import QUERIES
from pulseband.plans import sql
from tests.duck import assert_equals_sql

CORE_QUERIES = [
    "metric_series",
    "seasonal_check",
    "rolling_check",
    "seasonal_backtest",
    "rolling_backtest",
    "sigma_backtest",
]


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql_on_messy_data(spark, messy_dir, name):
    result = QUERIES[name](spark, messy_dir).toArrow()
    assert result.num_rows > 0
    assert_equals_sql(result, sql.get_statement(name), messy_dir)


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_query_matches_reference_sql_on_one_month_of_traffic(spark, small_dir, name):
    assert_equals_sql(
        QUERIES[name](spark, small_dir).toArrow(), sql.get_statement(name), small_dir
    )
