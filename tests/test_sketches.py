"""Check that sketch estimates stay within their error bounds of the exact results."""

import math

import pytest

from pulseband.operators import sketches
from pulseband.plans import metrics, quality, sql, streams
from tests.duck import run_sql

IDENTIFIED_ACTIONS_SQL = (
    "(FROM (${labelled_actions}) WHERE time IS NOT NULL AND user_id IS NOT NULL)"
)

EXACT_USERS_SQL = {
    metrics.approx_bucket_users: """
        SELECT source, bucket, count(*), count(DISTINCT user_id)
        FROM (${actions}) WHERE time IS NOT NULL GROUP BY ALL""",
    metrics.approx_user_rollups: f"""
        SELECT if(together, 'any', source), country, grain, date_trunc(grain, time)::DATE, count(DISTINCT user_id)
        FROM {IDENTIFIED_ACTIONS_SQL}, unnest([true, false]) AS sources(together), unnest(['day', 'week']) AS grains(grain)
        GROUP BY ALL""",
    metrics.approx_trailing_week_users: f"""
        SELECT country, city, time::DATE + days::INT, count(DISTINCT user_id)
        FROM {IDENTIFIED_ACTIONS_SQL}, range(7) AS later(days)
        GROUP BY ALL HAVING min(days) = 0""",
    streams.stream_approx_daily_users: f"""
        SELECT source, country, time::DATE, count(DISTINCT user_id)
        FROM {IDENTIFIED_ACTIONS_SQL} WHERE received_at <= time + INTERVAL 24 HOUR GROUP BY ALL""",
}


def query_exact_rows(statement, data_dir):
    return list(
        zip(*run_sql(sql.expand_references(statement), data_dir).to_pydict().values())
    )


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", EXACT_USERS_SQL)
def test_distinct_user_estimates_are_within_tolerance(spark, data_dir, query):
    exact = {
        row[:-1]: row[-1] for row in query_exact_rows(EXACT_USERS_SQL[query], data_dir)
    }
    estimates = query(spark, data_dir).collect()
    assert sorted(row[:-1] for row in estimates) == sorted(exact)
    assert all(
        abs(row[-1] - exact[row[:-1]]) <= max(0.05 * exact[row[:-1]], 2)
        for row in estimates
    )


def test_sketch_of_one_million_users_is_compact_and_accurate(spark):
    columns = [
        "id AS user_id",
        "'feed' AS source",
        "'A' AS country",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS time",
    ]
    sketches_df = sketches.build_bucket_sketches(
        spark.range(1_000_000).selectExpr(*columns)
    )
    assert len(sketches_df.first().sketch) < 17_000
    assert sketches.roll_up_sketches(sketches_df).first().users == pytest.approx(
        1_000_000, rel=0.03
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = """
        SELECT source, os, received_at::DATE, list_sort(list((epoch_us(received_at) - epoch_us(time)) / 1e6))
        FROM (${labelled_actions}) WHERE time IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in query_exact_rows(statement, data_dir)}
    estimates = quality.approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        delays, n = exact[row[:3]], row.total_rows
        assert n == len(delays)
        for p, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((p - 0.002) * n), 1)
            max_rank = min(math.ceil((p + 0.002) * n + 1), n)
            assert (
                delays[min_rank - 1] - 0.001 <= estimate <= delays[max_rank - 1] + 0.001
            )


def test_heavy_users_include_all_heavy_hitters_and_exclude_low_volume_users(
    spark, data_dir
):
    statement = f"""
        SELECT *, (sum(actions) OVER (PARTITION BY source, day))::BIGINT
        FROM (SELECT source, time::DATE AS day, user_id, count(*) AS actions FROM {IDENTIFIED_ACTIONS_SQL} GROUP BY ALL)"""
    exact = {row[:3]: row[3:] for row in query_exact_rows(statement, data_dir)}
    estimates = metrics.approx_heavy_users(spark, data_dir).collect()
    heavy_hitters = {
        key
        for key, (action_count, day_rows) in exact.items()
        if action_count >= 0.01 * day_rows
    }
    assert heavy_hitters <= {row[:3] for row in estimates}
    for row in estimates:
        action_count, day_rows = exact.pop(row[:3])
        assert row.day_rows == day_rows
        assert action_count >= 0.005 * day_rows >= abs(row.actions - action_count)


def test_heavy_users_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 205 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS user_id"
    actions_df = spark.range(600_000).selectExpr(
        user_expr, "'feed' AS source", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS time"
    )
    counts_by_user = {
        row.user_id: row.actions
        for row in sketches.find_heavy_users(actions_df).collect()
    }
    assert set(counts_by_user) == {-1, -3}
    assert counts_by_user[-1] == pytest.approx(6_000, abs=600)
