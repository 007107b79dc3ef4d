import pyarrow.parquet as pq
import pytest

from pulseband.operators.audience import count_trailing_day_users
from pulseband.operators.rollups import build_period_series
from pulseband.operators.series import count_series, metric_series
from pulseband.sources.readers import MissingColumnError, read_actions
from tests.rows import act, actions, make_arrow_table, collect_sorted, t, write_tables


def test_metric_definitions(spark):
    feed = [
        act(t(), user=1),
        act(t(), user=1),
        act(t(minute=14, second=59.999), user=None),
        act(t(), user=2, post=None),
        act(t(), user=3, action="View"),
        act(t(), user=1, action="like"),
        act(None, user=9),
    ]
    actions_df = actions(
        spark, feed, [act(t(), user=1), act(t(), user=1), act(t(), user=None)]
    )
    expected = {
        "feed_users": 3,
        "views": 3,
        "likes": 1,
        "ctr": 33.33,
        "message_users": 1,
        "messages": 2,
    }
    assert collect_sorted(metric_series(actions_df)) == sorted(
        (metric, t(), value) for metric, value in expected.items()
    )
    assert collect_sorted(count_series(actions_df), "metric", "value") == [
        ("likes", 1),
        ("messages", 2),
        ("views", 3),
    ]


def test_ctr_is_null_without_views_and_empty_buckets_are_omitted(spark):
    series_df = metric_series(actions(spark, [act(t(), action="like"), act(t(hour=1))]))
    assert collect_sorted(series_df.filter("metric = 'ctr'"), "bucket", "value") == [
        (t(), None),
        (t(hour=1), 0.0),
    ]


def test_null_key_is_grouped_with_literal_unknown(spark):
    actions_df = actions(spark, [act(t(), country=None), act(t(), country="unknown")])
    users_df = metric_series(actions_df, ["country"]).filter("metric = 'feed_users'")
    assert collect_sorted(users_df, "country", "value") == [("unknown", 1)]


def test_user_is_counted_once_per_period_and_weeks_start_on_monday(spark):
    times = [t(6, 22), t(6, 23), t(6, 23, 30), t(5), t(7)]
    series_df = build_period_series(actions(spark, map(act, times))).filter(
        "metric = 'feed_users' AND value = 1"
    )
    assert collect_sorted(series_df.filter("grain = 'week'"), "period_start") == [
        (t(0),),
        (t(7),),
    ]
    assert collect_sorted(series_df.groupBy("grain").count()) == [
        ("day", 3),
        ("hour", 4),
        ("week", 2),
    ]


def test_user_counts_as_fresh_again_after_exactly_24_hours(spark):
    feed = [
        act(t(0), user=1),
        act(t(0, minute=15), user=2),
        act(t(1), user=1),
        act(t(1), user=2),
        act(t(2), user=None),
    ]
    assert collect_sorted(
        count_trailing_day_users(actions(spark, feed)),
        "bucket",
        "users_24h",
        "fresh_users",
    ) == [
        (t(0), 1, 1),
        (t(0, minute=15), 2, 1),
        (t(1), 2, 1),
        (t(2), 0, 0),
    ]


def test_missing_column_is_reported_by_name(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table("feed_actions", [act(t())]).drop(["post_id"]),
        tmp_path / "feed_actions.parquet",
    )
    with pytest.raises(MissingColumnError, match="feed_actions.*post_id"):
        read_actions(spark, data_dir)
