"""Anomaly detection per segment: slices, cities, event types, posts and senders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, sort_array

from pulseband.functions.bands import (
    ALERT_COLUMNS,
    VERDICT_COLUMNS,
    is_out_of_bounds,
    outer_quartiles,
)
from pulseband.functions.clock import BUCKET, HOUR, at, floor_to_bucket, in_time_range
from pulseband.functions.exact import multiply_by_decimal, to_hundredths
from pulseband.operators import rolling, seasonal
from pulseband.operators.series import COUNT_CONDITIONS, with_bucket, metric_series
from pulseband.runtime import materialize
from pulseband.skew import lookup


def slice_rolling_check(
    actions: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = ("os", "country"),
) -> DataFrame:
    """Run the rolling check on every slice, adding the minutes elapsed since the evaluated bucket ended."""
    series = metric_series(
        actions.filter(in_time_range("time", *rolling.time_range(as_of))), keys
    )
    age_minutes = (
        (at(as_of) - (col("bucket") + BUCKET)).cast("interval minute").cast("bigint")
    )
    return rolling.check(series, settings, as_of, keys).select(
        *keys, *VERDICT_COLUMNS, age_minutes.alias("age_minutes")
    )


def slice_seasonal_alerts(
    actions: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = ("country", "city"),
    min_history: int = 3,
) -> DataFrame:
    """Return each slice's seasonal anomalies that are based on at least `min_history` historical values."""
    verdicts = seasonal.backtest(metric_series(actions, keys), settings, keys)
    return verdicts.filter(f"is_anomaly AND history_values >= {min_history}").select(
        *keys, *ALERT_COLUMNS
    )


def event_type_backtest(
    events: DataFrame, length: int = 10, k: float = 1.5
) -> DataFrame:
    """Backtest a rolling band on distinct users per event type and bucket, given (ts, user_id, event_type) rows."""
    user_counts = (
        events.filter("event_type IS NOT NULL")
        .groupBy("event_type", floor_to_bucket("ts").alias("bucket"))
        .agg(expr("count(DISTINCT user_id) AS users"))
    )
    history_window = (
        Window.partitionBy("event_type").orderBy("bucket").rowsBetween(-length, -1)
    )
    history = sort_array(collect_list(to_hundredths("users")).over(history_window))
    bands = rolling.with_quartile_band(
        user_counts.withColumn("history", history), f"{k}D"
    )
    is_anomaly = is_out_of_bounds("users").alias("is_anomaly")
    return bands.select(
        "event_type", "bucket", "users", "lower_bound", "upper_bound", is_anomaly
    )


def _filter_above_upper_bound(df: DataFrame, count_column: str, k: float) -> DataFrame:
    with_upper_bound = df.withColumn(
        "upper_bound", col("q3") + multiply_by_decimal("q3 - q1", f"{k}D")
    )
    return with_upper_bound.filter(f"{count_column} > upper_bound")


def post_view_spikes(actions: DataFrame, length: int = 10, k: float = 1.5) -> DataFrame:
    """Return the hours in which a post's views exceed the upper IQR bound of its previous `length` hours with views."""
    hourly_views = (
        actions.filter(COUNT_CONDITIONS["views"])
        .groupBy("post_id", floor_to_bucket("time", HOUR).alias("hour_start"))
        .agg(expr("count(*) AS views"))
    )
    history_window = (
        Window.partitionBy("post_id").orderBy("hour_start").rowsBetween(-length, -1)
    )
    with_quartiles = (
        hourly_views.withColumn(
            "history", sort_array(collect_list("views").over(history_window))
        )
        .filter(f"size(history) = {length}")
        .withColumns(outer_quartiles("history"))
    )
    mean = f"aggregate(history, 0L, (total, x) -> total + x) / {length} AS history_mean"
    return _filter_above_upper_bound(with_quartiles, "views", k).selectExpr(
        "post_id", "hour_start", "views", "upper_bound", mean
    )


def sender_bursts(actions: DataFrame, k: float = 3.5) -> DataFrame:
    """Return senders whose messages in a bucket exceed the upper IQR bound of all senders at that slot on previous days.

    The quartiles are exact, but are computed from a histogram of the number of senders per message count.
    """
    sender_counts = materialize(
        with_bucket(actions.filter(COUNT_CONDITIONS["messages"]))
        .groupBy("bucket", "user_id")
        .agg(expr("count(*) AS messages"))
    )
    bucket_stats = (
        sender_counts.groupBy("bucket", "messages")
        .agg(expr("count(*) AS senders"))
        .withColumn("ahead", expr(f"explode(sequence(0, {seasonal.HISTORY_DAYS}))"))
        .groupBy(expr("bucket + make_dt_interval(ahead) AS bucket"))
        .agg(
            expr(
                "percentile(messages, array(0.25, 0.75), senders) FILTER (WHERE ahead > 0) AS quartiles"
            ),
            expr("sum(messages * senders) FILTER (WHERE ahead = 0) AS all_messages"),
        )
        .selectExpr(
            "bucket", "quartiles[0] AS q1", "quartiles[1] AS q3", "all_messages"
        )
    )
    bursts = _filter_above_upper_bound(
        lookup(sender_counts, bucket_stats, ["bucket"], ["user_id"]), "messages", k
    )
    return bursts.selectExpr(
        "bucket",
        "user_id",
        "messages",
        "upper_bound",
        "messages / all_messages AS share",
    )
