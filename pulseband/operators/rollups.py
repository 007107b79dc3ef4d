"""Metric rollups across multiple time grains or segment levels.

Distinct user counts are not additive across levels, and grouping sets would shuffle every user once
per level. Both operators here compute exact counts for all levels while shuffling far less data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from pulseband.functions.clock import DAY, HOUR, floor_to_bucket, floor_to_week
from pulseband.operators.series import (
    COUNT_METRICS,
    count_actions,
    fill_unknown,
    aggregate_by_source,
    sum_counts,
    unpivot_to_series,
    aggregate_by_user,
)
from pulseband.runtime import union_all

# For each slice level, a predicate that matches a user's first row within that level's slice and bucket.
_IS_FIRST_USER_ROW = {
    "all": "previous_os IS NULL",
    "os": "previous_os IS DISTINCT FROM os",
    "country": "previous_country IS DISTINCT FROM country",
    "os_country": "true",
}


def _count_period_users(actions: DataFrame) -> DataFrame:
    """Count distinct `users` per source, grain and period (as `bucket`), shuffling users only once.

    The shuffle carries one row per user and week, with bitmasks of the hours in which the user was active.
    """
    hour_of_week = "CAST(CAST(time - week AS INTERVAL HOUR) AS INT) AS hour"
    day_masks = ", ".join(
        f"bit_or(if(hour DIV 24 = {day}, shiftleft(1, hour % 24), 0))"
        for day in range(7)
    )
    user_actions = (
        actions.filter("user_id IS NOT NULL")
        .withColumn("week", floor_to_week("time"))
        .selectExpr("*", hour_of_week)
    )
    user_weeks = aggregate_by_source(
        user_actions, ["week", "user_id"], [expr(f"array({day_masks}) AS masks")]
    )
    # Append an eighth, empty mask to represent the whole week.
    user_days = user_weeks.selectExpr(
        "source", "week", "posexplode(array_append(masks, 0)) AS (day, hours)"
    )
    by_hour = expr(
        f"array({', '.join(f'sum(getbit(hours, {hour}))' for hour in range(24))}) AS by_hour"
    )
    user_counts = aggregate_by_source(
        user_days.filter("hours != 0 OR day = 7"),
        ["week", "day"],
        [expr("count(*) AS total"), by_hour],
    )
    periods = user_counts.selectExpr(
        "source",
        "week",
        "day",
        "posexplode(array_append(by_hour, total)) AS (hour, users)",
    )
    return periods.filter("users > 0").selectExpr(
        "source",
        "CASE WHEN day = 7 THEN 'week' WHEN hour = 24 THEN 'day' ELSE 'hour' END AS grain",
        "week + make_dt_interval(day % 7, hour % 24) AS bucket",
        "users",
    )


def build_period_series(actions: DataFrame) -> DataFrame:
    """Compute the six metrics per `grain` (hour, day, week) and `period_start`, counting each user once per period."""
    action_counts = (
        aggregate_by_source(
            actions, [floor_to_bucket("time", HOUR).alias("hour")], count_actions()
        )
        .withColumn("day", floor_to_bucket("hour", DAY))
        .withColumn("week", floor_to_week("hour"))
        .unpivot(["source", *COUNT_METRICS], ["hour", "day", "week"], "grain", "bucket")
    )
    partials = union_all([action_counts, _count_period_users(actions)])
    totals = aggregate_by_source(
        partials,
        ["grain", "bucket"],
        [expr("ifnull(sum(users), 0) AS users"), *sum_counts()],
    )
    return unpivot_to_series(totals, ["grain"]).withColumnRenamed(
        "bucket", "period_start"
    )


def slice_series(actions: DataFrame) -> DataFrame:
    """Compute the six metrics overall, per platform, per country and per pair; '*' marks a rolled-up dimension.

    At each level, a user is attributed to only one (os, country) pair per slice, which makes the counts additive.
    """
    keys = ["os", "country"]
    user_window = Window.partitionBy("user_id", "bucket", "source")
    user_counts = aggregate_by_user(fill_unknown(actions, keys), keys).withColumns(
        {f"previous_{key}": lag(key).over(user_window.orderBy(key)) for key in keys}
    )
    map_entries = ", ".join(
        f"'{level}', count(user_id) FILTER (WHERE {is_first})"
        for level, is_first in _IS_FIRST_USER_ROW.items()
    )
    level_counts = (
        aggregate_by_source(
            user_counts,
            [*keys, "bucket"],
            [expr(f"map({map_entries}) AS users_by_level"), *sum_counts()],
        )
        .selectExpr("*", "explode(users_by_level) AS (slice_level, users)")
        .withColumns(
            {
                key: expr(f"if(slice_level IN ('{key}', 'os_country'), {key}, '*')")
                for key in keys
            }
        )
    )
    totals = aggregate_by_source(
        level_counts,
        ["slice_level", *keys, "bucket"],
        [expr("sum(users) AS users"), *sum_counts()],
    )
    return unpivot_to_series(totals, ["slice_level", *keys])
