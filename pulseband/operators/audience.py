"""Exact distinct user counts across multiple buckets or sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead

from pulseband.functions.clock import DAY, floor_to_bucket
from pulseband.operators.series import with_bucket, aggregate_by_source


def count_trailing_day_users(actions: DataFrame) -> DataFrame:
    """Count the distinct users in the trailing 24 hours, and the newly active ones, per source and non-empty bucket.

    A user enters the audience on their first action after a day of inactivity and exits a day after their last
    action, so the audience is a running sum of entries and exits. A user cannot exit and re-enter within one
    date, so only the first and last bucket per user and date need to be shuffled.
    """
    bucketed = with_bucket(actions)
    active_intervals = aggregate_by_source(
        bucketed.filter("user_id IS NOT NULL"),
        ["user_id", floor_to_bucket("time", DAY)],
        [expr("min(bucket) AS comes"), expr("max(bucket) + INTERVAL 1 DAY AS expires")],
    )
    user_window = Window.partitionBy("user_id", "source").orderBy("comes")
    adjacent_bounds = {
        "expired": lag("expires").over(user_window),
        "returns": lead("comes").over(user_window),
    }
    deltas = active_intervals.withColumns(adjacent_bounds).selectExpr(
        "source",
        """stack(2,
            comes, if(comes < expired, 0, 1), 0,
            expires, 0, if(returns < expires, 0, 1)) AS (bucket, joins, leaves)""",
        "false AS has_rows",
    )
    non_empty_buckets = (
        bucketed.select("source", "bucket").distinct().selectExpr("*", "0", "0", "true")
    )
    per_bucket = (
        deltas.union(non_empty_buckets)
        .groupBy("source", "bucket")
        .agg(
            expr("sum(joins) AS fresh_users"),
            expr("sum(joins - leaves) AS change"),
            expr("bool_or(has_rows) AS has_rows"),
        )
    )
    audience = per_bucket.withColumn(
        "users_24h",
        F.sum("change").over(Window.partitionBy("source").orderBy("bucket")),
    )
    return audience.filter("has_rows").select(
        "source", "bucket", "users_24h", "fresh_users"
    )


def product_overlap(actions: DataFrame) -> DataFrame:
    """Count the users per bucket who were active only in the feed, only in the messenger, and in both."""
    per_user = (
        with_bucket(actions.filter("user_id IS NOT NULL"))
        .groupBy("bucket", "user_id")
        .agg(
            expr("bool_or(source = 'feed') AS in_feed"),
            expr("bool_or(source = 'message') AS in_messenger"),
        )
    )
    return per_user.groupBy("bucket").agg(
        expr("count_if(NOT in_messenger) AS feed_only"),
        expr("count_if(NOT in_feed) AS message_only"),
        expr("count_if(in_feed AND in_messenger) AS in_both"),
        expr("count(*) AS users"),
    )
