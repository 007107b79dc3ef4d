"""Queries that compute exact and approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from pulseband.functions.exact import percent
from pulseband.operators import audience, rolling, rollups, series, sketches
from pulseband.runtime import new_scratch_folder
from pulseband.sources.readers import read_actions, read_feed, read_messages
from pulseband.sources.tables import DatePartitionedTable


def feed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed users, views, likes and click-through rate per bucket."""
    totals = series.aggregate_by_bucket(read_feed(spark, data_dir))
    return totals.select(
        "bucket", "users", "views", "likes", percent("likes", "views").alias("ctr")
    )


def message_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders and messages per bucket."""
    return series.aggregate_by_bucket(read_messages(spark, data_dir)).select(
        "bucket", "users", "messages"
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six metrics as a long-format time series."""
    return series.metric_series(read_actions(spark, data_dir))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each value with the value 24 hours earlier."""
    return rolling.day_over_day(metric_series(spark, data_dir))


def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the metrics by hour, day and week for dashboards."""
    return rollups.build_period_series(read_actions(spark, data_dir))


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics overall, by platform, by country and by both."""
    return rollups.slice_series(read_actions(spark, data_dir))


def trailing_day_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct user count over the trailing 24 hours for each bucket."""
    return audience.count_trailing_day_users(read_actions(spark, data_dir))


def product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between feed and messenger users per bucket."""
    return audience.product_overlap(read_actions(spark, data_dir))


def approx_bucket_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per source and bucket without shuffling user ids."""
    return sketches.estimate_bucket_users(read_actions(spark, data_dir))


def approx_user_rollups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a user sketch per source, country and bucket, then merge the stored sketches into daily and weekly estimates."""
    path = f"{out_dir or new_scratch_folder(spark, 'sketches')}/user_sketches"
    schema = "source string, country string, bucket timestamp_ntz, sketch binary"
    table = DatePartitionedTable(spark, path, schema, "bucket")
    table.replace(sketches.build_bucket_sketches(read_actions(spark, data_dir)))
    return sketches.roll_up_sketches(table.read())


def approx_trailing_week_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over the trailing seven days, per city and date."""
    return sketches.estimate_trailing_week_users(read_actions(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users whose share of a day's actions is large enough to skew the counts."""
    return sketches.find_heavy_users(read_actions(spark, data_dir))
