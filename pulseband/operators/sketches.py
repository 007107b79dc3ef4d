"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of users or rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from pulseband.functions.clock import epoch_days, seconds_between
from pulseband.operators.series import with_bucket, fill_unknown
from pulseband.runtime import SKETCH_SETTINGS, configured, materialize

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of counters in the top-k sketch; the error in each count is below 0.1 percent of all rows.
TRACKED_USERS = 3_000


def user_sketch() -> Column:
    """Return an aggregate that builds an HLL sketch of the non-null values of `user_id`."""
    return hll_sketch_agg("user_id", SKETCH_BITS)


def estimated_users() -> Column:
    """Return an aggregate that estimates the number of distinct non-null values of `user_id`."""
    return hll_sketch_estimate(user_sketch())


def materialize_sketches(sketches: DataFrame) -> DataFrame:
    """Materialize a sketch aggregation with settings that avoid sorting its input, regardless of the session config."""
    with configured(sketches.sparkSession, SKETCH_SETTINGS):
        return materialize(sketches)


def _get_identified_actions_with_date(actions: DataFrame) -> DataFrame:
    identified = actions.filter("time IS NOT NULL AND user_id IS NOT NULL")
    return identified.withColumn("activity_date", col("time").cast("date"))


def estimate_bucket_users(actions: DataFrame) -> DataFrame:
    """Return the exact row count and estimated distinct users per source and bucket."""
    per_bucket = with_bucket(actions).groupBy("source", "bucket")
    return materialize_sketches(
        per_bucket.agg(expr("count(*) AS total_rows"), estimated_users().alias("users"))
    )


def build_bucket_sketches(actions: DataFrame) -> DataFrame:
    """Build one HLL `sketch` of users per source, country and bucket."""
    identified = with_bucket(
        fill_unknown(actions.filter("user_id IS NOT NULL"), ["country"])
    )
    return materialize_sketches(
        identified.groupBy("source", "country", "bucket").agg(
            user_sketch().alias("sketch")
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily and weekly users per country from `build_bucket_sketches`; source 'any' combines both sources."""
    daily_sketches = sketches.groupBy(
        "source", "country", expr("CAST(bucket AS DATE) AS day")
    ).agg(expr("hll_union_agg(sketch) AS sketch"))
    return (
        daily_sketches.withColumns(
            {
                "source": expr("explode(array(source, 'any'))"),
                "week": trunc("day", "week"),
            }
        )
        .unpivot(
            ["source", "country", "sketch"], ["day", "week"], "grain", "period_start"
        )
        .groupBy("source", "country", "grain", "period_start")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS users"))
    )


def estimate_trailing_week_users(actions: DataFrame) -> DataFrame:
    """Estimate trailing 7-day distinct users across all sources, per country, city and date with activity."""
    daily_sketches = materialize_sketches(
        _get_identified_actions_with_date(fill_unknown(actions, ["country", "city"]))
        .groupBy("country", "city", "activity_date")
        .agg(user_sketch().alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("country", "city")
        .orderBy(epoch_days("activity_date"))
        .rangeBetween(-6, 0)
    )
    users = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return daily_sketches.select(
        "country", "city", "activity_date", users.alias("users_7d")
    )


def estimate_delay_quantiles(actions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay in seconds per source, platform and received date."""
    quantiles = percentile_approx(
        seconds_between("time", "received_at"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        fill_unknown(actions.filter("time IS NOT NULL"), ["os"])
        .groupBy("source", "os", expr("CAST(received_at AS DATE) AS received_date"))
        .agg(expr("count(*) AS total_rows"), quantiles.alias("delays"))
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50",
            "delays[1] AS p90",
            "delays[2] AS p99",
        )
    )


def find_heavy_users(actions: DataFrame) -> DataFrame:
    """Return users who account for about one percent or more of a source's daily rows, with estimated row counts.

    The threshold is 0.75 percent, so sketch error can neither exclude a user with one percent nor include
    one with less than half a percent. At most 200 users can have half a percent or more.
    """
    top_users = expr(f"approx_top_k(user_id, 200, {TRACKED_USERS}) AS busiest")
    return (
        _get_identified_actions_with_date(actions)
        .groupBy("source", "activity_date")
        .agg(expr("count(*) AS day_rows"), top_users)
        .selectExpr(
            "source",
            "activity_date",
            "day_rows",
            "inline(busiest) AS (user_id, actions)",
        )
        .filter("actions >= 0.0075 * day_rows")
        .select("source", "activity_date", "user_id", "day_rows", "actions")
    )
