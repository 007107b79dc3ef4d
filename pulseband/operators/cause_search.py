"""Root cause analysis: search all combinations of platform, country, city and post for the segments behind an anomaly.

A segment's *excess* is its amount in the anomalous bucket minus its mean over the alert's history. The amount is
the count underlying the metric. Each user counts once per bucket, split evenly across the slices (platform, country,
city) they appear in, so segments sum to the metric. For click-through rate, the amount is the segment's likes minus
those expected from its views at the overall baseline rate, which captures both lost views and extra likes. User and
message metrics are not attributed to posts.

A bucket appears in the history of many alerts, so only its per-slice and per-post totals are joined to all of them.
A post is broken down by slice only for the alerts it may explain. The combined amount of the other posts is derived
by subtracting these from each slice's total.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pulseband.fingerprints import flag_possible_matches
from pulseband.functions.clock import epoch_days
from pulseband.operators import seasonal
from pulseband.operators.cause_cover import DIMENSIONS, Anomaly, SegmentCriteria
from pulseband.operators.causes import with_comparison_buckets
from pulseband.operators.series import (
    USER_METRICS,
    count_actions,
    with_bucket,
    fill_unknown,
    metric_value,
    aggregate_by_source,
    source_of_metric,
    sum_counts,
    unpivot_to_series,
)
from pulseband.runtime import (
    broadcast_if_small,
    configured,
    materialize,
    get_shuffle_partitions,
    get_small_task_settings,
    store,
    ship_package,
    union_all,
)
from pulseband.skew import lookup

_ALERT_KEYS = ["metric", "alert_bucket", "history_values"]
_SLICE_KEYS = ["os", "country", "city"]
_DAILY_KEYS = [*_ALERT_KEYS, "rate", "back", *_SLICE_KEYS]
_FINDINGS_SCHEMA = (
    "metric string, bucket timestamp_ntz, position int, finding string, os string, country string, city string, "
    "post_id string, excess double, usual_share double, whole_excess double"
)

# Kept low because each input row fans out within its task, to one row per alert or per grouping set.
_ROWS_PER_TASK = 100_000

# Use few shards per bucket so that partial aggregation sums most user weights before the next shuffle.
_USER_SHARDS = 8


def _repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, sized for about `row_count` rows, so later steps on those keys need no shuffle."""
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), row_count // _ROWS_PER_TASK), *keys
    )


def _counts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return aggregate_by_source(df, ["bucket", *group_cols], count_actions()).withColumn(
        "users", lit(0.0)
    )


def _aggregate_by_slice(df: DataFrame) -> DataFrame:
    """Return one row of action counts and one of weighted user counts per source, bucket and slice."""
    user_slices = (
        df.where("user_id IS NOT NULL")
        .select("source", "bucket", "user_id", *_SLICE_KEYS)
        .distinct()
    )
    shard = pmod(xxhash64("user_id"), lit(_USER_SHARDS))
    user_slices = user_slices.withColumn("shard", shard).repartition(
        "source", "bucket", "shard"
    )
    user_weight = 1 / count("*").over(
        Window.partitionBy("user_id", "bucket", "source", "shard")
    )
    user_counts = (
        user_slices.withColumn("part", user_weight)
        .groupBy("source", "bucket", *_SLICE_KEYS)
        .agg(F.sum("part").alias("users"))
    )
    return store(
        union_all([_counts(df, _SLICE_KEYS), user_counts]).fillna(
            0, ["views", "likes", "messages"]
        ),
        "places",
    )


def _with_metric_amounts(df: DataFrame) -> DataFrame:
    amount = when(expr("metric = 'ctr'"), col("likes")).otherwise(metric_value())
    return df.withColumns(
        {"amount": amount, "views": expr("if(metric = 'ctr', views, 0)")}
    )


def _compare(
    amounts: DataFrame, group_cols: list[str], days_col: str = "history_values"
) -> DataFrame:
    """Aggregate daily rows into the `excess`, baseline amount (`usual`) and `variance` per alert and group.

    `variance` is the day-to-day variance over the days the group existed (`days_col`), floored at the Poisson counting
    noise. `level` is the larger of the group's current magnitude and its mean magnitude on the days it was active.
    """
    net_amount = "(amount - rate * views)"
    current_amount = f"sum(if(back = 0, {net_amount}, 0))"
    days_seen = "count_if(back > 0 AND amount + views > 0)"

    def mean_sql(value_sql: str, days_sql: str = "history_values") -> str:
        return f"sum(if(back > 0, {value_sql}, 0)) / greatest({days_sql}, 1)"

    daily_variance = f"{mean_sql(f'{net_amount} * {net_amount}', days_col)} - pow({mean_sql(net_amount, days_col)}, 2)"
    return amounts.groupBy(*_ALERT_KEYS, *group_cols).agg(
        expr(f"{current_amount} - {mean_sql(net_amount)} AS excess"),
        expr(f"{mean_sql('amount')} AS usual"),
        expr(
            f"greatest({mean_sql('amount + rate * rate * views')}, {daily_variance}) AS variance"
        ),
        expr(
            f"greatest(abs({current_amount}), abs({mean_sql(net_amount, days_seen)})) AS level"
        ),
        expr(f"{days_seen} AS days_seen"),
    )


def _compute_overall_changes(totals: DataFrame) -> DataFrame:
    """Return each alert's `direction`, relative `change` and fold change (`factor`) against its baseline."""
    growth_ratio = "try_divide(usual + excess, usual)"
    change_exprs = (
        f"ifnull(abs({growth_ratio} - 1), 0) AS change",
        f"greatest({growth_ratio}, try_divide(1, {growth_ratio}), 1) AS factor",
    )
    overall_changes = _compare(_with_metric_amounts(totals), []).selectExpr(
        *_ALERT_KEYS, "signum(excess) AS direction", *change_exprs
    )
    return broadcast_if_small(overall_changes)


def _find_significant_posts(
    df: DataFrame,
    comparison_buckets: DataFrame,
    overall_changes: DataFrame,
    criteria: SegmentCriteria,
) -> DataFrame:
    """Return, per alert, the posts whose change is not explained by normal turnover, with their active `days`.

    Turnover is estimated from posts that were absent for part of the history and moved against the anomaly. Such posts
    that moved with the anomaly are discounted, smallest first, while both their individual level and their cumulative
    excess stay within the turnover thresholds.
    """
    post_counts = store(_counts(df, ["post_id"]), "posts")
    post_metric_buckets = comparison_buckets.where(f"metric NOT IN {USER_METRICS}")
    amounts = _with_metric_amounts(
        lookup(
            _repartition_by_row_count(post_counts, post_counts.count(), "post_id"),
            post_metric_buckets,
            ["source", "bucket"],
            ["post_id"],
        )
    )
    aligned_excess = expr("if(days_seen < history_values, excess * direction, 0)")
    changes = _compare(amounts, ["post_id"]).join(overall_changes, _ALERT_KEYS)

    def turnover_threshold(turnover: Column) -> Column:
        expected = zeroifnull(turnover) * first("factor")
        return criteria.min_lift * expected + criteria.min_sigmas * sqrt(expected)

    aligned_excess_sum = F.sum(when(aligned_excess > 0, aligned_excess))
    thresholds = changes.groupBy(_ALERT_KEYS).agg(
        turnover_threshold(F.max(when(aligned_excess < 0, col("level")))).alias(
            "level_bar"
        ),
        turnover_threshold(F.sum(when(aligned_excess < 0, -aligned_excess))).alias(
            "sum_bar"
        ),
        aligned_excess_sum.alias("so_far"),
    )
    is_significant = expr("days_seen = history_values") | (aligned_excess > 0) & expr(
        "level > level_bar OR so_far > sum_bar"
    )
    # Pre-filter on each alert's total: the sorted running sum only matters if that total exceeds the threshold.
    candidates = changes.join(broadcast_if_small(thresholds), _ALERT_KEYS).where(
        is_significant
    )
    with_running_sum = candidates.withColumn(
        "so_far",
        aligned_excess_sum.over(
            Window.partitionBy(_ALERT_KEYS).orderBy(aligned_excess, "post_id")
        ),
    )
    return store(
        with_running_sum.where(is_significant).selectExpr(
            *_ALERT_KEYS, "post_id", "days_seen AS days"
        ),
        "alert-posts",
    )


def _aggregate_posts_by_slice(
    posts: DataFrame, df: DataFrame, comparison_buckets: DataFrame
) -> DataFrame:
    """Return the daily amounts per slice for each alert's `posts`."""
    post_buckets = posts.join(broadcast_if_small(comparison_buckets), _ALERT_KEYS)
    post_date_hash = xxhash64("post_id", epoch_days("bucket"))
    df = flag_possible_matches(
        df, post_date_hash, post_buckets.select(post_date_hash), "maybe_wanted"
    ).where("maybe_wanted")
    amounts = _with_metric_amounts(
        _counts(df, DIMENSIONS).join(
            post_buckets.hint("merge"), ["post_id", "bucket", "source"]
        )
    )
    return store(
        amounts.where("amount + views > 0").select(
            *_DAILY_KEYS, "post_id", "days", "amount", "views"
        ),
        "cells",
    )


def _standing_out(
    daily_amounts: DataFrame, overall_changes: DataFrame, criteria: SegmentCriteria
) -> DataFrame:
    """Keep the rows of posts whose excess is significantly above their proportional share in any slice rollup."""
    post_keys = [*_ALERT_KEYS[:2], "post_id"]
    daily_amounts = _repartition_by_row_count(
        daily_amounts, daily_amounts.count(), *post_keys
    )
    # Unlike GROUPING SETS, explode preserves the partitioning, so the six rollups need no shuffle.
    rollups = _compare(daily_amounts, [*DIMENSIONS, "days"], "days").withColumn(
        "cut", expr("explode(sequence(0, 5))")
    )
    grouping_conditions = {
        "os": "cut % 2 = 1",
        "country": "cut >= 2",
        "city": "cut >= 4",
    }
    slice_cols = [
        expr(f"if({condition}, {name}, NULL) AS {name}")
        for name, condition in grouping_conditions.items()
    ]
    sums = [F.sum(name).alias(name) for name in ("excess", "usual", "variance")]
    segments = (
        rollups.groupBy(*post_keys, *slice_cols)
        .agg(*sums)
        .join(overall_changes, _ALERT_KEYS[:2])
    )
    is_outlier = f"excess * direction - usual * change > {criteria.min_sigmas} * sqrt(variance + 1)"
    return daily_amounts.join(
        segments.where(is_outlier).select(post_keys).hint("shuffle_hash"),
        post_keys,
        "left_semi",
    )


def _subtract_posts_from_totals(amounts: DataFrame) -> DataFrame:
    """Subtract post amounts from their slice's total, so the row with a null post_id represents all other posts."""
    signed_amounts = amounts.withColumn(
        "sign", expr("explode(if(post_id IS NULL, array(1), array(1, -1)))")
    )
    post_id_sql = "if(sign > 0, post_id, NULL) AS post_id"
    days_sql = "ifnull(if(sign > 0, days, NULL), history_values) AS days"
    grouped = signed_amounts.groupBy(*_DAILY_KEYS, expr(post_id_sql), expr(days_sql))
    return grouped.agg(
        expr("sum(sign * amount) AS amount"), expr("sum(sign * views) AS views")
    )


def _build_anomaly_cells(
    actions: DataFrame, settings: DataFrame, criteria: SegmentCriteria
) -> DataFrame:
    """Build each anomaly's cells: per slice, one row for each outlier post and one for all other posts combined."""
    bucketed_actions = with_bucket(fill_unknown(actions, _SLICE_KEYS))
    slice_counts = _aggregate_by_slice(bucketed_actions)
    post_actions = bucketed_actions.where("post_id IS NOT NULL")
    totals = materialize(
        slice_counts.groupBy("source", "bucket").agg(
            expr("rint(sum(users)) AS users"), *sum_counts()
        )
    )
    verdicts = seasonal.backtest(unpivot_to_series(totals), settings)
    alerts = verdicts.where("is_anomaly").select("metric", "bucket", "history_values")
    comparison_buckets = (
        with_comparison_buckets(alerts)
        .withColumn("source", source_of_metric())
        .join(totals, ["source", "bucket"])
    )
    alert_window = Window.partitionBy(_ALERT_KEYS)
    is_ctr_history = expr("metric = 'ctr' AND back > 0")
    likes, views = (
        F.sum(when(is_ctr_history, col(name))).over(alert_window)
        for name in ("likes", "views")
    )
    baseline_ctr = zeroifnull(try_divide(likes, views)).alias("rate")
    comparison_buckets = materialize(comparison_buckets.select("*", baseline_ctr))
    overall_changes = _compute_overall_changes(comparison_buckets)
    comparison_buckets = comparison_buckets.select(
        "source", "bucket", *_ALERT_KEYS, "back", "rate"
    )

    slice_amounts = _with_metric_amounts(
        lookup(slice_counts, comparison_buckets, ["source", "bucket"], _SLICE_KEYS)
    )
    slice_amounts = slice_amounts.where("amount + views > 0 OR back = 0").select(
        *_DAILY_KEYS, "amount", "views"
    )
    post_amounts = _aggregate_posts_by_slice(
        _find_significant_posts(
            post_actions, comparison_buckets, overall_changes, criteria
        ),
        post_actions,
        comparison_buckets,
    )
    amounts = union_all(
        [slice_amounts, _standing_out(post_amounts, overall_changes, criteria)]
    )
    daily_amounts = _subtract_posts_from_totals(
        _repartition_by_row_count(
            amounts, slice_counts.count() + post_amounts.count(), *_ALERT_KEYS[:2]
        )
    )
    changes = _compare(daily_amounts, [*DIMENSIONS, "days"], "days")
    return changes.selectExpr(
        *_ALERT_KEYS[:2],
        *_SLICE_KEYS,
        "string(post_id) AS post_id",
        "excess",
        "usual",
        "variance",
    )


def search_causes(
    actions: DataFrame,
    settings: DataFrame,
    criteria: SegmentCriteria = SegmentCriteria(),
) -> DataFrame:
    """Return a small set of segments that explains each seasonal anomaly, ranked by `position`.

    Segments of any granularity are selected greedily, as many as needed. Where they overlap, each row reports only the
    `excess` and `share` not covered by earlier rows. An unconstrained dimension is '*', or null for post_id. If the
    segments do not explain the anomaly, a final row holds the residual. Instead of 'segment', its `finding` is 'noise'
    if the residual is within normal variation, 'general' if the change is uniform, and otherwise 'unexplained'.
    """
    spark = actions.sparkSession
    ship_package(spark)

    def explain_anomaly(key: tuple, cells_pdf: pd.DataFrame) -> pd.DataFrame:
        anomaly = Anomaly(cells_pdf, criteria)
        findings = enumerate(anomaly.explain(), start=1)
        return pd.DataFrame(
            (*key, position, *row, anomaly.whole_excess) for position, row in findings
        )

    with configured(spark, get_small_task_settings(spark)):
        cells_by_alert = _build_anomaly_cells(actions, settings, criteria).groupBy(
            _ALERT_KEYS[:2]
        )
        causes = store(
            cells_by_alert.applyInPandas(explain_anomaly, _FINDINGS_SCHEMA), "causes"
        ).fillna("*", _SLICE_KEYS)
    measure_exprs = (
        "excess",
        "try_divide(excess, whole_excess) AS share",
        "usual_share",
        "whole_excess",
    )
    return causes.selectExpr(
        "metric",
        "bucket",
        "position",
        "finding",
        *_SLICE_KEYS,
        "bigint(post_id) AS post_id",
        *measure_exprs,
    )
