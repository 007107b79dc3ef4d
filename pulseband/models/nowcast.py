"""Predict a bucket's final row count from the rows that have arrived by check time.

Normally a few percent of the rows arrive late. During a collector stall most do, and the bucket looks like
a real drop, which the prediction must not mask. Late-arriving rows of older buckets (`stragglers`) distinguish
the two cases: they keep arriving during a real drop, but a stall delays them along with all other rows.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, percentile

from pulseband.functions.clock import (
    CHECK_DELAY,
    DAY,
    SLOTS_PER_DAY,
    at,
    floor_to_bucket,
    bucket_to_slot,
    bucket_to_step,
    in_time_range,
)
from pulseband.operators.seasonal import HISTORY_DAYS
from pulseband.operators.series import with_bucket, aggregate_by_source
from pulseband.runtime import materialize

# The fraction of buckets treated as normal, taking those with the lowest share of late rows.
NORMAL_BUCKET_FRACTION = 0.9

# A bucket with less than this fraction of its baseline row count is a dip: either a stall or a real drop.
DIP_THRESHOLD = 0.5

# Assume a stall if it makes the late-row counts of the dips in the last two hours this many times more likely.
STALL_LIKELIHOOD_RATIO = 20
EVIDENCE_STEPS = 8


def _aggregate_arrivals(actions: DataFrame, train_until: datetime) -> DataFrame:
    """Count rows, and late arrivals since the previous check, per source and bucket that has rows at check time."""
    bucketed = with_bucket(actions).withColumn(
        "shifted", col("received_at") - CHECK_DELAY
    )
    counts = [
        expr("count(*) AS total"),
        count_if(col("received_at") < at(train_until)).alias("known"),
    ]
    unpivot_expr = """stack(2,
        bucket, if(first_check <= bucket, total, 0), known, total, 0L,
        first_check, 0L, 0L, 0L, if(first_check > bucket + INTERVAL 15 MINUTES, total, 0)
    ) AS (bucket, seen_rows, known_rows, final_rows, stragglers)"""
    partial_counts = aggregate_by_source(
        bucketed, ["bucket", floor_to_bucket("shifted").alias("first_check")], counts
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("seen_rows", "known_rows", "final_rows", "stragglers")
    ]
    buckets = aggregate_by_source(
        partial_counts.selectExpr("source", unpivot_expr), ["bucket"], sums
    )
    return buckets.filter("seen_rows > 0")


def _fit_growth(buckets: DataFrame, train_until: datetime) -> DataFrame:
    """Estimate each source's post-check growth factor from normal buckets that had a day to receive late rows."""
    growth = expr("known_rows / seen_rows")
    return (
        buckets.filter(in_time_range("bucket", end=train_until - DAY))
        .withColumn(
            "ordinary",
            growth
            <= percentile(growth, NORMAL_BUCKET_FRACTION).over(
                Window.partitionBy("source")
            ),
        )
        .filter("ordinary")
        .groupBy("source")
        .agg(expr("sum(known_rows) / sum(seen_rows) AS growth"))
    )


def _with_stall_flags(buckets: DataFrame) -> DataFrame:
    """Add `usual_seen_rows` and `stalled`, using a likelihood ratio of two Poisson rates of late arrivals."""
    slot_window = (
        Window.partitionBy("slot", "source")
        .orderBy("step")
        .rangeBetween(-HISTORY_DAYS * SLOTS_PER_DAY, -1)
    )
    recent_window = (
        Window.partitionBy("source").orderBy("step").rangeBetween(1 - EVIDENCE_STEPS, 0)
    )
    log_ratio = expr(
        f"if(level < {DIP_THRESHOLD}, stragglers * ln(level) + usual_stragglers * (1 - level), NULL)"
    )
    return (
        buckets.withColumns(
            {"step": bucket_to_step("bucket"), "slot": bucket_to_slot("bucket")}
        )
        .withColumns(
            {
                f"usual_{name}": percentile(name, 0.5).over(slot_window)
                for name in ("seen_rows", "stragglers")
            }
        )
        .withColumn("level", expr("seen_rows / usual_seen_rows"))
        .withColumn(
            "stalled",
            log_ratio.isNotNull()
            & (F.sum(log_ratio).over(recent_window) > math.log(STALL_LIKELIHOOD_RATIO)),
        )
    )


def nowcast(actions: DataFrame, train_until: datetime) -> DataFrame:
    """Return the check-time, final and predicted row counts per source and bucket from `train_until` on.

    The prediction multiplies the observed count, or the baseline count during a stall, by a growth factor
    fitted on rows received before `train_until`. It uses no rows that arrive after the bucket's check.
    """
    buckets = materialize(_aggregate_arrivals(actions, train_until))
    prediction = (
        "if(stalled, usual_seen_rows, seen_rows) * ifnull(growth, 1) AS predicted_rows"
    )
    return (
        _with_stall_flags(buckets)
        .filter(in_time_range("bucket", train_until))
        .join(_fit_growth(buckets, train_until), "source", "left")
        .selectExpr("source", "bucket", "seen_rows", "final_rows", prediction)
    )
