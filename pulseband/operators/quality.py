"""Data quality checks for logging faults rather than product issues: gaps, invalid rows, duplicates and late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, lit, when

from pulseband.fingerprints import flag_possible_duplicates
from pulseband.functions.clock import (
    BUCKET,
    CHECK_DELAY,
    HOUR,
    MINUTE,
    SLOTS_PER_DAY,
    arrived_within,
    step_to_bucket,
    floor_to_bucket,
    epoch_seconds,
    bucket_to_step,
)
from pulseband.operators.series import (
    COUNT_METRICS,
    aggregate_by_bucket,
    count_actions,
    count_metric_name,
    with_bucket,
    fill_unknown,
    metric_value,
    explode_source_metrics,
    aggregate_by_source,
)
from pulseband.runtime import materialize
from pulseband.skew import lookup, prefix_scan

# There is no event ID, so rows that match on all of these columns are duplicate deliveries of one action.
ACTION_KEY_COLUMNS = (
    "source",
    "time",
    "user_id",
    "post_id",
    "action",
    "os",
    "country",
    "city",
)

# Rows that arrive later than this are assumed to come from a device whose clock was never set.
MAX_PLAUSIBLE_DELAY = timedelta(days=7)


def outage_gaps(actions: DataFrame) -> DataFrame:
    """Find runs of empty buckets per source and country, with the row count for the same interval a day earlier.

    Each bucket's count is also emitted one day later, where it is added to any gap that covers that time.
    """
    counts = (
        with_bucket(
            fill_unknown(
                actions.filter(arrived_within(MAX_PLAUSIBLE_DELAY)), ["country"]
            )
        )
        .groupBy("source", "country", "bucket")
        .agg(expr("count(*) AS total"))
    )
    with_lagged_counts = counts.withColumn("own", bucket_to_step("bucket")).selectExpr(
        "source",
        "country",
        f"stack(2, own, own, 0L, own + {SLOTS_PER_DAY}, NULL, total) AS (step, occupied, echo)",
    )
    series_window = Window.partitionBy("source", "country")
    candidate_gaps = (
        with_lagged_counts.withColumn(
            "last_step", F.max("occupied").over(series_window.orderBy("step"))
        )
        .groupBy("source", "country", "last_step")
        .agg(expr("sum(if(step > last_step, echo, 0)) AS rows_day_before"))
        .withColumn(
            "next_step", lead("last_step").over(series_window.orderBy("last_step"))
        )
    )
    return candidate_gaps.filter("next_step > last_step + 1").select(
        "source",
        "country",
        step_to_bucket("last_step + 1").alias("gap_start"),
        step_to_bucket("next_step").alias("gap_end"),
        expr("next_step - last_step - 1 AS buckets"),
        "rows_day_before",
    )


def build_quality_report(actions: DataFrame) -> DataFrame:
    """Count incomplete, future-dated, late and duplicate rows per source and arrival date.

    Only possible duplicates are grouped by the full action key. All other rows are aggregated by date before the shuffle.
    """
    quality_checks = {
        "null_time": "time IS NULL",
        "null_user": "user_id IS NULL",
        "null_post": "source = 'feed' AND post_id IS NULL",
        "other_action": "source = 'feed' AND ifnull(action NOT IN ('view', 'like'), true)",
        "timed_ahead": "time > received_at",
    }
    count_conditions = {"total_rows": lit(True)} | {
        name: expr(check_sql) for name, check_sql in quality_checks.items()
    }
    count_conditions["late_rows"] = ~arrived_within(BUCKET)
    with_received_date = actions.withColumn(
        "received_date", col("received_at").cast("date")
    )
    dedup_keys = [
        expr(f"if(maybe_repeated, {name}, NULL)")
        for name in ACTION_KEY_COLUMNS
        if name != "source"
    ]
    action_counts = (
        flag_possible_duplicates(
            with_received_date, ["received_date", *ACTION_KEY_COLUMNS]
        )
        .groupBy("source", "received_date", "maybe_repeated", *dedup_keys)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    duplicate_count = expr(
        "sum(if(maybe_repeated, total_rows - 1, 0)) AS repeated_rows"
    )
    return action_counts.groupBy("source", "received_date").agg(
        *[F.sum(name).alias(name) for name in count_conditions], duplicate_count
    )


def deduplicated_series(actions: DataFrame) -> DataFrame:
    """Compute the six metrics both after deduplication (`value`) and including duplicates (`raw_value`)."""
    deduplicated_actions = (
        actions.filter(count_metric_name().isNotNull())
        .select(*ACTION_KEY_COLUMNS)
        .distinct()
    )
    deduplicated_counts = aggregate_by_source(
        with_bucket(deduplicated_actions), ["bucket"], count_actions()
    )
    raw_counts = aggregate_by_bucket(actions).withColumnsRenamed(
        {name: f"raw_{name}" for name in COUNT_METRICS}
    )
    return (
        raw_counts.join(deduplicated_counts, ["source", "bucket"], "left")
        .fillna(0, list(COUNT_METRICS))
        .withColumn("metric", explode_source_metrics())
        .select(
            "metric",
            "bucket",
            metric_value().alias("value"),
            metric_value("raw_").alias("raw_value"),
        )
    )


def bucket_completeness(actions: DataFrame, settled_percent: int = 99) -> DataFrame:
    """Count the rows received by each bucket's end, by its scheduled check and within an hour of its end.

    `settled_at` is the time by which `settled_percent` of the rows had arrived. It is an exact order statistic,
    computed without sorting a whole bucket: the first pass counts arrivals per minute, and the second reads only the
    minute in which the percentile falls. Each second of that minute is sorted separately and holds at most a million
    distinct timestamps.
    """
    arrivals = with_bucket(actions).withColumn(
        "minute", floor_to_bucket("received_at", MINUTE)
    )
    bucket_window = Window.partitionBy("source", "bucket")
    cutoffs = {
        "by_end": BUCKET,
        "by_7_minutes": BUCKET + CHECK_DELAY,
        "by_1_hour": BUCKET + HOUR,
    }
    total_cols = {"total_rows": F.sum("count").over(bucket_window)} | {
        name: F.sum(
            when(col("minute") < col("bucket") + cutoff, col("count")).otherwise(0)
        ).over(bucket_window)
        for name, cutoff in cutoffs.items()
    }
    percentile_minutes = (
        arrivals.groupBy("source", "bucket", "minute")
        .count()
        .withColumns(
            {
                **total_cols,
                "earlier": F.sum("count").over(bucket_window.orderBy("minute"))
                - col("count"),
            }
        )
        .withColumn(
            "lacking", expr(f"(total_rows * {settled_percent} + 99) DIV 100 - earlier")
        )
        .filter("lacking BETWEEN 1 AND count")
        .drop("count", "earlier")
    )
    candidate_arrivals = lookup(
        arrivals,
        percentile_minutes,
        ["source", "bucket", "minute"],
        ["received_at", "user_id"],
    )
    timestamp_counts = materialize(
        candidate_arrivals.groupBy(
            "source", "bucket", *total_cols, "lacking", "received_at"
        ).count()
    )
    arrival_second = epoch_seconds("received_at")
    prefix_sum_cols = {"earlier": col("count")}
    settled = prefix_scan(
        timestamp_counts,
        ["source", "bucket"],
        arrival_second,
        ["received_at"],
        prefix_sum_cols,
    )
    settled = settled.filter("lacking - earlier BETWEEN 1 AND count")
    return settled.select(
        "source", "bucket", *total_cols, col("received_at").alias("settled_at")
    )
