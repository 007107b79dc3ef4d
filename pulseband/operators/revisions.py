"""Metric revisions caused by late-arriving actions, and point-in-time checks against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lag,
    row_number,
    when,
)

from pulseband.functions.bands import VERDICT_COLUMNS, outer_quartiles
from pulseband.functions.clock import (
    BUCKET,
    SLOTS_PER_DAY,
    step_to_bucket,
    floor_to_bucket,
    bucket_to_step,
)
from pulseband.functions.exact import to_hundredths
from pulseband.operators import seasonal
from pulseband.operators.series import (
    COUNT_METRICS,
    with_bucket,
    row_count_columns,
    sum_counts,
    unpivot_to_series,
)
from pulseband.operators.timeline import as_of_join
from pulseband.runtime import configured, materialize, get_small_task_settings
from pulseband.skew import lookup


def build_series_revisions(
    user_counts: DataFrame, keys: Sequence[str] = (), summed: bool = False
) -> DataFrame:
    """Return the series values after each `arrival` that added rows to a bucket.

    `user_counts` has source, keys, bucket, user_id, the three counts and `arrival`, of any orderable type.
    Counts accumulate over arrivals; each user is counted from their first arrival in the bucket.
    This requires a hash table of users, so it is materialized eagerly, in tasks of bounded size.

    Set `summed` if the input is already aggregated per user, bucket and arrival. Another hash aggregation would hold
    every row and barely reduce the data, so each user's few arrivals are sorted instead. The result is the same.
    """
    bucket_keys = ["source", *keys, "bucket"]
    # After either branch, `user_id` is set only on each user's first arrival, and `part` only on per-arrival counts.
    partials = user_counts.withColumn("part", col("arrival"))
    if summed:
        user_window = Window.partitionBy("user_id", *bucket_keys).orderBy(
            asc_nulls_last("arrival")
        )
        partials = partials.withColumn(
            "user_id", when(row_number().over(user_window) == 1, col("user_id"))
        )
    else:
        grouped = partials.groupingSets(
            [[*bucket_keys, "user_id"], [*bucket_keys, "part"]],
            *bucket_keys,
            "user_id",
            "part",
        )
        partials = grouped.agg(expr("min(arrival) AS arrival"), *sum_counts())
    deltas = partials.groupBy(*bucket_keys, "arrival").agg(
        expr("count(user_id) AS users"),
        *[
            expr(f"sum(if(part IS NULL, 0, {name})) AS {name}")
            for name in COUNT_METRICS
        ],
    )
    with configured(
        user_counts.sparkSession, get_small_task_settings(user_counts.sparkSession)
    ):
        return accumulate_deltas(materialize(deltas), keys)


def accumulate_deltas(deltas: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the series after each `arrival`, using running totals of each bucket's user and count deltas."""
    cumulative_window = Window.partitionBy("source", *keys, "bucket").orderBy("arrival")
    totals = deltas.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("users", *COUNT_METRICS)
        }
    )
    return unpivot_to_series(totals, ["source", *keys, "arrival"])


def _with_effective_arrival(actions: DataFrame, check_times: DataFrame) -> DataFrame:
    """Add `arrival`: received_at, rounded up without changing which rows are visible at any of the `check_times`.

    It is rounded to the next check time, or to the end of its 15-minute interval if no check remains in that
    interval. Arrivals between two checks then collapse into one revision before the shuffle.
    """
    intervals = check_times.select(
        "as_of", floor_to_bucket("as_of").alias("received_in")
    )
    cutoffs = intervals.union(
        intervals.withColumn("as_of", col("received_in") + BUCKET)
    ).distinct()
    ranges = cutoffs.withColumn(
        "previous",
        lag("as_of").over(Window.partitionBy("received_in").orderBy("as_of")),
    )
    received = actions.withColumn("received_in", floor_to_bucket("received_at"))
    return (
        lookup(received, ranges, ["received_in"], ["time", "user_id"], "left")
        .filter(
            "ifnull(received_at <= as_of, true) AND ifnull(received_at > previous, true)"
        )
        .withColumn("arrival", coalesce("as_of", col("received_in") + BUCKET))
    )


def _get_required_slots(
    readings: DataFrame, check_times: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return the `judged_step` per check time and metric and, as `step`, the slots its band is smoothed over.

    Readings are never deleted, so two timestamps per step are sufficient: `read_at`, when the step first
    had a value, and `banded_at`, when its history first had one.
    """
    days_ahead = expr(f"explode(sequence(0, {seasonal.HISTORY_DAYS}))")
    step_availability = (
        readings.groupBy("metric", "step")
        .agg(expr("min(as_of) AS first_seen"))
        .withColumn("ahead", days_ahead)
        .groupBy("metric", expr(f"step + ahead * {SLOTS_PER_DAY} AS step"))
        .agg(
            expr("min(first_seen) FILTER (WHERE ahead = 0) AS read_at"),
            expr("min(first_seen) FILTER (WHERE ahead > 0) AS banded_at"),
        )
    )
    last_day_steps = (
        check_times.withColumn("end", floor_to_bucket("as_of"))
        .withColumn("end", bucket_to_step("end"))
        .withColumn("step", expr(f"explode(sequence(end - {SLOTS_PER_DAY}, end - 1))"))
        .withColumn("slot", expr(f"int(pmod(step, {SLOTS_PER_DAY}))"))
    )
    # Encode the slots that have a band as a bitmap, so each check's 96 rows are combined before the shuffle.
    bitmap_words = ", ".join(
        f"bit_or(if(slot DIV 64 = {word}, shiftleft(1L, slot % 64), 0))"
        for word in (0, 1)
    )
    checks = (
        last_day_steps.join(step_availability, "step")
        .filter("banded_at <= as_of")
        .groupBy("as_of", "end", "metric")
        .agg(
            expr("max(step) FILTER (WHERE read_at <= as_of) AS judged_step"),
            expr(f"array({bitmap_words}) AS banded"),
        )
        .filter(f"judged_step >= end - {seasonal.HALF_DAY // BUCKET}")
    )
    banded_slots = f"""filter(
        sequence(int(pmod(judged_step, {SLOTS_PER_DAY})), 0),
        slot -> getbit(banded[slot DIV 64], slot % 64) = 1)"""
    step_in_last_day = f"end - 1 - pmod(end - 1 - slot, {SLOTS_PER_DAY}) AS step"
    return (
        checks.join(settings, "metric")
        .withColumn("slot", expr(f"explode(slice({banded_slots}, 1, smooth_slots))"))
        .selectExpr("as_of", "metric", "judged_step", "slot", step_in_last_day)
    )


def run_seasonal_checks(
    revisions: DataFrame, check_times: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute `seasonal.check` at many distinct check times (`as_of`), using the revisions available at each.

    Only the few readings that each verdict depends on are looked up, rather than ten days of history per check.
    """
    non_null_revisions = revisions.filter("value IS NOT NULL")
    readings = materialize(
        non_null_revisions.select(
            "metric",
            bucket_to_step("bucket").alias("step"),
            col("arrival").alias("as_of"),
            "value",
        )
    )
    required_steps = (
        _get_required_slots(readings, check_times, settings)
        .withColumn(
            "back",
            expr(
                f"explode(sequence(if(step = judged_step, 0, 1), {seasonal.HISTORY_DAYS}))"
            ),
        )
        .withColumn("step", expr(f"step - back * {SLOTS_PER_DAY}"))
    )
    daily_values = ", ".join(
        f"max(hundredths) FILTER (WHERE back = {offset + 1})"
        for offset in range(seasonal.HISTORY_DAYS)
    )
    slots = (
        as_of_join(required_steps, readings, ["step", "metric"], "as_of")
        .withColumn("hundredths", to_hundredths("value"))
        .groupBy("as_of", "metric", "judged_step", "slot")
        .agg(
            expr(f"sort_array(array_compact(array({daily_values}))) AS history"),
            expr("max(value) FILTER (WHERE back = 0) AS value"),
        )
        .withColumns(
            {**outer_quartiles("history"), "bucket": step_to_bucket("judged_step")}
        )
    )
    bands = seasonal.with_smoothed_band(
        slots.join(settings, "metric"), ["as_of", "metric"]
    )
    verdicts = seasonal.with_verdict(
        seasonal.with_bounds(bands.filter("value IS NOT NULL"), "uplift")
    )
    return verdicts.select("as_of", *VERDICT_COLUMNS)


def replay_checks(
    actions: DataFrame, runs: DataFrame, settings: DataFrame
) -> DataFrame:
    """Replay the seasonal check for each run (run_id, started_at), using the rows received by its start time."""
    started_runs = runs.filter("started_at IS NOT NULL").selectExpr(
        "run_id", "started_at AS as_of"
    )
    check_times = started_runs.select("as_of").distinct()
    revisions = build_series_revisions(
        _with_effective_arrival(with_bucket(actions), check_times).withColumns(
            row_count_columns()
        )
    )
    return (
        run_seasonal_checks(revisions, check_times, settings)
        .join(started_runs, "as_of")
        .select("run_id", *VERDICT_COLUMNS)
    )
