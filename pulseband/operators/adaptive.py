"""Stateful detectors: growth-scaled bands, EWMA, CUSUM and seasonal bands that exclude past anomalies."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pulseband.functions.bands import band_midpoint, is_out_of_bounds
from pulseband.functions.clock import SLOTS_PER_DAY, step_to_bucket, bucket_to_step
from pulseband.functions.exact import scale_by_ratio, to_hundredths
from pulseband.operators.seasonal import HISTORY_DAYS
from pulseband.operators.timeline import scan_in_order


def scale_bands_by_growth(detections: DataFrame) -> DataFrame:
    """Re-evaluate seasonal detections with each band scaled by the actual-to-expected ratio of the last 24 hours.

    `factor` is the sum of the values in that window divided by the sum of their band midpoints, or 1 if it is empty.
    """
    trailing_day = (
        Window.partitionBy("metric").orderBy("step").rangeBetween(-SLOTS_PER_DAY, -1)
    )
    bounds_in_hundredths = {
        "low": to_hundredths("lower_bound"),
        "high": to_hundredths("upper_bound"),
    }
    # Double both sums so that the midpoints stay integers.
    sums = {
        "seen": F.sum(2 * to_hundredths("value")).over(trailing_day),
        "usual": F.sum(2 * band_midpoint()).over(trailing_day),
    }
    scaled_columns = {
        "factor": expr("seen / usual"),
        "lower_bound": scale_by_ratio("low", "seen", "usual") / 100,
        "upper_bound": scale_by_ratio("high", "seen", "usual") / 100,
    }
    return (
        detections.withColumns(
            {"step": bucket_to_step("bucket"), **bounds_in_hundredths}
        )
        .withColumns(sums)
        .withColumns({name: expr(f"if(usual != 0, {name}, 1)") for name in sums})
        .withColumns(scaled_columns)
        .select(
            "metric",
            "bucket",
            "value",
            *scaled_columns,
            is_out_of_bounds().alias("is_anomaly"),
        )
    )


def ewma_backtest(
    series: DataFrame, keys: Sequence[str] = (), weight: float = 0.2, sigmas: float = 3
) -> DataFrame:
    """Evaluate each reading against the exponentially weighted mean and standard deviation of all earlier ones."""
    tolerance = 1e-6

    def evaluate_readings(readings):
        _, mean = next(readings)
        variance = 0.0
        for step, value in readings:
            residual = value - mean
            stddev = math.sqrt(variance)
            yield step, value, mean, stddev, abs(residual) - sigmas * stddev > tolerance
            mean += weight * residual
            variance = (1 - weight) * (variance + weight * residual * residual)

    readings = series.filter("value IS NOT NULL").withColumn(
        "step", bucket_to_step("bucket")
    )
    output_schema = (
        "step bigint, value double, expected double, spread double, is_anomaly boolean"
    )
    detections = scan_in_order(
        readings, [*keys, "metric"], ["step", "value"], evaluate_readings, output_schema
    )
    bucket = step_to_bucket("step").alias("bucket")
    return detections.select(
        *keys, "metric", bucket, "value", "expected", "spread", "is_anomaly"
    )


def detect_cusum_shifts(
    detections: DataFrame, slack: float = 0.25, threshold: float = 3
) -> DataFrame:
    """Detect sustained shifts with a two-sided CUSUM of each reading's offset from its band midpoint, minus `slack`.

    Offsets are measured in half band widths. A sum above `threshold` emits a signal and resets both sums;
    `since_bucket` is the bucket in which that sum last rose above zero.
    """
    tolerance = 1e-9

    def accumulate(offsets):
        sums, start_steps = {}, {}
        for step, offset in offsets:
            for direction, increment in (("up", offset), ("down", -offset)):
                previous_sum = sums.get(direction, 0.0)
                if previous_sum <= tolerance:
                    start_steps[direction] = step
                sums[direction] = max(0.0, previous_sum + increment - slack)
                if sums[direction] - threshold > tolerance:
                    yield step, direction, sums[direction], start_steps[direction]
                    sums.clear()
                    break

    half_width = to_hundredths("upper_bound") - band_midpoint()
    offsets = detections.filter("upper_bound > lower_bound").withColumns(
        {
            "step": bucket_to_step("bucket"),
            "offset": (to_hundredths("value") - band_midpoint()) / half_width,
        }
    )
    output_schema = "step bigint, direction string, score double, since bigint"
    signals = scan_in_order(
        offsets, ["metric"], ["step", "offset"], accumulate, output_schema
    )
    return signals.select(
        "metric",
        step_to_bucket("step").alias("bucket"),
        "direction",
        "score",
        step_to_bucket("since").alias("since_bucket"),
    )


def clean_history_backtest(
    series: DataFrame, settings: DataFrame, min_history: int = 5
) -> DataFrame:
    """Run the seasonal backtest, excluding anomalies from the history of all later readings.

    An anomaly is `excluded` only if its slot had at least `min_history` historical values. Each day's bands
    depend on the results of the previous days, so every metric is scanned in date order, with nine days
    of state kept at a time.
    """

    def compute_bands(history, counts, k, smooth_slots):
        """Return smoothed IQR fences for the slots with history. Columns of `history` must be sorted, NaN last."""
        slots = np.arange(len(counts))
        q1, q3 = (
            sum(
                history[((counts - 1) * quartile + offset) // 4, slots]
                for offset in range(4)
            )
            / 4
            for quartile in (1, 3)
        )
        margin = (q3 - q1) * k.numerator / k.denominator
        prefix_sums = np.cumsum(
            np.pad(np.rint([q1 - margin, q3 + margin]), ((0, 0), (1, 0))), axis=1
        )
        window_sizes = np.minimum(slots + 1, smooth_slots)
        return (
            np.rint(
                (prefix_sums[:, 1:] - prefix_sums[:, slots + 1 - window_sizes])
                / window_sizes
            )
            + 0.0
        )

    def evaluate_days(readings):
        history_by_day = {}
        for day, rows in groupby(readings, key=lambda row: row[0] // SLOTS_PER_DAY):
            steps, values, (k, *_), (smooth_slots, *_) = zip(*rows)
            history_by_day = {
                past_day: slot_values
                for past_day, slot_values in history_by_day.items()
                if day - past_day <= HISTORY_DAYS
            }
            history = np.sort(
                np.reshape([*history_by_day.values()], (-1, SLOTS_PER_DAY)), axis=0
            )
            history_by_day[day] = today = np.full(SLOTS_PER_DAY, np.nan)
            today[np.mod(steps, SLOTS_PER_DAY)] = values
            slots = np.flatnonzero(counts := np.isfinite(history).sum(axis=0))
            value, counts = today[slots], counts[slots]
            low, high = compute_bands(
                history[:, slots], counts, Fraction(str(k)), smooth_slots
            )
            excluded = (counts >= min_history) & ((value <= low) | (value >= high))
            today[slots[excluded]] = np.nan
            columns = (
                day * SLOTS_PER_DAY + slots,
                value / 100,
                counts,
                low / 100,
                high / 100,
                excluded,
            )
            yield from zip(*(column[np.isfinite(value)].tolist() for column in columns))

    readings = (
        series.filter("value IS NOT NULL")
        .join(settings, "metric")
        .withColumns(
            {"step": bucket_to_step("bucket"), "hundredths": to_hundredths("value")}
        )
    )
    input_columns = ["step", "hundredths", "seasonal_k", "smooth_slots"]
    output_schema = "step bigint, value double, history_values int, lower_bound double, upper_bound double, excluded boolean"
    detections = scan_in_order(
        readings, ["metric"], input_columns, evaluate_days, output_schema
    )
    return detections.withColumns(
        {"bucket": step_to_bucket("step"), "is_anomaly": is_out_of_bounds()}
    ).select(
        "metric",
        "bucket",
        "value",
        "history_values",
        "lower_bound",
        "upper_bound",
        "is_anomaly",
        "excluded",
    )
