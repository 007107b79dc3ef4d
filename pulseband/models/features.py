"""Shared features for the learned models. No feature uses data from a later bucket."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg

from pulseband.functions.bands import quartile
from pulseband.operators.seasonal import with_slot_history
from pulseband.runtime import spread

BASELINE_LEVEL_DAYS = 14


def step_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-metric range window from `start` to `end` steps relative to the current row."""
    return Window.partitionBy("metric").orderBy("step").rangeBetween(start, end)


def with_baseline_level(series: DataFrame) -> DataFrame:
    """Add `step` and `usual`, the time-of-day baseline from previous days (null without history).

    The baseline is the slot's trimean, which is robust to incidents, averaged with the two slots on either side.
    """
    trimean = (
        quartile("history", 1) + 2 * quartile("history", 2) + quartile("history", 3)
    ) / 4
    slots = spread(
        with_slot_history(series, periods=BASELINE_LEVEL_DAYS, fill_gaps=True), "metric"
    )
    smoothed = slots.withColumn(
        "usual", avg(trimean / 100).over(step_range_window(-2, 2))
    )
    return smoothed.filter("value IS NOT NULL").drop("history")
