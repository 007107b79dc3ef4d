"""Seasonal anomaly detection: each reading is compared with the same time of day on previous days.

Each slot gets bounds seasonal_k interquartile ranges beyond the quartiles of its history. Its band is
the moving average of those bounds over the last smooth_slots slots that have history; smoothing resets at
midnight. `settings` has the columns metric, seasonal_k, smooth_slots and uplift.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lead,
    lit,
    percentile,
    pmod,
    rint,
    row_number,
    struct,
    when,
)

from pulseband.functions.bands import (
    VERDICT_COLUMNS,
    band_midpoint,
    deviation_pct,
    iqr_bounds,
    is_out_of_bounds,
    outer_quartiles,
)
from pulseband.functions.clock import (
    BUCKET,
    DAY,
    HOUR,
    SLOTS_PER_DAY,
    at,
    step_to_bucket,
    bucket_start,
    bucket_to_slot,
    bucket_to_step,
    in_time_range,
)
from pulseband.functions.exact import from_hundredths, to_hundredths
from pulseband.operators.timeline import is_in_effect, get_latest_records
from pulseband.runtime import materialize, spread

HISTORY_DAYS = 9

# Maximum age of the reading a check evaluates; also the chart's lookback and forecast horizon.
HALF_DAY = timedelta(hours=12)


def time_range(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the time range a check needs: the last 24 hours of complete buckets and the history before them."""
    end = bucket_start(as_of)
    return end - (HISTORY_DAYS + 1) * DAY, end


def with_smoothed_band(slots: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Add the band as `low` and `high`, in hundredths, to rows with slot, q1, q3 and the settings columns.

    The length of a ROWS frame cannot vary by metric. Instead, row numbers are scaled so that exactly
    smooth_slots rows fit into a fixed RANGE frame.
    """
    day_window = Window.partitionBy(*day_keys)
    scaled_position = expr(
        f"place * {SLOTS_PER_DAY} DIV least(smooth_slots, {SLOTS_PER_DAY})"
    )
    smoothing_window = day_window.orderBy("place").rangeBetween(1 - SLOTS_PER_DAY, 0)
    return (
        slots.withColumns(
            {
                **iqr_bounds("seasonal_k"),
                "place": row_number().over(day_window.orderBy("slot")),
            }
        )
        .withColumn("place", scaled_position)
        .withColumns(
            {
                bound: rint(avg(bound).over(smoothing_window))
                for bound in ("low", "high")
            }
        )
        .drop("place")
    )


def with_bounds(bands: DataFrame, uplift: str = "0") -> DataFrame:
    """Add `lower_bound` and `upper_bound` from `low` and `high`, shifting both up by `uplift`."""
    bounds = {
        "lower_bound": from_hundredths(f"low + {uplift} * 100D"),
        "upper_bound": from_hundredths(f"high + {uplift} * 100D"),
    }
    return bands.withColumns(bounds)


def with_verdict(rows: DataFrame) -> DataFrame:
    """Add `is_anomaly` and `deviation_pct`, relative to the band's midpoint, to rows with a value and bounds."""
    return rows.withColumns(
        {
            "is_anomaly": is_out_of_bounds(),
            "deviation_pct": deviation_pct(band_midpoint()),
        }
    )


def with_slot_history(
    series: DataFrame,
    keys: Sequence[str] = (),
    period_days: int = 1,
    periods: int = HISTORY_DAYS,
    fill_gaps: bool = False,
) -> DataFrame:
    """Add `step`, `history` (this slot's sorted values in previous periods, in hundredths) and `history_values`.

    Null values are dropped. With `fill_gaps`, a bucket that has history but no reading also gets a row:
    a copy of the slot's previous row, with its own `step` and a null value.
    """
    period_steps = period_days * SLOTS_PER_DAY
    lookback_steps = periods * period_steps
    slot_window = Window.partitionBy("phase", *keys, "metric").orderBy("step")
    step = bucket_to_step("bucket")
    readings = series.filter("value IS NOT NULL").withColumns(
        {"step": step, "phase": pmod(step, lit(period_steps))}
    )
    if fill_gaps:
        gap_offsets = f"explode(sequence(0L, least(next_step - step - {period_steps}, {lookback_steps}), {period_steps}))"
        readings = (
            readings.withColumn("next_step", lead("step").over(slot_window))
            .withColumn("ahead", expr(gap_offsets))
            .withColumns(
                {
                    "step": expr("step + ahead"),
                    "value": expr("if(ahead = 0, value, NULL)"),
                }
            )
            .drop("next_step", "ahead")
        )
    history = collect_list(to_hundredths("value")).over(
        slot_window.rangeBetween(-lookback_steps, -1)
    )
    history_columns = {
        "history": expr("sort_array(history)"),
        "history_values": expr("size(history)"),
    }
    return (
        readings.withColumn("history", history)
        .withColumns(history_columns)
        .drop("phase")
    )


def _compute_bands(
    slots: DataFrame,
    settings: DataFrame,
    keys: Sequence[str],
    variants: Sequence[str] = (),
) -> DataFrame:
    """Add the band as `low` and `high` to gap-filled `with_slot_history` output, dropping rows without history."""
    calendar_columns = {
        "day": expr(f"floor(step / {SLOTS_PER_DAY})"),
        "slot": expr(f"pmod(step, {SLOTS_PER_DAY})"),
        "hour_of_day": expr(f"pmod(step, {SLOTS_PER_DAY}) DIV {HOUR // BUCKET}"),
    }
    join_keys = [
        name for name in (*keys, "metric", "hour_of_day") if name in settings.columns
    ]
    quartiles = slots.filter("history_values > 0").withColumns(
        {**outer_quartiles("history"), **calendar_columns}
    )
    if variants:
        quartiles = spread(quartiles, "day", *keys, "metric")
    # Smoothing looks back to midnight, so match settings to each day's rows up to the last step they apply to.
    settings_apply = is_in_effect(
        settings, "step", f"step - slot + {SLOTS_PER_DAY - 1}"
    )
    return with_smoothed_band(
        quartiles.join(settings, join_keys).filter(settings_apply),
        ["day", *variants, *keys, "metric"],
    )


def backtest(
    series: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = (),
    variants: Sequence[str] = (),
    period_days: int = 1,
    periods: int = HISTORY_DAYS,
    uplifted: bool = False,
) -> DataFrame:
    """Evaluate every reading that has history, in a single pass over the series.

    The bounds and `is_anomaly` include the uplift only if `uplifted` is set; `uplifted_anomaly` always does, and
    matches the result of `check`. `history_values` is the number of historical values for the reading's own slot.

    `keys` identify a series in addition to `metric`; `settings` may vary by them and by `hour_of_day`. To evaluate
    several settings against the same quartiles, list the columns that identify them in `variants`. Each variant
    applies to the readings for which it is in effect (see `is_in_effect`).
    """
    slots = with_slot_history(series, keys, period_days, periods, fill_gaps=True)
    bands = _compute_bands(slots, settings, keys, variants).filter(
        isnotnull("value") & is_in_effect(settings)
    )
    uplifted_bands = with_bounds(bands, "uplift").withColumn(
        "uplifted_anomaly", is_out_of_bounds()
    )
    result_columns = [
        "lower_bound",
        "upper_bound",
        "is_anomaly",
        "uplifted_anomaly",
        "deviation_pct",
        "history_values",
    ]
    return with_verdict(
        uplifted_bands if uplifted else with_bounds(uplifted_bands)
    ).select(*series.columns, *variants, *result_columns)


def find_missing_readings(
    series: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = (),
    min_history: int = 5,
) -> DataFrame:
    """Return the empty buckets before `as_of` in which a count of zero would be below the lower bound.

    A total outage produces no reading, so `backtest` and `check` cannot detect it. The slot must have readings
    on at least `min_history` of the previous days, which suppresses alerts for sparse series.
    """
    slots = with_slot_history(series.filter("metric != 'ctr'"), keys, fill_gaps=True)
    gaps = _compute_bands(slots, settings, keys).filter(
        f"value IS NULL AND low > 0 AND history_values >= {min_history}"
    )
    past_gaps = gaps.withColumn("bucket", step_to_bucket("step")).filter(
        in_time_range("bucket", end=bucket_start(as_of))
    )
    return with_bounds(past_gaps).select(
        *keys, "metric", "bucket", "lower_bound", "upper_bound", "history_values"
    )


def _filter_to_check_window(series: DataFrame, as_of: datetime) -> DataFrame:
    return series.filter(in_time_range("bucket", *time_range(as_of))).withColumn(
        "as_of", at(as_of)
    )


def _is_older_than(age: timedelta, bucket: str) -> Column:
    """Return whether a bucket ended at least `age` before `as_of`."""
    return col(bucket) + (age + BUCKET) <= col("as_of")


def _compute_check_bands(series: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the band per check, metric and slot with history; `latest` holds the slot's row from the last 24 hours."""
    is_history = _is_older_than(DAY, "bucket")
    historical_value = when(is_history, to_hundredths("value"))
    slots = (
        series.groupBy("as_of", "metric", bucket_to_slot("bucket").alias("slot"))
        .agg(
            count(historical_value).alias("readings"),
            percentile(historical_value, [0.25, 0.5, 0.75]).alias("quartiles"),
            F.max(when(~is_history, struct("bucket", "value"))).alias("latest"),
        )
        .filter("readings > 0")
        .selectExpr(
            "*", "quartiles[0] AS q1", "quartiles[1] AS q2", "quartiles[2] AS q3"
        )
    )
    return with_bounds(
        with_smoothed_band(slots.join(settings, "metric"), ["as_of", "metric"]),
        "uplift",
    )


def baselines(series: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute `baseline` for many checks. For each `as_of`, `series` holds the rows in that check's `time_range`."""
    quartiles = [f"{name} / 100 AS {name}" for name in ("q1", "q2", "q3")]
    slots = _compute_check_bands(series, settings)
    return slots.selectExpr(
        "as_of", "metric", "slot", "readings", *quartiles, "lower_bound", "upper_bound"
    )


def baseline(series: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the expected band, including uplift, and its underlying quartiles for each metric and slot."""
    return baselines(_filter_to_check_window(series, as_of), settings).drop("as_of")


def charts(series: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute `chart` for many checks. For each `as_of`, `series` holds the rows in that check's `time_range`."""
    slots = _compute_check_bands(series, settings).filter("latest IS NOT NULL")
    return slots.withColumn(
        "is_forecast", _is_older_than(HALF_DAY, "latest.bucket")
    ).selectExpr(
        "as_of",
        "metric",
        "if(is_forecast, latest.bucket + INTERVAL 1 DAY, latest.bucket) AS bucket",
        "if(is_forecast, NULL, latest.value) AS value",
        "lower_bound",
        "upper_bound",
        "is_forecast",
    )


def chart(series: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last 12 hours of readings with their band, and the forecast band for the next 12 hours.

    The forecast is the older half of the last 24 hours, shifted forward by one day.
    """
    return charts(_filter_to_check_window(series, as_of), settings).drop("as_of")


def _evaluate_latest(chart_rows: DataFrame) -> DataFrame:
    return with_verdict(
        get_latest_records(chart_rows.filter("value IS NOT NULL"), ["metric"])
    ).select(*VERDICT_COLUMNS)


def check(series: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the verdict for each metric's latest complete reading in the last 12 hours that has a band."""
    return _evaluate_latest(chart(series, settings, as_of))


def check_with_chart(
    series: DataFrame, settings: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `check` and `chart`, computing the series only once."""
    chart_rows = materialize(chart(series, settings, as_of))
    return _evaluate_latest(chart_rows), chart_rows


def score(
    series: DataFrame, bands: DataFrame, variants: Sequence[str] = ()
) -> DataFrame:
    """Evaluate readings from any date against a baseline's `bands`, skipping those with no band in effect."""
    readings = series.filter("value IS NOT NULL").withColumns(
        {"slot": bucket_to_slot("bucket"), "step": bucket_to_step("bucket")}
    )
    joined = readings.join(bands, ["metric", "slot"]).filter(is_in_effect(bands))
    return with_verdict(joined).select(*VERDICT_COLUMNS, *variants)
