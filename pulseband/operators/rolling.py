"""Rolling-window anomaly detection: each reading is compared with the readings just before it.

Functions take a time series and, in `keys`, the columns that identify a series in addition to `metric`.
`settings` has the columns metric, rolling_n and rolling_k. A metric with several settings rows is evaluated
once per row that satisfies `is_in_effect`, and `variants` names the columns that distinguish those rows.
Other columns of the series are passed through.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    rint,
    size,
    sqrt,
    try_divide,
)

from pulseband.functions.bands import (
    VERDICT_COLUMNS,
    deviation_pct,
    iqr_bounds,
    is_out_of_bounds,
    outer_quartiles,
)
from pulseband.functions.clock import (
    BUCKET,
    DAY,
    SLOTS_PER_DAY,
    bucket_start,
    bucket_to_step,
    in_time_range,
)
from pulseband.functions.exact import from_hundredths, to_hundredths
from pulseband.operators.timeline import (
    is_in_effect,
    apply_in_time_chunks,
    get_latest_records,
)
from pulseband.runtime import materialize, with_columns_once

# Lookback window of a check: just under a day, so that no time of day occurs twice.
LOOKBACK = timedelta(seconds=85_000)
HISTORY_STEPS = LOOKBACK // BUCKET - 1

# A verdict depends on its history and the matching previous-day rows, so it needs at most this many earlier steps.
MAX_LOOKBACK_STEPS = HISTORY_STEPS + SLOTS_PER_DAY


def time_range(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the time range a check needs: the complete buckets in its lookback and the same buckets a day earlier."""
    first_complete_bucket = (
        bucket_start(as_of - LOOKBACK - timedelta.resolution) + BUCKET
    )
    return first_complete_bucket - DAY, bucket_start(as_of)


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "metric").orderBy("step")


def with_yesterday(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep the rows that have a matching row exactly one day earlier, adding `value_yesterday` and `step`."""
    previous_day_window = _series_window(keys).rangeBetween(
        -SLOTS_PER_DAY, -SLOTS_PER_DAY
    )
    previous_day_cols = {
        "value_yesterday": F.max("value").over(previous_day_window),
        "twins": count("step").over(previous_day_window),
    }
    return (
        series.withColumn("step", bucket_to_step("bucket"))
        .withColumns(previous_day_cols)
        .filter("twins > 0")
        .drop("twins")
    )


def day_over_day(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each value with the previous day's value and the signed percentage change."""
    change_pct_expr = (
        "try_divide(100 * (value - value_yesterday), value_yesterday) AS change_pct"
    )
    return with_yesterday(series, keys).selectExpr(
        *keys, "metric", "bucket", "value", "value_yesterday", change_pct_expr
    )


def _with_history(
    matched_df: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = (),
    variants: Sequence[str] = (),
    ending: int = -1,
) -> DataFrame:
    """Add `history`: the sorted values, in hundredths, of the last rolling_n rows up to step offset `ending`.

    Null values count toward rolling_n, so they are encoded as NaN and removed after the array is sliced.
    """
    history_window = _series_window(keys).rangeBetween(-HISTORY_STEPS, ending)
    recent_values = collect_list(
        coalesce(to_hundredths("value"), lit(float("nan")))
    ).over(history_window)
    history_expr = (
        "sort_array(array_remove(slice(reverse(recent), 1, rolling_n), double('NaN')))"
    )
    validity_cols = [
        name for name in ("first_step", "last_step") if name in settings.columns
    ]
    return (
        matched_df.withColumn("recent", recent_values)
        .join(
            settings.select(
                "metric", "rolling_n", "rolling_k", *variants, *validity_cols
            ),
            "metric",
        )
        .filter(is_in_effect(settings))
        .withColumn("history", expr(history_expr))
        .drop("recent", *validity_cols)
    )


def with_quartile_band(rows: DataFrame, k: str) -> DataFrame:
    """Add `lower_bound` and `upper_bound` from `history`, a sorted array of values in hundredths."""
    bounds = {
        "lower_bound": from_hundredths("low"),
        "upper_bound": from_hundredths("high"),
    }
    iqr_bounds_df = rows.withColumns(outer_quartiles("history")).withColumns(
        iqr_bounds(k)
    )
    return with_columns_once(iqr_bounds_df, bounds).drop("q1", "q3", "low", "high")


def _sum_over_history(term: str = "x") -> Column:
    return expr(f"aggregate(history, 0D, (total, x) -> total + {term})")


def _with_sigma_band(rows: DataFrame, sigmas: int) -> DataFrame:
    # Subtract the minimum value to keep the squares small enough to be represented exactly.
    scaled_variance = (
        size("history") * _sum_over_history("pow(x - history[0], 2)")
        - _sum_over_history("x - history[0]") ** 2
    )
    bounds = {
        "lower_bound": from_hundredths("try_divide(total - reach, size(history))"),
        "upper_bound": from_hundredths("try_divide(total + reach, size(history))"),
    }
    intermediate_cols = {
        "total": _sum_over_history(),
        "reach": sigmas * sqrt(scaled_variance),
    }
    return (
        with_columns_once(rows, intermediate_cols)
        .withColumns(bounds)
        .drop(*intermediate_cols)
    )


def _with_verdict(rows: DataFrame) -> DataFrame:
    mean = rint(try_divide(_sum_over_history(), size("history")))
    return rows.withColumns(
        {"is_anomaly": is_out_of_bounds(), "deviation_pct": deviation_pct(mean)}
    ).drop("history", "step")


def _detect_anomalies(
    matched_df: DataFrame,
    settings: DataFrame,
    keys: Sequence[str],
    variants: Sequence[str] = (),
) -> DataFrame:
    return _with_verdict(
        with_quartile_band(
            _with_history(matched_df, settings, keys, variants), "rolling_k"
        )
    )


def backtest(
    series: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = (),
    variants: Sequence[str] = (),
) -> DataFrame:
    """Evaluate every row that has a previous-day match, as if a check had run at the end of its bucket.

    The band extends rolling_k interquartile ranges beyond the quartiles of the preceding rolling_n rows.
    The verdict is null if the value is null or the history is empty.
    """
    return _detect_anomalies(with_yesterday(series, keys), settings, keys, variants)


def sigma_backtest(
    series: DataFrame, settings: DataFrame, keys: Sequence[str] = (), sigmas: int = 3
) -> DataFrame:
    """Backtest with a band of `sigmas` population standard deviations around the mean; see `backtest`."""
    return _with_verdict(
        _with_sigma_band(
            _with_history(with_yesterday(series, keys), settings, keys), sigmas
        )
    )


def run_chunked_backtest(
    detector: Callable[..., DataFrame],
    series: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = (),
    span: timedelta = 28 * DAY,
) -> DataFrame:
    """Run `backtest` or `sigma_backtest` in time chunks of length `span`, allowing parallel tasks with the same result."""
    return apply_in_time_chunks(
        series,
        lambda rows: detector(rows, settings, [*keys, "stretch"]),
        MAX_LOOKBACK_STEPS,
        span // BUCKET,
    )


def check(
    series: DataFrame, settings: DataFrame, as_of: datetime, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the verdict for the latest bucket of each series that is complete at `as_of`."""
    verdicts_df = backtest(
        series.filter(in_time_range("bucket", *time_range(as_of))), settings, keys
    )
    return get_latest_records(verdicts_df, [*keys, "metric"])


def charts(
    series: DataFrame, settings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `chart` data for multiple checks identified by `keys`. `series` must hold the rows in each check's `time_range`."""
    bounds_df = with_quartile_band(
        _with_history(with_yesterday(series, keys), settings, keys, ending=0),
        "rolling_k",
    )
    return bounds_df.select(
        *keys,
        "metric",
        "bucket",
        "value",
        "value_yesterday",
        "lower_bound",
        "upper_bound",
    )


def chart(series: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """Return today's and yesterday's values with the rolling band, whose window here includes the current row."""
    return charts(series.filter(in_time_range("bucket", *time_range(as_of))), settings)


def evaluate_latest(
    chart_df: DataFrame, settings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the verdict for the latest row of each series in the output of `charts`."""
    readings_df = chart_df.select(
        *keys, "metric", "bucket", "value", bucket_to_step("bucket").alias("step")
    )
    return get_latest_records(
        _detect_anomalies(readings_df, settings, keys), [*keys, "metric"]
    ).select(*keys, *VERDICT_COLUMNS)


def check_with_chart(
    series: DataFrame, settings: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `check` and `chart`, computing the series only once."""
    chart_df = materialize(chart(series, settings, as_of))
    return evaluate_latest(chart_df, settings), chart_df
