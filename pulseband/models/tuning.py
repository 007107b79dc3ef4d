"""Fit the seasonal detector's manually chosen parameters: the band factor and the growth uplift."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, isnotnull, percentile

from pulseband.functions.bands import outer_quartiles
from pulseband.functions.clock import DAY, at, epoch_days, bucket_to_slot, in_time_range
from pulseband.functions.exact import to_hundredths
from pulseband.operators import seasonal

_TOLERANCE = 1e-9


def fit_band_factor(
    series: DataFrame,
    train_until: datetime,
    coverage: float = 0.98,
    min_history: int = 5,
) -> DataFrame:
    """Fit the factor `k` whose band contains a `coverage` fraction of the readings, per metric and hour of the day.

    Buckets before `train_until` are the training set; `test_alarms` counts the alarms raised on the remaining ones.
    """
    required_k = "greatest(q1 - hundredths, hundredths - q3, 0) / (q3 - q1) AS need"
    required_factors = (
        seasonal.with_slot_history(series)
        .withColumns(outer_quartiles("history"))
        .filter(f"history_values >= {min_history} AND q3 > q1")
        .withColumns(
            {
                "hundredths": to_hundredths("value"),
                "trains": col("bucket") < at(train_until),
            }
        )
        .selectExpr("metric", "hour(bucket) AS hour_of_day", "trains", required_k)
    )
    k = percentile(expr("if(trains, need, NULL)"), coverage).over(
        Window.partitionBy("metric", "hour_of_day")
    )
    return (
        required_factors.withColumn("k", k)
        .filter("k IS NOT NULL")
        .groupBy("metric", "hour_of_day")
        .agg(
            expr("count_if(trains) AS train_readings"),
            expr("max(k) AS k"),
            expr("count_if(NOT trains) AS test_readings"),
            expr(f"count_if(NOT trains AND need - k > {_TOLERANCE}) AS test_alarms"),
        )
    )


def build_hourly_settings(catalog: DataFrame, factors: DataFrame) -> DataFrame:
    """Build hourly settings for `seasonal.backtest` from the fitted factors, falling back to the catalog's."""
    hourly_catalog = catalog.withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
    joined = hourly_catalog.join(factors, ["metric", "hour_of_day"], "left")
    return joined.withColumn("seasonal_k", coalesce("k", "seasonal_k")).select(
        hourly_catalog.columns
    )


def fit_growth_uplift(
    series: DataFrame, as_of: datetime, keys: Sequence[str] = ()
) -> DataFrame:
    """Estimate each series' `daily_growth` over the seasonal history of `as_of`, and the resulting `uplift`.

    Least squares with an intercept per slot and a shared slope reduces to pooling the per-slot sums of
    products. The uplift is the growth since the midpoint of the history.
    """
    start, end = seasonal.time_range(as_of)
    days_since_midpoint = (seasonal.HISTORY_DAYS + 1) / 2
    return (
        series.filter(in_time_range("bucket", start, end - DAY) & isnotnull("value"))
        .withColumns(
            {
                "slot": bucket_to_slot("bucket"),
                "day": epoch_days("bucket") - epoch_days(f"DATE '{start.date()}'"),
            }
        )
        .groupBy(*keys, "metric", "slot")
        .agg(
            expr("count(*) AS n"),
            expr("regr_sxy(value, day) AS sxy"),
            expr("regr_sxx(value, day) AS sxx"),
        )
        .groupBy(*keys, "metric")
        .agg(
            expr("sum(n) AS readings"), expr("try_divide(sum(sxy), sum(sxx)) AS slope")
        )
        .withColumn("daily_growth", expr(f"if(abs(slope) < {_TOLERANCE}, 0, slope)"))
        .selectExpr(
            *keys,
            "metric",
            "readings",
            "daily_growth",
            f"{days_since_midpoint}D * daily_growth AS uplift",
        )
    )
