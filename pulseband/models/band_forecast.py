"""Forecast a prediction band: a regression gives the expected value, and residual quantiles give the width.

The expected value is the time-of-day baseline, adjusted by how the last 15 minutes, hour and four hours deviated
from their baselines. Residuals are normalized by `noise`, which grows with the square root of the level and with
recent errors, so one pair of quantiles per part of the day fits both stable and volatile days.
"""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, expr, last, lit, percentile

from pulseband.functions.clock import SLOTS_PER_DAY, in_time_range
from pulseband.models.features import step_range_window, with_baseline_level

RECENT_STEPS = (1, 4, 16)
HOURS_PER_DAY_PART = 4

_NUM_TERMS = 1 + len(RECENT_STEPS)
_RIDGE_PENALTY = 1.0

# Fallback half-width, in units of `noise`, where there is no training data. Covers 90% of normally distributed errors.
_DEFAULT_BAND_MULTIPLIER = 2.06


def build_band_features(series: DataFrame) -> DataFrame:
    """Add the baseline level (`usual`) and the regression features (`terms`) to each reading."""
    df = with_baseline_level(series)
    last_value = last("value").over(step_range_window(Window.unboundedPreceding, -1))
    df = df.withColumn("usual", coalesce("usual", last_value, lit(0.0)))
    terms = [col("usual")]
    for steps in RECENT_STEPS:
        trailing_window = step_range_window(-steps, -1)
        ratio = (F.sum("value").over(trailing_window) + 1) / (
            F.sum("usual").over(trailing_window) + 1
        )
        terms.append(coalesce((ratio - 1) * col("usual"), lit(0.0)))
    return df.withColumn("terms", array(*terms))


def _fit_weights(train_df: DataFrame) -> DataFrame:
    """Fit weighted ridge regression per metric. Spark aggregates the normal equations into 20 values per metric."""
    sum_exprs = [
        f"sum(terms[{row}] * {factor} / (usual + abs(terms[1]) + 1))"
        for row in range(_NUM_TERMS)
        for factor in [
            *(f"terms[{column}]" for column in range(_NUM_TERMS)),
            "(value - usual)",
        ]
    ]
    weight_rows = []
    for metric, sums in (
        train_df.groupBy("metric").agg(expr(f"array({', '.join(sum_exprs)})")).collect()
    ):
        equations = np.reshape(sums, (_NUM_TERMS, _NUM_TERMS + 1))
        weights = np.linalg.solve(
            equations[:, :-1] + _RIDGE_PENALTY * np.eye(_NUM_TERMS), equations[:, -1]
        )
        # Round off floating-point differences caused by summation order, so that refitting is deterministic.
        weight_rows.append({"metric": metric, "weights": weights.round(6)})
    schema = pa.schema({"metric": pa.string(), "weights": pa.list_(pa.float64())})
    return train_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(weight_rows, schema)
    )


def _with_expected_value(features: DataFrame, model: DataFrame) -> DataFrame:
    correction = " + ".join(
        f"terms[{index}] * weights[{index}]" for index in range(_NUM_TERMS)
    )
    error = expr("abs(value - expected) / sqrt(expected + 1)")
    volatility = (
        avg(error).over(step_range_window(-8, -1))
        + avg(error).over(step_range_window(-SLOTS_PER_DAY, -1))
    ) / 2
    return (
        features.join(model, "metric", "left")
        .withColumn("expected", expr(f"greatest(usual + ifnull({correction}, 0), 0)"))
        .withColumn(
            "noise", coalesce(volatility + 0.005, lit(1.0)) * expr("sqrt(expected + 1)")
        )
        .withColumn("day_part", expr(f"hour(bucket) DIV {HOURS_PER_DAY_PART}"))
    )


def fit(features: DataFrame, train_until: datetime, coverage: float = 0.9) -> DataFrame:
    """Fit the model, returning one row per metric with regression `weights` and residual quantiles per day part."""
    train_df = features.filter(in_time_range("bucket", end=train_until))
    tail_probability = (1 - coverage) / 2
    return (
        _with_expected_value(train_df, _fit_weights(train_df))
        .groupBy("metric", "weights", "day_part")
        .agg(
            percentile(
                expr("(value - expected) / noise"),
                [tail_probability, 1 - tail_probability],
            ).alias("errors")
        )
        .groupBy("metric", "weights")
        .agg(expr("map_from_entries(collect_list(struct(day_part, errors))) AS errors"))
    )


def predict(features: DataFrame, model: DataFrame, since: datetime) -> DataFrame:
    """Return the expected value, band bounds and anomaly flag for every reading at or after `since`."""
    bounds = {
        "lower_bound": expr(
            f"expected + noise * least(ifnull(errors[day_part][0], -{_DEFAULT_BAND_MULTIPLIER}), 0)"
        ),
        "upper_bound": expr(
            f"expected + noise * greatest(ifnull(errors[day_part][1], {_DEFAULT_BAND_MULTIPLIER}), 0)"
        ),
    }
    predictions = (
        _with_expected_value(features, model)
        .filter(in_time_range("bucket", since))
        .withColumns(bounds)
    )
    anomaly_expr = "value < lower_bound OR value > upper_bound AS is_anomaly"
    return predictions.selectExpr(
        "metric", "bucket", "value", "expected", *bounds, anomaly_expr
    )
