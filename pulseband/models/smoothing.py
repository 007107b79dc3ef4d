"""Exponential smoothing with a level and daily seasonality, fitted to each series separately."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from pulseband.functions.clock import (
    BUCKET,
    SLOTS_PER_DAY,
    at,
    bucket_start,
    bucket_to_step,
    in_time_range,
)
from pulseband.operators.seasonal import HALF_DAY
from pulseband.operators.timeline import scan_in_order


def smoothing_forecast(
    series: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = (),
    alphas: Sequence[float] = (0.02, 0.1, 0.3),
    gammas: Sequence[float] = (0.05, 0.2, 0.4),
) -> DataFrame:
    """Forecast 12 hours from `as_of`, using the smoothing parameters with the lowest squared one-step error.

    Each residual updates the level with weight `alpha` and its slot's seasonal component with weight `gamma`.
    The whole parameter grid is evaluated in one pass; ties go to the smallest `alpha`, then `gamma`.
    """
    start = bucket_start(as_of)
    start_slot = (start - datetime.min) // BUCKET % SLOTS_PER_DAY
    param_grid = sorted(product(alphas, gammas))

    def fit_and_forecast(readings):
        levels = []
        errors = [0.0] * len(param_grid)
        seasonals = [[0.0] * SLOTS_PER_DAY for _ in param_grid]
        for step, value in readings:
            levels = levels or [value] * len(param_grid)
            slot = step % SLOTS_PER_DAY
            for trial, (alpha, gamma) in enumerate(param_grid):
                residual = value - levels[trial] - seasonals[trial][slot]
                errors[trial] += residual * residual
                levels[trial] += alpha * residual
                seasonals[trial][slot] += gamma * residual
        best = next(
            trial
            for trial, error in enumerate(errors)
            if error <= min(errors) * (1 + 1e-9)
        )
        for horizon in range(HALF_DAY // BUCKET):
            yield horizon, *param_grid[best], levels[best] + seasonals[best][
                (start_slot + horizon) % SLOTS_PER_DAY
            ]

    readings = series.filter(
        in_time_range("bucket", end=start) & isnotnull("value")
    ).withColumn("step", bucket_to_step("bucket"))
    output_schema = "ahead int, alpha double, gamma double, forecast double"
    forecasts = scan_in_order(
        readings, [*keys, "metric"], ["step", "value"], fit_and_forecast, output_schema
    )
    bucket = at(start) + col("ahead") * lit(BUCKET)
    return forecasts.select(
        *keys, "metric", bucket.alias("bucket"), "alpha", "gamma", "forecast"
    )
