"""Evaluate the detectors against each other, against incident tickets and against the run schedule."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, isnull, lit, when

from pulseband.functions.bands import VERDICT_COLUMNS
from pulseband.functions.clock import BUCKET, floor_to_bucket, seconds_between
from pulseband.operators import rolling, seasonal
from pulseband.operators.series import METRICS
from pulseband.operators.timeline import as_of_join
from pulseband.runtime import materialize, spread, union_all

DETECTORS = {
    "rolling": rolling.backtest,
    "sigma": rolling.sigma_backtest,
    "seasonal": seasonal.backtest,
}

_OUTCOME_CONDITIONS = {
    "judged": "true",
    "hits": "is_anomaly AND ticketed",
    "false_alarms": "is_anomaly AND NOT ticketed",
    "misses": "NOT is_anomaly AND ticketed",
    "quiet": "NOT is_anomaly AND NOT ticketed",
}


def _verdicts(
    series: DataFrame, settings: DataFrame, detectors: Iterable[str]
) -> DataFrame:
    columns = dict.fromkeys([*VERDICT_COLUMNS, *series.columns])
    verdicts_by_detector = {
        name: DETECTORS[name](series, settings) for name in detectors
    }
    return union_all(
        df.selectExpr(f"'{name}' AS detector", *columns)
        for name, df in verdicts_by_detector.items()
    )


def run_detectors(
    series: DataFrame, settings: DataFrame, detectors: Iterable[str] = tuple(DETECTORS)
) -> DataFrame:
    """Backtest several detectors and union their results, computing the series only once."""
    return _verdicts(materialize(series), settings, detectors)


def get_ticket_spans(tickets: DataFrame) -> DataFrame:
    """Return the tickets with a positive duration, adding the first and last bucket each one overlaps."""
    return (
        tickets.filter("ended_at > started_at")
        .withColumns(
            {
                "first_bucket": floor_to_bucket("started_at"),
                "until": expr("ended_at - INTERVAL 1 MICROSECOND"),
            }
        )
        .withColumn("last_bucket", floor_to_bucket("until"))
    )


def with_ticket_flag(df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add a `ticketed` flag indicating whether a closed ticket for the row's metric overlaps its bucket."""
    covered_until = F.max("last_bucket").over(
        Window.partitionBy("metric").orderBy("first_bucket")
    )
    coverage = get_ticket_spans(tickets).select(
        "metric", col("first_bucket").alias("bucket"), covered_until.alias("reach")
    )
    joined = as_of_join(df, coverage.distinct(), ["metric"], "bucket")
    return joined.selectExpr(*df.columns, "ifnull(bucket <= reach, false) AS ticketed")


def _count_outcomes(
    verdicts: DataFrame, group_cols: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    counts = [
        expr(f"count_if({_OUTCOME_CONDITIONS[name]}) AS {name}") for name in outcomes
    ]
    return verdicts.filter("is_anomaly IS NOT NULL").groupBy(*group_cols).agg(*counts)


def build_scorecard(
    series: DataFrame, settings: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each detector and metric."""
    verdicts = run_detectors(with_ticket_flag(series, tickets), settings)
    return _count_outcomes(
        verdicts, ["detector", "metric"], ["hits", "false_alarms", "misses", "quiet"]
    ).selectExpr(
        "*",
        "try_divide(hits, hits + false_alarms) AS alarm_precision",
        "try_divide(hits, hits + misses) AS alarm_recall",
    )


def compute_detector_agreement(series: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute how often each combination of detector verdicts occurs across a metric's buckets."""
    series = materialize(series)
    verdict_sql = (
        "CASE is_anomaly WHEN true THEN 'anomaly' WHEN false THEN 'normal' END"
    )
    verdict_cols = [
        expr(
            f"ifnull(max(if(detector = '{name}', {verdict_sql}, NULL)), 'none') AS {name}"
        )
        for name in DETECTORS
    ]
    return (
        union_all([series, _verdicts(series, settings, DETECTORS)])
        .groupBy("metric", "bucket")
        .agg(*verdict_cols)
        .groupBy("metric", *DETECTORS)
        .agg(expr("count(*) AS buckets"))
        .withColumn(
            "share",
            col("buckets") / F.sum("buckets").over(Window.partitionBy("metric")),
        )
    )


def _explode_literals(values: Sequence[float], element_type: str) -> Column:
    return explode(lit(list(values)).cast(f"array<{element_type}>"))


def sweep_rolling_params(
    series: DataFrame,
    settings: DataFrame,
    tickets: DataFrame,
    window_lengths: Sequence[int] = (8, 10, 16, 24),
    band_factors: Sequence[float] = (1, 1.5, 2, 3),
) -> DataFrame:
    """Count the rolling detector's outcomes for each window length and band factor, in a single window pass."""
    param_grid = settings.withColumn(
        "rolling_n", _explode_literals(window_lengths, "int")
    ).withColumn("rolling_k", _explode_literals(band_factors, "double"))
    verdicts = rolling.backtest(
        spread(with_ticket_flag(series, tickets), "metric"), param_grid
    )
    return _count_outcomes(
        verdicts,
        ["metric", "rolling_n", "rolling_k"],
        ["judged", "hits", "false_alarms", "misses"],
    )


def sweep_seasonal_params(
    series: DataFrame,
    settings: DataFrame,
    tickets: DataFrame,
    band_factors: Sequence[float] = (0.5, 0.7, 1.5, 3.5, 5),
    smoothing_widths: Sequence[int] = (2, 3, 4, 7),
) -> DataFrame:
    """Count the seasonal detector's outcomes for each band factor and smoothing width, computing quartiles once."""
    param_grid = settings.withColumn(
        "seasonal_k", _explode_literals(band_factors, "double")
    ).withColumn("smooth_slots", _explode_literals(smoothing_widths, "int"))
    variant_cols = ["seasonal_k", "smooth_slots"]
    verdicts = seasonal.backtest(
        with_ticket_flag(series, tickets), param_grid, variants=variant_cols
    )
    return _count_outcomes(
        verdicts,
        ["metric", *variant_cols],
        ["judged", "hits", "false_alarms", "misses"],
    )


def compute_detection_delays(
    series: DataFrame,
    settings: DataFrame,
    tickets: DataFrame,
    detectors: Sequence[str] = ("rolling", "seasonal"),
) -> DataFrame:
    """Return the anomaly count, earliest detection time and detection delay per closed ticket and detector.

    Anomalies are numbered sequentially per metric, so each ticket only needs to join the first and last in its span.
    """
    keys = ["detector", "metric"]
    running_count = count("*").over(Window.partitionBy(*keys).orderBy("bucket"))
    anomalies = (
        run_detectors(series, settings, detectors)
        .filter("is_anomaly")
        .withColumn("number", running_count)
    )
    first_anomalies = anomalies.selectExpr(
        *keys, "bucket AS first_bucket", "number AS first_number", "bucket AS caught_in"
    )
    last_anomalies = anomalies.selectExpr(
        *keys, "bucket AS last_bucket", "number AS last_number"
    )
    spans = get_ticket_spans(tickets).withColumn(
        "detector", explode(lit(list(detectors)))
    )
    spans = as_of_join(
        as_of_join(spans, first_anomalies, keys, "first_bucket", forward=True),
        last_anomalies,
        keys,
        "last_bucket",
    )
    detection_cols = {
        "anomalies": expr("ifnull(last_number - first_number + 1, 0)"),
        "detected_at": when(
            expr("caught_in <= last_bucket"), col("caught_in") + BUCKET
        ),
    }
    delay = floor(seconds_between("started_at", "detected_at")).alias("delay_seconds")
    return spans.withColumns(detection_cols).select(
        "ticket_id", "detector", *detection_cols, delay
    )


def band_width_by_hour(verdicts: DataFrame) -> DataFrame:
    """Return the mean band width and the counts of lower and upper bound breaches per metric and hour of day."""
    return verdicts.groupBy("metric", expr("hour(bucket) AS hour_of_day")).agg(
        expr("count(*) AS judged"),
        expr("count_if(value <= lower_bound) AS too_low"),
        expr("count_if(value > lower_bound AND value >= upper_bound) AS too_high"),
        expr("avg(upper_bound - lower_bound) AS mean_width"),
        expr(
            "avg(try_divide(100 * (upper_bound - lower_bound), upper_bound + lower_bound)) AS mean_spread_pct"
        ),
    )


def find_unchecked_anomalies(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return anomalies with no run starting within 15 minutes of the bucket end, with previous and next run times."""
    run_starts = (
        runs.select("started_at")
        .dropna()
        .distinct()
        .withColumn("metric", explode(lit(list(METRICS))))
    )
    previous_runs = run_starts.selectExpr(
        "metric", "started_at AS ends", "started_at AS previous_run_at"
    )
    next_runs = run_starts.selectExpr(
        "metric", "started_at AS ends", "started_at AS next_run_at"
    )
    anomalies = verdicts.filter("is_anomaly").withColumn("ends", col("bucket") + BUCKET)
    with_adjacent_runs = as_of_join(
        as_of_join(anomalies, next_runs, ["metric"], "ends", forward=True),
        previous_runs,
        ["metric"],
        "ends",
    )
    unchecked = with_adjacent_runs.filter(
        isnull("next_run_at") | (col("next_run_at") >= col("ends") + BUCKET)
    )
    return unchecked.select(
        "metric", "bucket", "value", "deviation_pct", "previous_run_at", "next_run_at"
    )
