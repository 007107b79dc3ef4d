"""Queries that evaluate detector performance."""

from pyspark.sql import DataFrame, SparkSession

from pulseband.operators import evaluation, impact
from pulseband.plans.backtests import seasonal_backtest
from pulseband.plans.metrics import metric_series
from pulseband.sources.readers import read_actions, read_catalog, read_table


def _load_evaluation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tickets = read_table(spark, data_dir, "incident_tickets")
    return metric_series(spark, data_dir), read_catalog(spark, data_dir), tickets


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the rolling, three-sigma and seasonal detectors agree."""
    return evaluation.compute_detector_agreement(
        metric_series(spark, data_dir), read_catalog(spark, data_dir)
    )


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each detector's true positives, false positives and false negatives, with incident tickets as ground truth."""
    return evaluation.build_scorecard(*_load_evaluation_inputs(spark, data_dir))


def incident_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how quickly the rolling and seasonal detectors detected each ticketed incident."""
    return evaluation.compute_detection_delays(
        *_load_evaluation_inputs(spark, data_dir)
    )


def rolling_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rolling detector over a grid of window lengths and band factors."""
    return evaluation.sweep_rolling_params(*_load_evaluation_inputs(spark, data_dir))


def seasonal_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seasonal detector over a grid of band factors and smoothing widths."""
    return evaluation.sweep_seasonal_params(*_load_evaluation_inputs(spark, data_dir))


def band_width_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasonal band's width and its upper and lower breaches by hour of day."""
    return evaluation.band_width_by_hour(seasonal_backtest(spark, data_dir))


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seasonal anomalies that were never checked because the scheduled run was skipped or late."""
    return evaluation.find_unchecked_anomalies(
        seasonal_backtest(spark, data_dir), read_table(spark, data_dir, "check_runs")
    )


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the views, likes or messages lost or gained per country in each ticketed incident."""
    return impact.incident_impact(
        read_actions(spark, data_dir), read_table(spark, data_dir, "incident_tickets")
    )
