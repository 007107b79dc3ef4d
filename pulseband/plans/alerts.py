"""Queries for alert notifications and root cause analysis."""

from pyspark.sql import DataFrame, SparkSession

from pulseband.jobs.checks import open_alert_table
from pulseband.operators import alerts, causes
from pulseband.operators.cause_search import search_causes
from pulseband.operators.evaluation import run_detectors
from pulseband.plans.backtests import (
    city_seasonal_alerts,
    rolling_backtest,
    seasonal_backtest,
)
from pulseband.plans.metrics import metric_series
from pulseband.runtime import new_scratch_folder
from pulseband.sources.readers import read_actions, read_catalog


def alert_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a formatted chat message for every anomaly found by the seasonal and rolling detectors.

    These alerts come from backtests without uplift, so they go to a separate table. A rerun overwrites the whole table.
    """
    catalog = read_catalog(spark, data_dir)
    verdicts = run_detectors(
        metric_series(spark, data_dir), catalog, ["seasonal", "rolling"]
    )
    table = open_alert_table(
        spark, out_dir or new_scratch_folder(spark, "messages"), "backtest_alerts"
    )
    table.upsert(
        alerts.compose_alerts(verdicts, catalog), revision=0, retract=table.read()
    )
    return table.read().select(
        *table.keys, "bucket_text", "value_text", "deviation_text", "message"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive seasonal anomalies into episodes, each with a start, end and peak."""
    return alerts.merge_into_episodes(seasonal_backtest(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling anomalies that remain after a two-hour cooldown per metric."""
    return alerts.apply_cooldown(rolling_backtest(spark, data_dir))


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city alerts across metrics, cities and time into one alert storm per incident."""
    return alerts.group_alert_storms(city_seasonal_alerts(spark, data_dir))


def alert_slice_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three (platform, country) slices that deviated most in each count metric anomaly."""
    return causes.attribute_to_slices(
        read_actions(spark, data_dir), read_catalog(spark, data_dir)
    )


def alert_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts or senders by row count for each spike in a count metric."""
    return causes.find_top_contributors(
        read_actions(spark, data_dir), read_catalog(spark, data_dir)
    )


def alert_cause_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of platform, country, city and post segments that explains each seasonal anomaly."""
    return search_causes(read_actions(spark, data_dir), read_catalog(spark, data_dir))
