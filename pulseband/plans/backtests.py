"""Queries that backtest a detector over the full history."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseband.functions.bands import VERDICT_COLUMNS
from pulseband.functions.clock import bucket_start
from pulseband.operators import adaptive, monitors, rolling, seasonal, segments, series
from pulseband.plans.defaults import AS_OF
from pulseband.plans.metrics import metric_series
from pulseband.sources.readers import (
    read_actions,
    read_catalog,
    read_feed,
    read_messages,
    read_table,
)


def _run_full_backtest(
    detector: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    verdicts = rolling.run_chunked_backtest(
        detector, metric_series(spark, data_dir), read_catalog(spark, data_dir)
    )
    return verdicts.select(*VERDICT_COLUMNS)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every bucket against the IQR band of its trailing window."""
    return _run_full_backtest(rolling.backtest, spark, data_dir)


def sigma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every bucket against the three-sigma band of its trailing window."""
    return _run_full_backtest(rolling.sigma_backtest, spark, data_dir)


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every bucket against the same time of day on the previous nine days, with and without uplift."""
    return seasonal.backtest(
        metric_series(spark, data_dir), read_catalog(spark, data_dir)
    ).drop("history_values")


def weekday_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every bucket against the same time and weekday in the previous four weeks."""
    catalog = read_catalog(spark, data_dir)
    verdicts = seasonal.backtest(
        metric_series(spark, data_dir), catalog, period_days=7, periods=4
    )
    return verdicts.selectExpr(*VERDICT_COLUMNS, "history_values AS weeks")


def growth_adjusted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal backtest with bands scaled to the level of the trailing 24 hours."""
    return adaptive.scale_bands_by_growth(seasonal_backtest(spark, data_dir))


def clean_history_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal backtest with earlier anomalies excluded from the history."""
    return adaptive.clean_history_backtest(
        metric_series(spark, data_dir), read_catalog(spark, data_dir)
    )


def ewma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each country's buckets against an exponentially weighted moving average and deviation."""
    return adaptive.ewma_backtest(
        series.metric_series(read_actions(spark, data_dir), ["country"]), ["country"]
    )


def cusum_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect sustained shifts that stay inside the seasonal band."""
    return adaptive.detect_cusum_shifts(seasonal_backtest(spark, data_dir))


def missing_reading_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return alerts for total outages: buckets with no rows where the seasonal band expected data."""
    history = series.metric_series(
        read_actions(spark, data_dir, end=bucket_start(as_of))
    )
    return seasonal.find_missing_readings(history, read_catalog(spark, data_dir), as_of)


def city_seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seasonal anomalies per city."""
    return segments.slice_seasonal_alerts(
        read_actions(spark, data_dir), read_catalog(spark, data_dir)
    )


def monitor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each team's monitor would have fired."""
    monitor_configs = read_table(spark, data_dir, "monitors")
    return monitors.backtest(
        read_actions(spark, data_dir), monitor_configs, read_catalog(spark, data_dir)
    )


def event_type_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a rolling band on the user count per event type in the `events` table."""
    return segments.event_type_backtest(read_table(spark, data_dir, "events"))


def post_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours in which a post's views spike far above their earlier level."""
    return segments.post_view_spikes(read_feed(spark, data_dir))


def sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect senders whose message count in a bucket far exceeds the typical sender's at that time."""
    return segments.sender_bursts(read_messages(spark, data_dir))
