"""Anomaly check job: evaluate the latest readings, then write alerts and their chart data."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulseband.functions.clock import (
    bucket_start,
    datetime_to_epoch_seconds,
    in_time_range,
)
from pulseband.operators import rolling, seasonal
from pulseband.operators.alerts import compose_alerts
from pulseband.operators.series import metric_series
from pulseband.runtime import materialize
from pulseband.sources.commits import ConcurrentTable

CHECKS = {"seasonal": seasonal, "rolling": rolling}

# Returns the actions in [start, end), e.g. `partial(read_actions, spark, data_dir)`.
ActionSource = Callable[[datetime, datetime], DataFrame]

# Returns the metric series in [start, end), e.g. `make_series_source(actions)` or a store's `series` method.
SeriesSource = Callable[[datetime, datetime], DataFrame]

ALERT_SCHEMA = (
    "detector string, metric string, bucket timestamp_ntz, value double, lower_bound double, upper_bound double, "
    "deviation_pct bigint, bucket_text string, value_text string, deviation_text string, message string"
)


def make_series_source(actions: DataFrame | ActionSource) -> SeriesSource:
    """Return a series source that aggregates raw actions, scanning only the requested time range."""
    if isinstance(actions, DataFrame):
        return lambda start, end: metric_series(
            actions.filter(in_time_range("time", start, end))
        )
    return lambda start, end: metric_series(actions(start, end))


def open_alert_table(
    spark: SparkSession, out_dir: str, name: str = "alerts"
) -> ConcurrentTable:
    """Open the table that alerts are delivered from, keyed by detector, metric and bucket.

    Detectors may write to it concurrently. The revision of a write is its check time in epoch seconds.
    """
    return ConcurrentTable(
        spark, f"{out_dir}/{name}", ALERT_SCHEMA, ["detector", "metric", "bucket"]
    )


def save_chart(
    chart: DataFrame, out_dir: str, detector: str, as_of: datetime
) -> DataFrame:
    """Write one check's chart rows, partitioned by metric and sorted by bucket, and read them back.

    Only the output of a previous run of the same check is overwritten.
    """
    path = f"{out_dir}/charts/{detector}/{bucket_start(as_of):%Y%m%d-%H%M}"
    writer = (
        chart.repartition("metric")
        .sortWithinPartitions("metric", "bucket")
        .write.partitionBy("metric")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return (
        chart.sparkSession.read.schema(chart.schema).parquet(path).select(chart.columns)
    )


def run_check(
    detector: str,
    source: SeriesSource,
    catalog: DataFrame,
    as_of: datetime,
    out_dir: str,
) -> DataFrame:
    """Run the 'seasonal' or 'rolling' check at `as_of` and return one verdict per evaluated metric.

    A rerun upserts alerts for the buckets it evaluates and retracts those that no longer apply.
    It does not affect other buckets or override the results of a later check.
    """
    detector_module = CHECKS[detector]
    verdicts, chart = detector_module.check_with_chart(
        source(*detector_module.time_range(as_of)), catalog, as_of
    )
    detector_verdicts = materialize(verdicts.withColumn("detector", lit(detector)))
    save_chart(
        chart.join(detector_verdicts.filter("is_anomaly"), "metric", "left_semi"),
        out_dir,
        detector,
        as_of,
    )
    alert_table = open_alert_table(catalog.sparkSession, out_dir)
    alert_table.upsert(
        compose_alerts(detector_verdicts, catalog),
        datetime_to_epoch_seconds(as_of),
        retract=detector_verdicts,
    )
    return detector_verdicts.drop("detector")
