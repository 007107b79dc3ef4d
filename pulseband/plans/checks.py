"""Queries that run point-in-time checks and maintain their input and output tables."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulseband.functions.bands import VERDICT_COLUMNS
from pulseband.functions.clock import DAY, at, bucket_start, in_time_range
from pulseband.jobs.action_tables import ActionTables, run_check_on_tables
from pulseband.jobs.alert_history import AlertHistory
from pulseband.jobs.checks import CHECKS, run_check, save_chart, make_series_source
from pulseband.jobs.ingest import LineTables
from pulseband.jobs.metric_store import MetricStore
from pulseband.jobs.outages import OutageMonitor
from pulseband.jobs.sketch_store import SketchStore
from pulseband.operators import revisions, rolling, seasonal, segments
from pulseband.operators.series import metric_series, source_of_metric
from pulseband.plans.defaults import (
    AS_OF,
    FIRST_LOAD_AT,
    FIRST_OUTAGE_CHECK,
    LAST_LOAD_AT,
    LAST_OUTAGE_CHECK,
    LOAD_CUTOFFS,
)
from pulseband.runtime import materialize, new_scratch_folder, union_all
from pulseband.sources.readers import read_actions, read_catalog, read_loads, read_table
from pulseband.sources.schemas import ACTION_TABLES
from pulseband.sources.tables import save


def _run_detector_check(
    detector: str,
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    out_dir: str | None,
) -> DataFrame:
    source = make_series_source(partial(read_actions, spark, data_dir))
    catalog = read_catalog(spark, data_dir)
    return run_check(
        detector, source, catalog, as_of, out_dir or new_scratch_folder(spark, "check")
    )


def _save_detector_chart(
    detector: str,
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    out_dir: str | None,
) -> DataFrame:
    check = CHECKS[detector]
    series = metric_series(read_actions(spark, data_dir, *check.time_range(as_of)))
    chart = check.chart(series, read_catalog(spark, data_dir), as_of)
    return save_chart(
        chart, out_dir or new_scratch_folder(spark, "chart"), detector, as_of
    )


def seasonal_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Check each metric's latest value against the same time on the previous nine days; write alerts and charts."""
    return _run_detector_check("seasonal", spark, data_dir, as_of, out_dir)


def rolling_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Check each metric's latest value against its trailing window; write alerts and charts."""
    return _run_detector_check("rolling", spark, data_dir, as_of, out_dir)


def seasonal_chart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each metric's seasonal chart: the last twelve hours of values, with the band extended twelve hours ahead."""
    return _save_detector_chart("seasonal", spark, data_dir, as_of, out_dir)


def rolling_chart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each metric's rolling chart: today's values, yesterday's values and the rolling band."""
    return _save_detector_chart("rolling", spark, data_dir, as_of, out_dir)


def seasonal_baseline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the expected band for each metric and slot, overwriting the previous baseline."""
    start, end = seasonal.time_range(as_of)
    series = metric_series(read_actions(spark, data_dir, start, end - DAY))
    baseline = seasonal.baseline(series, read_catalog(spark, data_dir), as_of)
    return save(
        baseline,
        f"{out_dir or new_scratch_folder(spark, 'baseline')}/seasonal_baseline",
    )


def slice_rolling_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the rolling check for each (platform, country) slice, and report the age of the evaluated value."""
    actions = read_actions(spark, data_dir, *rolling.time_range(as_of))
    return segments.slice_rolling_check(actions, read_catalog(spark, data_dir), as_of)


def scheduled_checks_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged check run using only the rows that had arrived by its start time."""
    runs = read_table(spark, data_dir, "check_runs")
    return revisions.replay_checks(
        read_actions(spark, data_dir), runs, read_catalog(spark, data_dir)
    )


def approx_seasonal_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Load a store of counts and user sketches, run the seasonal check on it, and return the ten-day series with verdicts."""
    out_dir = out_dir or new_scratch_folder(spark, "check")
    store = SketchStore(spark, out_dir)
    for load_number, actions in read_loads(spark, data_dir, LOAD_CUTOFFS).items():
        store.apply_load(load_number, actions)
    verdicts = run_check(
        "seasonal", store.series, read_catalog(spark, data_dir), as_of, out_dir
    )
    evaluated = verdicts.select(lit(True).alias("judged"), "*").drop("value")
    return (
        store.series(*seasonal.time_range(as_of))
        .join(evaluated, ["metric", "bucket"], "left")
        .fillna(False, "judged")
    )


def named_table_checks(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (*LOAD_CUTOFFS, LAST_LOAD_AT),
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally load two catalog tables and run both checks after each load. The last load takes all remaining rows."""
    out_dir, catalog = out_dir or new_scratch_folder(spark, "tables"), read_catalog(
        spark, data_dir
    )
    table_names = [
        f"{table}_{uuid.uuid5(uuid.NAMESPACE_URL, out_dir).hex}"
        for table in ACTION_TABLES
    ]
    tables = ActionTables(spark, table_names, out_dir)
    reports = []
    for (load_number, actions), as_of in zip(
        read_loads(spark, data_dir, moments[:-1]).items(), moments
    ):
        tables.apply_load(load_number, actions)
        table_sizes = materialize(tables.sizes())
        for detector in CHECKS:
            run_metadata = {
                "load_number": lit(load_number),
                "detector": lit(detector),
                "as_of": at(as_of),
            }
            verdicts = run_check_on_tables(
                table_names, detector, catalog, as_of, out_dir
            ).withColumns(run_metadata)
            reports.append(
                verdicts.withColumn("source", source_of_metric()).join(
                    table_sizes, "source"
                )
            )
    metric_col, *verdict_cols = VERDICT_COLUMNS
    return union_all(reports).select(
        "load_number",
        "detector",
        metric_col,
        "as_of",
        *verdict_cols,
        *table_sizes.columns[1:],
    )


def scheduled_outage_notices(
    spark: SparkSession,
    data_dir: str,
    first_due: datetime = FIRST_OUTAGE_CHECK,
    clocks: Sequence[datetime] = (
        datetime(2024, 1, 28, 16, 37),
        LAST_OUTAGE_CHECK,
        LAST_OUTAGE_CHECK,
    ),
    out_dir: str | None = None,
) -> DataFrame:
    """Run the outage monitor at each time in `clocks` and return its notices of total outages."""
    monitor = OutageMonitor(
        spark, out_dir or new_scratch_folder(spark, "outages"), first_due
    )
    for run_time in clocks:
        monitor.catch_up(partial(read_actions, spark, data_dir), run_time)
    return monitor.notices.read()


def metric_store_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a metric store incrementally: one load per arrival time in `cutoffs`, then one for the remaining rows."""
    store = MetricStore(spark, out_dir or new_scratch_folder(spark, "store"))
    for load_number, actions in read_loads(spark, data_dir, cutoffs).items():
        store.apply_load(load_number, actions)
    return store.table.read().drop("rebuilt")


def metric_store_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 1, 21),
    last_date: date = date(2024, 1, 23),
    loaded_until: datetime = FIRST_LOAD_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a metric store from the rows received before `loaded_until`, then backfill a date range from all rows."""
    store = MetricStore(spark, out_dir or new_scratch_folder(spark, "store"))
    actions = read_actions(spark, data_dir)
    store.apply_load(1, actions.filter(in_time_range("received_at", end=loaded_until)))
    store.backfill(actions, first_date, last_date)
    return store.table.read().drop("first_load", "changed_load")


def alert_table_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FIRST_LOAD_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Record the seasonal alerts known at `as_of`, then re-evaluate on all rows to confirm, retract and insert alerts."""
    actions = read_actions(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    snapshot = actions.filter(
        in_time_range("received_at", end=as_of)
        & in_time_range("time", end=bucket_start(as_of))
    )
    history = AlertHistory(spark, out_dir or new_scratch_folder(spark, "history"))
    history.record(seasonal.backtest(metric_series(snapshot), catalog))
    history.rejudge(seasonal.backtest(metric_series(actions), catalog))
    return history.table.read()


def ingest_action_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw JSON lines as typed actions, quarantine invalid ones, and return the outcome for each line."""
    tables = LineTables(spark, out_dir or new_scratch_folder(spark, "lines"))
    return tables.ingest(read_table(spark, data_dir, "action_lines")).drop(
        "received_at", "payload"
    )
