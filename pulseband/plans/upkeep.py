"""Queries that replay a month of history through the table maintenance jobs and return the resulting tables."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pulseband.functions.clock import DAY, bucket_start, in_time_range
from pulseband.jobs.alert_feed import AlertFeed, ChangeFeedConsumer
from pulseband.jobs.audience_store import AudienceStore
from pulseband.jobs.checks import CHECKS, open_alert_table
from pulseband.jobs.landing_checks import IncrementalChecks
from pulseband.jobs.outages import OutageMonitor, notices_to_alerts
from pulseband.jobs.retention import MIN_RETENTION_DAYS, RetainedActions
from pulseband.jobs.settings_history import SettingsHistory
from pulseband.operators import seasonal
from pulseband.operators.alerts import compose_alerts
from pulseband.operators.series import metric_series
from pulseband.operators.versions import replay_settings
from pulseband.plans import defaults
from pulseband.runtime import materialize, new_scratch_folder
from pulseband.sources.deliveries import StagedDeliveries, delivery_by_arrival_date
from pulseband.sources.readers import read_actions, read_catalog, read_loads
from pulseband.sources.schemas import ACTION_TABLES


def _filter_known_at(actions: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep actions received before `cutoff` whose bucket had ended by then, or all actions if `cutoff` is None."""
    return actions.filter(
        in_time_range("received_at", end=cutoff)
        & in_time_range("time", end=cutoff and bucket_start(cutoff))
    )


def incremental_landing_checks(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = defaults.LANDING_RUNS,
    held_up: Mapping[str, datetime] = defaults.LATE_LANDINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the incremental checks at each time in `moments` and report what each run ingested and detected.

    A date's files land at the end of that day, or at the time given in `held_up`. All pending files land before the
    last run.
    """
    deliveries = StagedDeliveries(spark)
    catalog = read_catalog(spark, data_dir)
    deliveries.cut(data_dir, ACTION_TABLES, delivery_by_arrival_date())
    sources = [f"{deliveries.inbox}/{table}" for table in ACTION_TABLES]
    job = IncrementalChecks(
        spark, sources, out_dir or new_scratch_folder(spark, "landing")
    )

    def has_landed(day: str, as_of: datetime) -> bool:
        return (
            held_up[day] <= as_of
            if day in held_up
            else day <= (as_of - DAY).date().isoformat()
        )

    for as_of in moments:
        deliveries.land(
            [
                day
                for day in sorted(deliveries.waiting)
                if as_of == moments[-1] or has_landed(day, as_of)
            ]
        )
        job.run(catalog, as_of)
    return job.reports()


def concurrent_alert_writers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.FIRST_LOAD_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the alerts table after both detectors and the outage monitor concurrently upsert two revisions each.

    Revision 1 uses the data known at `as_of`, and revision 2 uses all rows. One writer simulates a crash before its
    commit and then retries.
    """
    out_dir, catalog = out_dir or new_scratch_folder(spark, "alerts"), read_catalog(
        spark, data_dir
    )
    actions = read_actions(spark, data_dir)
    cutoffs = {1: as_of, 2: None}
    series = {
        revision: materialize(metric_series(_filter_known_at(actions, cutoff)))
        for revision, cutoff in cutoffs.items()
    }

    def detect_outages(cutoff: datetime | None) -> DataFrame:
        monitor = OutageMonitor(
            spark, new_scratch_folder(spark, "outages"), defaults.FIRST_OUTAGE_CHECK
        )
        known_actions = _filter_known_at(actions, cutoff)
        monitor.catch_up(
            lambda *bounds: known_actions.filter(in_time_range("time", *bounds)),
            defaults.LAST_OUTAGE_CHECK,
        )
        alerts = notices_to_alerts(monitor.notices.read()).withColumn(
            "value", lit(None)
        )
        return alerts.filter(
            in_time_range("bucket", end=cutoff and bucket_start(cutoff))
        )

    def write_alerts(detector: str, revision: int) -> None:
        if detector in CHECKS:
            results = (
                CHECKS[detector]
                .backtest(series[revision], catalog)
                .withColumn("detector", lit(detector))
            )
            alerts = compose_alerts(results, catalog)
        else:
            alerts = detect_outages(cutoffs[revision])
        if (detector, revision) == ("rolling", 2):
            open_alert_table(spark, out_dir).prepare(alerts, revision)
        open_alert_table(spark, out_dir).upsert(alerts, revision)

    writers = [
        partial(write_alerts, detector, revision)
        for detector in (*CHECKS, "outage")
        for revision in cutoffs
    ]
    with ThreadPoolExecutor(len(writers)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(writer)) for writer in writers
        ]:
            future.result()
    revision_cols = (
        col(name).cast("int") for name in ("first_revision", "last_revision")
    )
    return (
        open_alert_table(spark, out_dir)
        .with_revisions()
        .select("detector", "metric", "bucket", "value", *revision_cols)
    )


def alert_change_feed(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = defaults.FEED_CUTOFFS,
    polls_after: Sequence[int] = (2, 4),
    out_dir: str | None = None,
) -> DataFrame:
    """Backtest at each of the `cutoffs` and return the changes consumed by polling after the runs in `polls_after`.

    The first poll simulates a crash before its commit and is then retried.
    """
    actions = read_actions(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    feed = AlertFeed(spark, out_dir or new_scratch_folder(spark, "feed"))
    consumer = ChangeFeedConsumer(feed, "on-call")
    for run_number, cutoff in enumerate(cutoffs, start=1):
        feed.record(
            run_number,
            seasonal.backtest(
                metric_series(_filter_known_at(actions, cutoff)), catalog
            ).filter("is_anomaly"),
        )
        if run_number == polls_after[0]:
            consumer.polls.draft(consumer.unread())
        if run_number in polls_after:
            consumer.poll()
    return consumer.taken()


def settings_history_replay(
    spark: SparkSession,
    data_dir: str,
    edits: Sequence[
        tuple[str, datetime, Mapping[str, float]]
    ] = defaults.SETTINGS_EDITS,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply `edits` to the settings history, then backtest both detectors with the settings in effect at each time."""
    history = SettingsHistory(spark, out_dir or new_scratch_folder(spark, "settings"))
    history.begin(read_catalog(spark, data_dir))
    monitored_metrics = history.metrics()
    for metric, effective_from, changes in edits:
        if metric in monitored_metrics:
            history.edit(metric, effective_from, **changes)
    return replay_settings(
        metric_series(read_actions(spark, data_dir)), history.periods()
    )


def action_retention(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (*defaults.LOAD_CUTOFFS, defaults.LAST_LOAD_AT),
    keep_days: int = MIN_RETENTION_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply a load and seal old dates at each of the `moments`; return the series with per-bucket retention status."""
    action_store = RetainedActions(
        spark, out_dir or new_scratch_folder(spark, "retention")
    )
    for (load, actions), as_of in zip(
        read_loads(spark, data_dir, moments[:-1]).items(), moments
    ):
        action_store.apply_load(load, actions)
        action_store.upkeep(as_of, keep_days)
    return action_store.account()


def audience_turnover(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = defaults.LOAD_CUTOFFS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each day's new, retained, returned and lapsed users, computed from incrementally built user sets."""
    store = AudienceStore(spark, out_dir or new_scratch_folder(spark, "audience"))
    for actions in read_loads(spark, data_dir, cutoffs).values():
        store.apply_load(actions)
    return store.turnover()
