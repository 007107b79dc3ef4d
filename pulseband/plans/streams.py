"""Queries that replay the stored tables through a streaming job, with restarts, and return its output table."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulseband.jobs.baselines import BaselineVersions
from pulseband.operators.versions import build_daily_baselines
from pulseband.plans.checks import seasonal_baseline
from pulseband.plans.defaults import (
    AS_OF,
    FIRST_BASELINE,
    HELD_UP_DELIVERIES,
    LAST_BASELINE,
)
from pulseband.runtime import new_scratch_folder
from pulseband.sources.deliveries import delivery_by_arrival_date
from pulseband.sources.readers import read_actions, read_catalog
from pulseband.streaming.alerts import (
    AlertTransitions,
    RenewingAlerts,
    RollingAlerts,
    SeasonalAlerts,
)
from pulseband.streaming.health import DeduplicatedFeed, Silences, UnmatchedLikes
from pulseband.streaming.metrics import (
    ClosedBuckets,
    CountryMetrics,
    DailyUsers,
    DeliveryAudit,
    LineMetrics,
    SlidingHour,
)
from pulseband.streaming.replay import replay


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric series for actions that arrived before their bucket closed."""
    return replay(spark, data_dir, ClosedBuckets)


def stream_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    disorder: timedelta = timedelta(hours=36),
    held_up: Mapping[str, str] = HELD_UP_DELIVERIES,
) -> DataFrame:
    """Report what is counted or excluded, given `disorder` allowed lateness, when `held_up` deliveries arrive late."""
    landing_order = partial(
        sorted, key=lambda day: (held_up.get(day, day), day in held_up)
    )
    return replay(
        spark,
        data_dir,
        DeliveryAudit,
        delivery=delivery_by_arrival_date(),
        landing_order=landing_order,
        disorder=disorder,
    )


def stream_slice_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric series per country, updated with every late action."""
    return replay(spark, data_dir, CountryMetrics)


def stream_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric series for the valid, deduplicated raw lines."""
    return replay(spark, data_dir, LineMetrics)


def stream_sliding_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, likes and click-through rate per platform over a one-hour sliding window."""
    return replay(spark, data_dir, SlidingHour)


def stream_approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct user counts per source, country and date."""
    return replay(spark, data_dir, DailyUsers)


def stream_seasonal_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the closed buckets that fall outside the baseline stored for `as_of`."""
    catalog = read_catalog(spark, data_dir)
    baseline = seasonal_baseline(spark, data_dir, as_of)
    return replay(
        spark, data_dir, partial(SeasonalAlerts, catalog=catalog, baseline=baseline)
    )


def stream_baseline_renewal(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_BASELINE,
    last: date = LAST_BASELINE,
) -> DataFrame:
    """Return the alert job's results when a new baseline is published on each date from `first` to `last`."""
    catalog = read_catalog(spark, data_dir)
    baselines = BaselineVersions(spark, new_scratch_folder(spark, "baselines"))
    draft = baselines.prepare(
        build_daily_baselines(read_actions(spark, data_dir), catalog, first, last)
    )
    unpublished = [
        datetime.fromordinal(day)
        for day in range(first.toordinal(), last.toordinal() + 1)
    ]

    def publish_due_baselines(pending_dates: set[str]) -> None:
        while unpublished and all(
            unpublished[0].date().isoformat() < day for day in pending_dates
        ):
            baselines.publish(draft, unpublished.pop(0))

    job_factory = partial(RenewingAlerts, catalog=catalog, baselines=baselines)
    return replay(
        spark,
        data_dir,
        job_factory,
        delivery=delivery_by_arrival_date(),
        archive=True,
        meanwhile=publish_due_baselines,
    )


def stream_rolling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed buckets that the rolling detector flags as anomalous."""
    return replay(
        spark, data_dir, partial(RollingAlerts, catalog=read_catalog(spark, data_dir))
    )


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each metric's alert started and stopped firing."""
    return replay(
        spark,
        data_dir,
        partial(AlertTransitions, catalog=read_catalog(spark, data_dir)),
    )


def stream_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of inactivity for each platform and country."""
    return replay(spark, data_dir, Silences)


def stream_deduplicate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each action."""
    return replay(spark, data_dir, DeduplicatedFeed)


def stream_unmatched_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes per bucket, and how many of them have no preceding view."""
    return replay(spark, data_dir, UnmatchedLikes)
