"""Command-line interface with one subcommand per job. Use an external scheduler such as cron or CI to run them."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from pulseband.functions.clock import DAY, bucket_start, to_naive_utc, in_time_range
from pulseband.jobs.action_tables import ActionTables
from pulseband.jobs.alert_feed import AlertFeed, ChangeFeedConsumer
from pulseband.jobs.alert_history import AlertHistory
from pulseband.jobs.audience_store import AudienceStore
from pulseband.jobs.baselines import BaselineVersions
from pulseband.jobs.catch_up import ScheduledChecks
from pulseband.jobs.checks import (
    CHECKS,
    ActionSource,
    SeriesSource,
    open_alert_table,
    run_check,
    make_series_source,
)
from pulseband.jobs.landing_checks import IncrementalChecks
from pulseband.jobs.metric_store import MetricStore
from pulseband.jobs.outages import OutageMonitor
from pulseband.jobs.retention import MIN_RETENTION_DAYS, RetainedActions
from pulseband.jobs.settings_history import SETTING_CONSTRAINTS, SettingsHistory
from pulseband.jobs.sketch_store import SketchStore
from pulseband.operators import seasonal
from pulseband.plans import (
    alerts,
    backtests,
    checks,
    evaluation,
    learning,
    metrics,
    quality,
    streams,
    upkeep,
)
from pulseband.runtime import build_session
from pulseband.sources.catalog import build_default_catalog
from pulseband.sources.commits import CommitConflictError
from pulseband.sources.readers import read_actions, read_catalog, read_named_actions
from pulseband.sources.tables import save
from pulseband.streaming.alerts import (
    AlertTransitions,
    RenewingAlerts,
    RollingAlerts,
    SeasonalAlerts,
)
from pulseband.streaming.health import DeduplicatedFeed, Silences, UnmatchedLikes
from pulseband.streaming.inbox import BATCH_BYTES, Inbox
from pulseband.streaming.metrics import (
    ClosedBuckets,
    CountryMetrics,
    DailyUsers,
    DeliveryAudit,
    LineMetrics,
    SlidingHour,
)

QUERIES = {
    name: function
    for module in (
        metrics,
        checks,
        backtests,
        alerts,
        evaluation,
        quality,
        learning,
        streams,
        upkeep,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "closed-buckets": ClosedBuckets,
    "delivery-audit": DeliveryAudit,
    "country-metrics": CountryMetrics,
    "line-metrics": LineMetrics,
    "sliding-hour": SlidingHour,
    "daily-users": DailyUsers,
    "silences": Silences,
    "deduplicate-feed": DeduplicatedFeed,
    "unmatched-likes": UnmatchedLikes,
}
STREAMING_DETECTORS = {
    "seasonal": SeasonalAlerts,
    "renewing": RenewingAlerts,
    "rolling": RollingAlerts,
    "transitions": AlertTransitions,
}

_MAX_DISPLAY_ROWS = 50


def _moment(text: str) -> datetime:
    try:
        return to_naive_utc(
            datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
        )
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"'{text}' is neither 'now' nor a time like 2024-01-29T18:07"
        ) from None


def _duration(text: str) -> timedelta:
    if not (match := re.fullmatch(r"(\d+) ?(second|minute|hour|day)s?", text)):
        raise argparse.ArgumentTypeError(
            f"'{text}' is no duration like '90 seconds' or '36 hours'"
        )
    return timedelta(**{f"{match[2]}s": int(match[1])})


def _assignment(text: str) -> tuple[str, float]:
    if not (
        match := re.fullmatch(rf"({'|'.join(SETTING_CONSTRAINTS)})=(-?\d+\.?\d*)", text)
    ):
        raise argparse.ArgumentTypeError(
            f"'{text}' does not give a number to one of {', '.join(SETTING_CONSTRAINTS)}"
        )
    return match[1], float(match[2])


_OPTIONS = {
    "data": {"help": "folder with the input tables"},
    "out": {"help": "folder for the tables that are written"},
    "store": {"help": "folder of a metric store"},
    "estimated": {
        "action": "store_true",
        "help": "the store keeps sketches of users instead of exact tallies",
    },
    "tables": {
        "nargs": 2,
        "metavar": ("FEED", "MESSAGES"),
        "help": "the names of two catalog tables of actions",
    },
    "inbox": {"help": "folder in which new files land, one subfolder per table"},
    "archive": {
        "action": "store_true",
        "help": "move consumed files out of an inbox that no other job reads",
    },
    "sources": {
        "nargs": 2,
        "metavar": ("FEED", "MESSAGES"),
        "help": "two folders or tables in which files land",
    },
    "settings": {
        "help": "folder of a history of settings, to use in place of the catalog"
    },
    "metric": {"help": "the name of a metric"},
    "start": {
        "type": _moment,
        "help": "the time from which the new settings hold; it may lie in the past",
    },
    "set": {"type": _assignment, "nargs": "+", "metavar": "SETTING=VALUE"},
    "reader": {"help": "the name under which the cursor is kept"},
    "keep-days": {
        "type": int,
        "default": MIN_RETENTION_DAYS,
        "help": f"default and least: {MIN_RETENTION_DAYS}",
    },
    "chart-url": {"help": "the link to a metric's chart, with {metric} for its name"},
    "dashboard-url": {"help": "the link to the dashboard"},
    "as-of": {
        "type": _moment,
        "default": "now",
        "help": "the time of the run, in UTC (default: now)",
    },
    "detector": {
        "choices": list(CHECKS),
        "default": "seasonal",
        "help": "default: seasonal",
    },
    "first-due": {"type": _moment, "help": "when the first check was due"},
    "since": {"type": _moment, "help": "the first bucket to judge again"},
    "number": {
        "type": int,
        "help": "the number of the load; later loads have higher ones",
    },
    "received-from": {
        "type": _moment,
        "help": "take only rows received at or after this time",
    },
    "received-before": {
        "type": _moment,
        "help": "take only rows received before this time",
    },
    "first-date": {"type": date.fromisoformat},
    "last-date": {"type": date.fromisoformat},
    "every": {
        "type": _duration,
        "help": "keep running, with a batch this often ('1 minute'), instead of stopping",
    },
    "disorder": {
        "type": _duration,
        "default": "0 seconds",
        "help": "how far files may land out of arrival order",
    },
    "batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most of a table's backlog to take in one batch",
    },
    "at": {
        "type": _moment,
        "help": "the time of the query's check, or the end of its training data",
    },
    "save": {"help": "write the whole result as Parquet to this new folder"},
}


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(rows: DataFrame, output_path: str | None) -> None:
    if output_path:
        rows.write.parquet(output_path)
    else:
        _show(rows)


def _get_action_source(spark: SparkSession, args: argparse.Namespace) -> ActionSource:
    return (
        partial(read_named_actions, spark, args.tables)
        if args.tables
        else partial(read_actions, spark, args.data)
    )


def _open_store(
    spark: SparkSession, args: argparse.Namespace
) -> MetricStore | SketchStore:
    return (SketchStore if args.estimated else MetricStore)(spark, args.store)


def _get_series_source(spark: SparkSession, args: argparse.Namespace) -> SeriesSource:
    return (
        _open_store(spark, args).series
        if args.store
        else make_series_source(_get_action_source(spark, args))
    )


def _inbox(spark: SparkSession, args: argparse.Namespace) -> Inbox:
    return Inbox(spark, args.inbox, args.disorder, args.batch_bytes, args.archive)


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.settings:
        return SettingsHistory(spark, args.settings).catalog_at(args.as_of)
    return read_catalog(spark, args.data)


def _open_baselines(spark: SparkSession, args: argparse.Namespace) -> BaselineVersions:
    return BaselineVersions(spark, f"{args.out}/baselines")


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the metric catalog with default settings. An existing catalog is never overwritten."""
    build_default_catalog(spark, args.chart_url, args.dashboard_url).write.parquet(
        f"{args.data}/metric_catalog.parquet"
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the latest metric values for anomalies, and write alerts and chart data."""
    _show(
        run_check(
            args.name,
            _get_series_source(spark, args),
            _load_settings(spark, args),
            args.as_of,
            args.out,
        )
    )


def _check_landed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly landed files into a store under the output directory, and run a check against it."""
    _show(
        IncrementalChecks(spark, args.sources, args.out).run(
            _load_settings(spark, args), args.as_of, args.detector
        )
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all pending scheduled checks, write their chart data, and report total outages."""
    OutageMonitor(spark, args.out, args.first_due).catch_up(
        _get_action_source(spark, args), args.as_of
    )
    schedule = ScheduledChecks(spark, args.out, args.first_due, args.detector)
    source = _get_series_source(spark, args)
    if args.settings:
        num_checks = schedule.catch_up_by_history(
            source, SettingsHistory(spark, args.settings), args.as_of
        )
    else:
        num_checks = schedule.catch_up(
            source, read_catalog(spark, args.data), args.as_of
        )
    print(f"Performed {num_checks} check(s).")


def _baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored seasonal baseline."""
    start, end = seasonal.time_range(args.as_of)
    bands = seasonal.baseline(
        _get_series_source(spark, args)(start, end - DAY),
        _load_settings(spark, args),
        args.as_of,
    )
    save(bands, f"{args.out}/seasonal_baseline")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a baseline version, effective from the current bucket, for use by 'watch renewing'."""
    is_new = _open_baselines(spark, args).renew(
        _get_series_source(spark, args), _load_settings(spark, args), args.as_of
    )
    print(
        f"{'Published' if is_new else 'Kept'} the baseline valid from {bucket_start(args.as_of)}."
    )


def _retune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a metric's settings effective from a given time. The history is seeded from the data directory's catalog."""
    history = SettingsHistory(spark, args.settings)
    history.begin(read_catalog(spark, args.data))
    history.edit(args.metric, args.start, **dict(args.set))
    periods = history.periods()
    _show(
        periods.filter(periods.metric == args.metric)
        .orderBy("valid_from")
        .select("valid_from", *SETTING_CONSTRAINTS)
    )


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the current alerts, newest first."""
    _write_or_show(
        open_alert_table(spark, args.out).read().orderBy("bucket", ascending=False),
        args.save,
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the alerts raised, revised or withdrawn since the named consumer's last poll."""
    feed = AlertFeed(spark, f"{args.out}/alert_feed", ["detector", "metric"])
    feed.follow(open_alert_table(spark, args.out))
    _write_or_show(
        ChangeFeedConsumer(feed, args.reader).poll().orderBy("change_number"), args.save
    )


def _rejudge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-evaluate past buckets, and confirm, withdraw or add seasonal alerts in the alert history."""
    history = AlertHistory(spark, args.out)
    seasonal_alerts = (
        open_alert_table(spark, args.out).read().filter("detector = 'seasonal'")
    )
    history.record(seasonal_alerts.selectExpr("*", "true AS is_anomaly"))
    start, _ = seasonal.time_range(args.since)
    series = _get_series_source(spark, args)(start, bucket_start(args.as_of))
    verdicts = seasonal.backtest(series, read_catalog(spark, args.data), uplifted=True)
    history.rejudge(verdicts.filter(in_time_range("bucket", args.since)))
    _show(history.table.read().groupBy("status").count())


def _read_received_actions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    actions = (
        read_named_actions(spark, args.tables)
        if args.tables
        else read_actions(spark, args.data)
    )
    return actions.filter(
        in_time_range("received_at", args.received_from, args.received_before)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge actions received in a time range into a metric store. Exact stores replace any load with the same number."""
    _open_store(spark, args).apply_load(
        args.number, _read_received_actions(spark, args)
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a load from a metric store."""
    MetricStore(spark, args.store).withdraw_load(args.number)


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load actions received in a time range into two date-partitioned catalog tables."""
    actions = read_actions(spark, args.data).filter(
        in_time_range("received_at", args.received_from, args.received_before)
    )
    ActionTables(spark, args.tables, args.out).apply_load(args.number, actions)


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load actions received in a time range into raw tables, then finalize and expire dates the checks no longer need."""
    retained_actions = RetainedActions(spark, f"{args.out}/retained")
    retained_actions.apply_load(args.number, _read_received_actions(spark, args))
    for folder in retained_actions.upkeep(args.as_of, args.keep_days):
        print(f"Expired: {folder}")


def _audience(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge actions received in a time range into the stored user sets, and report daily user turnover, newest first."""
    store = AudienceStore(spark, f"{args.out}/audience")
    store.apply_load(_read_received_actions(spark, args))
    _write_or_show(
        store.turnover().orderBy("day", "source", ascending=False), args.save
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of dates in a metric store."""
    start, end = (
        datetime.fromordinal(day.toordinal())
        for day in (args.first_date, args.last_date + DAY)
    )
    actions = _get_action_source(spark, args)(start, end).filter(
        in_time_range("received_at", end=args.received_before)
    )
    MetricStore(spark, args.store).backfill(actions, args.first_date, args.last_date)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw JSON lines into typed tables, and quarantine invalid records."""
    _show(
        checks.ingest_action_lines(spark, args.data, args.out).groupBy("status").count()
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that maintains a table from an inbox."""
    STREAMS[args.name](_inbox(spark, args), args.out).run(args.every)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming detector on an inbox. Run 'baseline' first for 'seasonal', or 'publish' first for 'renewing'."""
    inputs = [read_catalog(spark, args.data)]
    if args.name == "seasonal":
        inputs.append(spark.read.parquet(f"{args.out}/seasonal_baseline"))
    if args.name == "renewing":
        inputs.append(_open_baselines(spark, args))
    STREAMING_DETECTORS[args.name](_inbox(spark, args), args.out, *inputs).run(
        args.every
    )


def _tick(spark: SparkSession, args: argparse.Namespace) -> None:
    """Advance an inbox's clock to signal to its streams that all data received before the given time has landed."""
    Inbox(spark, args.inbox).advance_clock(args.received_before)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query."""
    query, time_kwargs = QUERIES[args.name], {}
    if args.at:
        time_kwargs = {
            name: args.at
            for name in ("as_of", "train_until")
            if name in inspect.signature(query).parameters
        }
        if not time_kwargs:
            raise ValueError(f"{args.name} covers all of history and takes no --at.")
    _write_or_show(query(spark, args.data, **time_kwargs), args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulseband", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        required: str,
        optional: str = "",
        names: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for option in required.split():
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for choice in option.split("|"):
                exclusive_group.add_argument(f"--{choice}", **_OPTIONS[choice])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    add_command("catalog", _catalog, "data chart-url dashboard-url")
    add_command(
        "check",
        _check,
        "data out",
        "as-of store estimated tables settings",
        names=list(CHECKS),
    )
    add_command(
        "check-landed", _check_landed, "data|settings sources out", "detector as-of"
    )
    add_command(
        "catch-up",
        _catch_up,
        "data out first-due",
        "detector as-of store estimated tables settings",
    )
    add_command("alerts", _alerts, "out", "save")
    add_command("changes", _changes, "out reader", "save")
    add_command(
        "baseline", _baseline, "data out", "as-of store estimated tables settings"
    )
    add_command(
        "publish", _publish, "data out", "as-of store estimated tables settings"
    )
    add_command("retune", _retune, "data settings metric start set")
    add_command("rejudge", _rejudge, "data out since", "as-of store estimated tables")
    add_command(
        "load",
        _load,
        "data|tables store number",
        "received-from received-before estimated",
    )
    add_command("withdraw", _withdraw, "store number")
    add_command(
        "load-tables",
        _load_tables,
        "data out tables number",
        "received-from received-before",
    )
    add_command(
        "backfill",
        _backfill,
        "data|tables store first-date last-date",
        "received-before",
    )
    add_command(
        "retain",
        _retain,
        "data|tables out number",
        "received-from received-before as-of keep-days",
    )
    add_command(
        "audience", _audience, "data|tables out", "received-from received-before save"
    )
    add_command("ingest", _ingest, "data out")
    add_command(
        "stream",
        _stream,
        "inbox out",
        "every disorder batch-bytes archive",
        names=list(STREAMS),
    )
    add_command(
        "watch",
        _watch,
        "inbox data out",
        "every disorder batch-bytes archive",
        names=list(STREAMING_DETECTORS),
    )
    add_command("tick", _tick, "inbox received-before")
    add_command("query", _query, "data", "at save", names=sorted(QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (
        ValueError,
        CommitConflictError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        raise SystemExit(f"pulseband: {error}") from error
