"""Outage notices for sources that stop sending data. Checks are clock-driven, so they fire even if no rows arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    when,
)

from pulseband.functions.clock import (
    BUCKET,
    DAY,
    SLOTS_PER_DAY,
    at,
    bucket_start,
    dates_between,
    datetime_to_epoch_seconds,
    in_time_range,
)
from pulseband.functions.text import escape_markdown
from pulseband.jobs.checks import ActionSource, open_alert_table
from pulseband.jobs.schedule import CheckBatch, Schedule
from pulseband.operators.seasonal import HISTORY_DAYS
from pulseband.operators.series import with_bucket
from pulseband.runtime import materialize
from pulseband.sources.tables import KeyedTable

CHECKS_PER_LOT = 31 * SLOTS_PER_DAY

# An empty bucket opens an outage only if its time of day was live on at least this many of the preceding days.
MIN_LIVE_DAYS = 5

# Placeholders: source, first empty bucket, outage status.
NOTICE_TEMPLATE = "__Outage__ of *%s*: no actions since *%s*\n%s"

_LIVE_BUCKET_SCHEMA = "source string, bucket timestamp_ntz"
_NOTICE_SCHEMA = "source string, first_bucket timestamp_ntz, raised_at timestamp_ntz, resolved_at timestamp_ntz"


def notices_to_alerts(notices: DataFrame) -> DataFrame:
    """Convert outage notices to alert rows, with the affected source in the `metric` column."""
    start_text, end_text = (
        escape_markdown(col(name).cast("string"))
        for name in ("first_bucket", "resolved_at")
    )
    status = coalesce(
        concat(lit("Resolved at *"), end_text, lit("*")), lit("Still silent")
    )
    text_columns = {
        "bucket_text": start_text,
        "message": format_string(NOTICE_TEMPLATE, "source", start_text, status),
    }
    key_exprs = "'outage' AS detector", "source AS metric", "first_bucket AS bucket"
    null_band_exprs = (
        "double(NULL) AS lower_bound",
        "double(NULL) AS upper_bound",
        "bigint(NULL) AS deviation_pct",
    )
    value_exprs = "0D AS value", "'0' AS value_text", "'n/a' AS deviation_text"
    return notices.withColumns(text_columns).selectExpr(
        *key_exprs, *null_band_exprs, *value_exprs, *text_columns
    )


class OutageMonitor(Schedule):
    """Checks every 15 minutes from `first_due` onward whether each source's last complete bucket is *live*.

    A bucket is live if any of its rows was received before the check was due. A notice opens when a bucket is not live
    at a time of day that usually is, and resolves at the next live bucket. Each notice is also written as an alert
    with detector 'outage'. Live buckets are persisted, so a check reads only its own 15 minutes of actions.
    """

    def __init__(self, spark: SparkSession, out_dir: str, first_due: datetime):
        super().__init__(spark, out_dir, "outage", first_due)
        self.notices = KeyedTable(
            spark,
            f"{out_dir}/outages",
            _NOTICE_SCHEMA,
            "first_bucket",
            ["source", "first_bucket"],
        )
        self.alerts = open_alert_table(spark, out_dir)
        self._live = KeyedTable(
            spark,
            f"{out_dir}/live_buckets",
            _LIVE_BUCKET_SCHEMA,
            "bucket",
            ["source", "bucket"],
        )
        self._due_after = self.first_due - bucket_start(self.first_due) + BUCKET

    def catch_up(self, actions: ActionSource, clock: datetime) -> int:
        """Run all pending checks, oldest first, and return how many ran."""
        return self._work_off(
            clock, CHECKS_PER_LOT, lambda batch: self._perform(batch, actions)
        )

    def _perform(self, batch: CheckBatch, actions: ActionSource) -> None:
        start = batch.first - self._due_after
        end = bucket_start(batch.last)
        history_start = start - HISTORY_DAYS * DAY
        due_time = col("bucket") + self._due_after
        new_actions = with_bucket(
            actions(history_start if batch.first == self.first_due else start, end)
        )
        self._live.upsert(
            new_actions.filter(col("received_at") < due_time)
            .select("source", "bucket")
            .distinct()
        )

        checks = (
            self._live.read(dates_between(history_start, end))
            .withColumn("back", expr(f"explode(sequence(0, {HISTORY_DAYS}))"))
            .groupBy("source", expr("bucket + make_dt_interval(back) AS bucket"))
            .agg(expr("min(back) = 0 AS live"), expr("count(*) AS days"))
            .filter(
                in_time_range("bucket", start, end)
                & expr(f"live OR days >= {MIN_LIVE_DAYS}")
            )
        )
        was_open = (col("raised_at") < at(batch.first)) & (
            isnull("resolved_at") | in_time_range("resolved_at", batch.first)
        )
        open_notices = (
            self.notices.read()
            .filter(was_open)
            .selectExpr("source", "first_bucket", "false")
        )
        preceding_window = (
            Window.partitionBy("source")
            .orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        outage_groups = (
            checks.drop("days")
            .union(open_notices)
            .withColumn("silence", count_if("live").over(preceding_window))
        )
        notices = outage_groups.groupBy("source", "silence").agg(
            F.min(when(~col("live"), col("bucket"))).alias("first_bucket"),
            F.min(due_time).alias("raised_at"),
            F.max(when(col("live"), due_time)).alias("resolved_at"),
        )
        notices = materialize(notices.filter("first_bucket IS NOT NULL"))
        self.notices.upsert(notices)
        self.alerts.upsert(
            notices_to_alerts(notices), datetime_to_epoch_seconds(batch.last)
        )
