"""Streaming metrics, either appended once final or upserted as late actions arrive."""

from abc import abstractmethod
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pulseband.functions.clock import (
    BUCKET,
    CHECK_DELAY,
    DAY,
    arrived_within,
    epoch_seconds,
)
from pulseband.functions.exact import percent
from pulseband.jobs.ingest import LineTables
from pulseband.jobs.metric_store import MetricStore
from pulseband.operators.series import (
    count_actions,
    with_bucket,
    fill_unknown,
    metric_series,
    sum_counts,
    unpivot_to_series,
)
from pulseband.operators.sketches import estimated_users
from pulseband.operators.user_sets import (
    USER_WORD_INDEX_SQL,
    bitmap_cardinality,
    bitmap_union_agg,
    user_bitmap_agg,
)
from pulseband.runtime import union_all
from pulseband.sources.folders import Folder
from pulseband.sources.tables import KeyedTable
from pulseband.streaming.inbox import Inbox
from pulseband.streaming.intake import (
    AdmissionPolicy,
    StatefulIntake,
    ClosingWindows,
    window_start,
)
from pulseband.streaming.job import LateDataFilteringJob, StreamJob, WatermarkedJob

SERIES_SCHEMA = "metric string, bucket timestamp_ntz, value double"

# Allowed lateness for the jobs that run in update mode.
MAX_DELAY = timedelta(hours=24)


def _merge_bitmap_words(digests: DataFrame) -> DataFrame:
    return digests.groupBy("source", "time", "word").agg(
        bitmap_union_agg(), expr("sum(rows) AS rows"), *sum_counts()
    )


def aggregate_closed_buckets(windows: ClosingWindows) -> DataFrame:
    """Aggregate row counts, distinct users and action counts per source and bucket."""
    aggs = (
        expr("sum(rows) AS counted_rows"),
        bitmap_cardinality().alias("users"),
        *sum_counts(),
    )
    return (
        _merge_bitmap_words(windows.digests)
        .groupBy("source", col("time").alias("bucket"))
        .agg(*aggs)
    )


def build_closed_bucket_series(windows: ClosingWindows) -> DataFrame:
    """Unpivot the output of `aggregate_closed_buckets` into a metric series."""
    return unpivot_to_series(aggregate_closed_buckets(windows))


class ClosedBucketJob(LateDataFilteringJob):
    """Processes each bucket when it closes, seven minutes after its end, using the actions received before then.

    The state of an open bucket is just its counts and a user bitmap, which the intake carries across batches.
    """

    @abstractmethod
    def close(self, windows: ClosingWindows) -> None:
        """Process the buckets that have closed. After a failure this is retried with the same windows."""

    def admission(self) -> AdmissionPolicy:
        event_seconds = epoch_seconds("time")
        closes_at = (
            event_seconds
            - pmod(event_seconds, lit(BUCKET.seconds))
            + (BUCKET + CHECK_DELAY).seconds
        )
        on_time = epoch_seconds("received_at") < closes_at
        totals = [user_bitmap_agg(), *count_actions()]
        return AdmissionPolicy(
            on_time,
            BUCKET,
            CHECK_DELAY,
            totals=totals,
            derived={"word": USER_WORD_INDEX_SQL},
        )

    @cached_property
    def intake(self) -> StatefulIntake:
        args = self.inbox, self.tables, self.admission(), self.out_dir, self.side_table
        return StatefulIntake(*args, merge=_merge_bitmap_words, close=self.close)

    def define(self) -> dict[str, DataStreamWriter]:
        """Return no writers, as the intake runs the job's only stream."""
        return {}

    def _append(self, table: str, windows: ClosingWindows, df: DataFrame) -> DataFrame:
        """Append the rows for the closed windows to a table, atomically and idempotently, and read them back."""
        out_folder = Folder(self.spark, self.out_dir)
        partition = f"{table}/batch={windows.number}"
        if not out_folder.has(partition):
            df.write.mode("overwrite").parquet(f"{self.out_dir}/drafts/{table}")
            out_folder.rename(f"drafts/{table}", partition)
        return self._appended(partition, df.schema)

    def _appended(self, table: str, schema: StructType | str) -> DataFrame:
        folder = Folder(self.spark, f"{self.out_dir}/{table}")
        return self.spark.read.schema(schema).parquet(
            folder.path, recursiveFileLookup=True
        )


class ClosedBuckets(ClosedBucketJob):
    """Appends each closed bucket to `series`, and actions that missed their bucket's cutoff to `late_actions`."""

    side_table = "late_actions"

    def close(self, windows: ClosingWindows) -> None:
        self._append("series", windows, build_closed_bucket_series(windows))

    def result(self) -> DataFrame:
        return self._appended("series", SERIES_SCHEMA)


class RowReconciliationError(RuntimeError):
    """Raised when the number of rows a stream has read differs from the number it can account for."""


class DeliveryAudit(ClosedBucketJob):
    """Appends row and user counts per closed bucket to `bucket_counts`, and rejected rows to `uncounted_actions`."""

    side_table = "uncounted_actions"

    def close(self, windows: ClosingWindows) -> None:
        self._append("bucket_counts", windows, aggregate_closed_buckets(windows))

    def result(self) -> DataFrame:
        """Return each bucket's row counts by outcome. Raises unless every row read is counted, rejected or pending."""
        schema = (
            "source string, bucket timestamp_ntz, counted_rows bigint, users bigint"
        )
        counts_df = self._appended("bucket_counts", schema)
        rejected_df = self.intake.set_aside()
        rows_read = self.intake.rows_read()
        (counted_rows,) = counts_df.selectExpr("ifnull(sum(counted_rows), 0)").first()
        (pending_rows,) = (
            self.intake.waiting().selectExpr("ifnull(sum(rows), 0)").first()
        )
        rows_by_status = {
            "counted": counted_rows,
            "set aside": rejected_df.count(),
            "waiting": pending_rows,
        }
        if sum(rows_by_status.values()) != rows_read:
            raise RowReconciliationError(
                f"Of {rows_read} rows read, these can be shown: {rows_by_status}"
            )
        reason_counts = [
            expr(f"count_if(reason = '{reason}') AS {reason}_rows")
            for reason in ("late", "overtaken")
        ]
        counted, users = (
            expr(f"ifnull(sum({name}), 0) AS {name}")
            for name in ("counted_rows", "users")
        )
        return (
            union_all([counts_df, with_bucket(rejected_df)])
            .groupBy("source", "bucket")
            .agg(counted, *reason_counts, users)
        )


class CountryMetrics(StreamJob):
    """Maintains exact values of the six metrics per country, with no limit on lateness.

    With unbounded lateness Spark could never evict state, so each batch is instead loaded into a `MetricStore`,
    which keeps the history in files and reads back only the buckets that the batch affects.
    """

    waits_for_watermark = False

    def __init__(self, inbox: Inbox, out_dir: str):
        super().__init__(inbox, out_dir)
        self.store = MetricStore(self.spark, f"{out_dir}/country_metrics", ["country"])

    def define(self) -> dict[str, DataStreamWriter]:
        return {
            "country_metrics": self.inbox.actions(self.tables).writeStream.foreachBatch(
                self._load
            )
        }

    def _load(self, actions: DataFrame, batch_id: int) -> None:
        self.store.apply_load(batch_id, actions)

    def result(self) -> DataFrame:
        return self.store.table.read().select("country", "metric", "bucket", "value")


class LineMetrics(StreamJob):
    """Validates, deduplicates and stores raw lines, then recomputes the buckets that each batch affects."""

    tables = ("action_lines",)
    waits_for_watermark = False

    def __init__(self, inbox: Inbox, out_dir: str):
        super().__init__(inbox, out_dir)
        self.lines = LineTables(self.spark, out_dir)
        self.series = KeyedTable(
            self.spark,
            f"{out_dir}/line_metrics",
            SERIES_SCHEMA,
            "bucket",
            ["metric", "bucket"],
        )

    def define(self) -> dict[str, DataStreamWriter]:
        return {
            "line_metrics": self.inbox.stream("action_lines").writeStream.foreachBatch(
                self._take_in
            )
        }

    def _take_in(self, lines: DataFrame, batch_id: int) -> None:
        affected_steps = self.series.steps_of(
            self.lines.ingest(lines).selectExpr("action_time AS bucket")
        )
        self.series.upsert(metric_series(self.lines.actions(affected_steps)))

    def result(self) -> DataFrame:
        return self.series.read()


class _UpdateModeAggregate(WatermarkedJob):
    """An aggregate in update mode: after each batch, the rows that changed are upserted into `table`."""

    waits_for_watermark = False
    table: KeyedTable

    def _upserting(self, updates_df: DataFrame) -> DataStreamWriter:
        return updates_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class SlidingHour(_UpdateModeAggregate):
    """Computes views, likes and click-through rate per platform over one-hour windows sliding every 15 minutes."""

    tables = ("feed_actions",)
    side_table = "sliding_hour_set_aside"

    def __init__(self, inbox: Inbox, out_dir: str):
        super().__init__(inbox, out_dir)
        schema = "os string, window_start timestamp_ntz, views bigint, likes bigint, ctr double"
        self.table = KeyedTable(
            self.spark,
            f"{out_dir}/sliding_hour",
            schema,
            "window_start",
            ["os", "window_start"],
        )

    def admission(self) -> AdmissionPolicy:
        return AdmissionPolicy(
            arrived_within(MAX_DELAY),
            BUCKET,
            MAX_DELAY,
            ["os"],
            count_actions(["views", "likes"]),
        )

    def define(self) -> dict[str, DataStreamWriter]:
        windowed_df = (
            fill_unknown(self.intake.admitted(), ["os"])
            .groupBy("os", window("event_time", "1 hour", "15 minutes"))
            .agg(expr("sum(views) AS views"), expr("sum(likes) AS likes"))
            .withColumns(
                {"window_start": window_start(), "ctr": percent("likes", "views")}
            )
        )
        return {"sliding_hour": self._upserting(windowed_df)}


class DailyUsers(_UpdateModeAggregate):
    """Estimates distinct users per source, country and date. The state is one bounded-size sketch per group."""

    side_table = "daily_users_set_aside"

    def __init__(self, inbox: Inbox, out_dir: str):
        super().__init__(inbox, out_dir)
        schema = "source string, country string, activity_date date, users bigint"
        key_columns = ["source", "country", "activity_date"]
        self.table = KeyedTable(
            self.spark, f"{out_dir}/daily_users", schema, "activity_date", key_columns
        )

    def admission(self) -> AdmissionPolicy:
        return AdmissionPolicy(
            arrived_within(MAX_DELAY), DAY, MAX_DELAY, ["country", "user_id"], totals=()
        )

    def define(self) -> dict[str, DataStreamWriter]:
        daily_df = (
            fill_unknown(self.intake.admitted("user_id IS NOT NULL"), ["country"])
            .groupBy("source", "country", window("event_time", "1 day"))
            .agg(estimated_users().alias("users"))
            .withColumn("activity_date", window_start().cast("date"))
        )
        return {"daily_users": self._upserting(daily_df)}
