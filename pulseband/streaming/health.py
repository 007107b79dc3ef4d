"""Streaming data quality checks on event logging: silent clients, duplicate events and missing views."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    lead,
    sequence,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from pulseband.fingerprints import flag_possible_duplicates
from pulseband.functions.clock import (
    BUCKET,
    HOUR,
    arrived_within,
    epoch_days,
    epoch_seconds,
)
from pulseband.operators.quality import ACTION_KEY_COLUMNS
from pulseband.operators.series import with_bucket, fill_unknown
from pulseband.operators.timeline import get_latest_records
from pulseband.runtime import cached_on_disk, union_all
from pulseband.sources.schemas import SCHEMAS
from pulseband.sources.tables import KeyedTable, LoadPartitionedTable
from pulseband.streaming.inbox import Inbox
from pulseband.streaming.intake import AdmissionPolicy, StatefulIntake, ClosingWindows
from pulseband.streaming.job import (
    BatchStateStore,
    LateDataFilteringJob,
    WatermarkedJob,
)
from pulseband.streaming.metrics import MAX_DELAY


class Silences(WatermarkedJob):
    """Records when a platform in a country sends no events for 30 minutes, and when it resumes.

    Only on-time rows count as activity. A reportable gap is always longer than a bucket, so the stream is
    pre-aggregated to the first and last event time per bucket.
    """

    LIVE_DELAY = timedelta(minutes=5)
    MIN_SILENCE = timedelta(minutes=30)
    SERIES = ("source", "os", "country")

    side_table = "silences_set_aside"

    def __init__(self, inbox: Inbox, out_dir: str):
        super().__init__(inbox, out_dir)
        schema = "source string, os string, country string, silent_from timestamp_ntz, resumed_at timestamp_ntz"
        key_columns = [*self.SERIES, "silent_from"]
        self.silences = KeyedTable(
            self.spark, f"{out_dir}/silences", schema, "silent_from", key_columns
        )
        self._last_heard = BatchStateStore(self.spark, f"{out_dir}/state/last_heard")

    def admission(self) -> AdmissionPolicy:
        non_future_time = "if(received_at >= time, time, NULL)"
        time_bounds = [
            expr(f"min({non_future_time}) AS first_time"),
            expr(f"max({non_future_time}) AS last_time"),
        ]
        return AdmissionPolicy(
            arrived_within(self.LIVE_DELAY),
            BUCKET,
            self.LIVE_DELAY,
            ["os", "country"],
            time_bounds,
        )

    def define(self) -> dict[str, DataStreamWriter]:
        activity_df = (
            fill_unknown(
                self.intake.admitted("first_time IS NOT NULL"), ["os", "country"]
            )
            .groupBy(*self.SERIES, window("event_time", "15 minutes"))
            .agg(
                expr("min(first_time) AS first_time"),
                expr("max(last_time) AS last_time"),
            )
            .drop("window")
        )
        return {"silences": activity_df.writeStream.foreachBatch(self._record)}

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_df = self._last_heard.extend(
            batch_id,
            batch_df,
            lambda df: get_latest_records(df, self.SERIES, by="last_time"),
        )
        max_event_time = activity_df.selectExpr("max(last_time)").scalar()
        previous_max_event_time = (
            activity_df.filter("NOT fresh").selectExpr("max(last_time)").scalar()
        )
        timeout_at = col("last_time") + self.MIN_SILENCE
        already_open = expr("resumed_at IS NULL AND NOT fresh") & (
            timeout_at <= previous_max_event_time
        )
        resumed_at = lead("first_time").over(
            Window.partitionBy(*self.SERIES).orderBy("last_time")
        )
        gaps_df = activity_df.withColumns(
            {"silent_from": col("last_time"), "resumed_at": resumed_at}
        )
        self.silences.upsert(
            gaps_df.filter(
                (timeout_at <= coalesce("resumed_at", max_event_time)) & ~already_open
            )
        )

    def result(self) -> DataFrame:
        return self.silences.read()


class DeduplicatedFeed(WatermarkedJob):
    """Appends the first occurrence of each feed action to `clean_feed`. Rows too late to deduplicate go to `set_aside`.

    A state store would hold every action of a backlog in a fixed number of partitions. The output table serves as
    the state instead: each batch is deduplicated against what earlier batches wrote to the same buckets.
    """

    tables = ("feed_actions",)
    side_table = "set_aside"
    waits_for_watermark = False

    def __init__(self, inbox: Inbox, out_dir: str):
        super().__init__(inbox, out_dir)
        schema = SCHEMAS["feed_actions"].toDDL()
        self.clean = LoadPartitionedTable(
            self.spark, f"{out_dir}/clean_feed", schema, "time", gathers_dates=False
        )

    def admission(self) -> AdmissionPolicy:
        return AdmissionPolicy(
            arrived_within(MAX_DELAY), BUCKET, MAX_DELAY, SCHEMAS["feed_actions"].names
        )

    def define(self) -> dict[str, DataStreamWriter]:
        return {
            "clean_feed": self.intake.admitted(
                watermarked=False
            ).writeStream.foreachBatch(self._take)
        }

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache and deduplicate a micro-batch. Uncached, Spark would re-read and decode all columns on each use."""
        with cached_on_disk(batch_df.select(SCHEMAS["feed_actions"].names)) as actions:
            self._keep_first_copies(actions, batch_id)

    def _keep_first_copies(self, actions: DataFrame, batch_id: int) -> None:
        key_columns = [name for name in ACTION_KEY_COLUMNS if name != "source"]
        # A retried batch must not be deduplicated against its own earlier output.
        existing_df = self.clean.read_alongside(actions).filter(
            col("load") != str(batch_id)
        )
        flagged_df = flag_possible_duplicates(
            union_all([actions.select(*key_columns, "received_at"), existing_df]),
            key_columns,
        )
        candidate_groups = flagged_df.filter("maybe_repeated").groupBy(key_columns)
        deduplicated_df = candidate_groups.agg(
            expr("min(received_at) AS received_at"), expr("count(load) = 0 AS is_new")
        )
        self.clean.put(
            batch_id,
            union_all(
                [
                    flagged_df.filter("NOT maybe_repeated AND load IS NULL"),
                    deduplicated_df.filter("is_new"),
                ]
            ),
        )

    def result(self) -> DataFrame:
        return self.clean.read().drop("load")


class UnmatchedLikes(LateDataFilteringJob):
    """Counts, per bucket, the likes with no view of the same post by the same user in the preceding 30 minutes.

    Joining likes to views would cause a many-to-many row explosion for a shared account on a popular post. Instead,
    views are aggregated to the first and last per 30-minute tumbling window. A like is matched if its own window
    has a view at or before it, or if the last view of the previous window is recent enough.

    The intake carries open windows across batches. Unlike a state store it has no fixed number of partitions,
    so parallelism scales with the size of the windows being closed.
    """

    MATCH_WINDOW = timedelta(minutes=30)

    tables = ("feed_actions",)
    side_table = "unmatched_likes_set_aside"

    def __init__(self, inbox: Inbox, out_dir: str):
        super().__init__(inbox, out_dir)
        schema = "bucket timestamp_ntz, likes bigint, unmatched bigint"
        self.counts = LoadPartitionedTable(
            self.spark, f"{out_dir}/unmatched_likes", schema, "bucket"
        )
        self._views = BatchStateStore(self.spark, f"{out_dir}/state/last_views")

    def admission(self) -> AdmissionPolicy:
        return AdmissionPolicy(
            arrived_within(HOUR),
            self.MATCH_WINDOW,
            HOUR,
            ["user_id", "post_id", "action"],
        )

    @cached_property
    def intake(self) -> StatefulIntake:
        args = self.inbox, self.tables, self.admission(), self.out_dir, self.side_table
        return StatefulIntake(*args, merge=self._usable, close=self._count)

    def define(self) -> dict[str, DataStreamWriter]:
        """Define no additional streaming queries; this job only runs the intake's."""
        return {}

    @staticmethod
    def _usable(df: DataFrame) -> DataFrame:
        return df.filter(
            "action IN ('view', 'like') AND user_id IS NOT NULL AND post_id IS NOT NULL"
        )

    def _count(self, closing: ClosingWindows) -> None:
        closed_df = self._usable(closing.digests)
        window_index = floor(epoch_seconds("time") / self.MATCH_WINDOW.seconds)
        last_views_df = self._usable(closing.last_digests).filter("action = 'view'")
        views_df = self._views.extend(
            closing.number,
            last_views_df,
            lambda df: df.filter(window_index == closing.first - 1),
        )
        aggregated_df = (
            union_all([closed_df, views_df.filter("NOT fresh")])
            .groupBy(
                "user_id",
                "post_id",
                window_index,
                expr("if(action = 'like', time, NULL) AS liked_at"),
            )
            .agg(
                expr("min(time) AS time"),
                expr("max(time) AS last_time"),
                expr("count(*) AS copies"),
            )
            .withColumn(
                "matches_until",
                when(isnull("liked_at"), col("last_time") + self.MATCH_WINDOW),
            )
        )
        # Each day is sorted separately, so views whose match window crosses midnight are copied into the next day.
        days = explode(
            sequence(epoch_days("time"), epoch_days("ifnull(matches_until, time)"))
        )
        running_window = Window.partitionBy("user_id", "post_id", "day").orderBy("time")
        is_matched = F.max("matches_until").over(running_window) >= col("time")
        likes_df = (
            aggregated_df.withColumn("day", days)
            .withColumn("matched", is_matched)
            .filter("matches_until IS NULL")
        )
        count_exprs = expr("sum(copies) AS likes"), expr(
            "sum(if(matched, 0, copies)) AS unmatched"
        )
        self.counts.put(
            closing.number, with_bucket(likes_df).groupBy("bucket").agg(*count_exprs)
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("load")
