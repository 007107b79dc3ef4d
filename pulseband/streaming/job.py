"""Base classes for streaming jobs: query lifecycle and state carried across micro-batches."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulseband.runtime import configured, get_small_task_settings
from pulseband.sources.deliveries import SPLIT_BYTES
from pulseband.sources.folders import Folder
from pulseband.sources.schemas import ACTION_TABLES
from pulseband.streaming.inbox import Inbox
from pulseband.streaming.intake import AdmissionPolicy, Intake, RelayIntake

_STREAM_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(SPLIT_BYTES),
    # Concurrent writers let an intake task write its admitted and rejected partitions without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # State grows with the number of active users, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Runs streaming queries that read an inbox and write tables and checkpoints under `out_dir`."""

    tables: tuple[str, ...] = ACTION_TABLES

    # Whether output waits for the watermark, and so needs a no-data micro-batch after the last input.
    waits_for_watermark = True

    def __init__(self, inbox: Inbox, out_dir: str):
        self.spark = inbox.spark
        self.inbox = inbox
        self.out_dir = out_dir
        self._stopping = threading.Event()

    @abstractmethod
    def define(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @cached_property
    def _writers(self) -> dict[str, DataStreamWriter]:
        return self.define()

    def run(
        self, interval: timedelta | None = None, more_follows: bool = False
    ) -> None:
        """Resume from the checkpoints and process all available data, repeating every `interval` if given.

        Set `more_follows` to skip the final no-data micro-batch when another run follows immediately and covers it.
        """
        no_data_batch = self.waits_for_watermark and not more_follows
        settings = {
            **_STREAM_SETTINGS,
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                no_data_batch
            ).lower(),
        }
        trigger = (
            {"processingTime": f"{interval.total_seconds()} seconds"}
            if interval
            else {"availableNow": True}
        )
        # A stream splits files using the settings of the session that defined it, so apply these for the whole run.
        with configured(
            self.spark, get_small_task_settings(self.spark)
        ), ExitStack() as stack:
            self._admit()
            with configured(self.spark, settings):
                queries = [
                    self._start(stack, name, writer.trigger(**trigger))
                    for name, writer in self._writers.items()
                ]
            if interval:
                self._keep_admitting(queries, interval)
            else:
                for query in queries:
                    query.awaitTermination()

    def stop(self) -> None:
        """Signal a continuously running job to stop after its current iteration. Call from another thread."""
        self._stopping.set()

    def _keep_admitting(
        self, queries: list[StreamingQuery], interval: timedelta
    ) -> None:
        while not self._stopping.wait(interval.total_seconds()):
            if any(query.awaitTermination(timeout=0.01) for query in queries):
                return
            self._admit()

    def _admit(self) -> None:
        """Make landed data available to the queries. Queries that read the inbox directly need no preparation."""
        if self.inbox.archive:
            raise ValueError(
                f"{type(self).__name__} has no intake, and so cannot archive its inbox."
            )

    def _start(
        self, stack: ExitStack, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        query = writer.start(checkpointLocation=f"{self.out_dir}/checkpoints/{name}")
        stack.callback(query.stop)
        return query


class LateDataFilteringJob(StreamJob):
    """A job with limited allowed lateness. It reads through an `intake`, which routes late actions to `side_table`."""

    intake: Intake
    side_table: str

    @abstractmethod
    def admission(self) -> AdmissionPolicy:
        """Return the job's admission policy: the rows it accepts, the allowed lateness and the columns it needs."""

    def _admit(self) -> None:
        with configured(self.spark, _STREAM_SETTINGS):
            self.intake.drain()


class WatermarkedJob(LateDataFilteringJob):
    """A late-data filtering job whose queries aggregate the admitted rows in watermarked windows."""

    @cached_property
    def intake(self) -> RelayIntake:
        return RelayIntake(
            self.inbox, self.tables, self.admission(), self.out_dir, self.side_table
        )


class BatchStateStore:
    """Stores rows carried across micro-batches, such as the readings in a detector's lookback window.

    Batches alternate between two directories. The state a batch reads therefore stays intact until that batch
    is committed, a retried batch sees the same rows, and storage stays bounded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._paths = [
            Folder(spark, f"{path}/{parity}").path for parity in ("even", "odd")
        ]

    def extend(
        self,
        batch_id: int,
        df: DataFrame,
        retention_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Store and return `df`, flagged as `fresh`, together with the previous rows that pass `retention_filter`.

        Every batch must call this once, even an empty one. The result is bound to the job's session, because a
        stateful stream's session disables adaptive query execution and with it skew handling.
        """
        previous_path = self._paths[(batch_id - 1) % 2]
        current_path = self._paths[batch_id % 2]
        retained_df = retention_filter(
            df.sparkSession.read.schema(df.schema).parquet(previous_path)
        )
        state_df = retained_df.selectExpr(*df.columns, "false AS fresh").union(
            df.selectExpr("*", "true")
        )
        state_df.write.mode("overwrite").parquet(current_path)
        return self._spark.read.schema(state_df.schema).parquet(current_path)
