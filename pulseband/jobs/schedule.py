"""Durable checkpointing for jobs that run a check every 15 minutes."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pulseband.functions.clock import BUCKET, at, to_naive_utc
from pulseband.sources.tables import KeyedTable


class CheckBatch(NamedTuple):
    """A batch of consecutive checks: the first and last due times, and a DataFrame of all due times as `as_of`."""

    first: datetime
    last: datetime
    moments: DataFrame


class Schedule:
    """Tracks checks scheduled every 15 minutes from `first_due` onward.

    A check is marked finished only after its work completes. As long as that work consists of upserts, the next
    run can safely retry an interrupted one without losing or duplicating data.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, job_name: str, first_due: datetime
    ):
        self.spark = spark
        self.first_due = to_naive_utc(first_due)
        self.finished = KeyedTable(
            spark,
            f"{out_dir}/finished_checks/{job_name}",
            "as_of timestamp_ntz",
            "as_of",
            ["as_of"],
        )

    def pending(self, clock: datetime) -> range:
        """Return the indices, counted from `first_due`, of the unfinished checks due by `clock`."""
        (last_finished,) = self.finished.read().selectExpr("max(as_of)").first()
        finished_count = (
            0
            if last_finished is None
            else max((last_finished - self.first_due) // BUCKET + 1, 0)
        )
        return range(
            finished_count, (to_naive_utc(clock) - self.first_due) // BUCKET + 1
        )

    def _work_off(
        self,
        clock: datetime,
        batch_size: int,
        process_batch: Callable[[CheckBatch], None],
    ) -> int:
        pending = self.pending(clock)
        due_time = at(self.first_due) + col("id") * lit(BUCKET)
        for start in range(0, len(pending), batch_size):
            indices = pending[start : start + batch_size]
            check_times = self.spark.range(indices.start, indices.stop).select(
                due_time.alias("as_of")
            )
            process_batch(
                CheckBatch(
                    self.first_due + indices[0] * BUCKET,
                    self.first_due + indices[-1] * BUCKET,
                    check_times,
                )
            )
            self.finished.upsert(check_times)
        return len(pending)
