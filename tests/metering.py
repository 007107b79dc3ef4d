"""Helpers for measuring the input volume and parallelism of Spark queries."""

import uuid
from contextlib import contextmanager
from unittest.mock import patch

from pulseband import runtime
from pulseband.runtime import configured


@contextmanager
def tiny_tasks(spark):
    """Lower the target task size to a few KB so that small tables are partitioned like large ones."""
    overrides = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    with patch.object(runtime, "TASK_BYTES", 16 << 10), configured(spark, overrides):
        yield


def count_scanned_rows(df) -> int:
    """Run a query and return the number of rows decoded by its file scans, before filtering."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_bytes_read(spark) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def rows_read(spark, func) -> int:
    """Call `func` and return the total records its tasks read from files or caches, including streaming tasks."""
    sc = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    func()
    stage_ids = range(start_stage_id + 1, run_marker_stage())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def measure_max_stage_tasks(spark, func) -> int:
    """Call `func` under `tiny_tasks` and return the maximum task count of any stage submitted by this thread."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with tiny_tasks(spark):
            func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        (
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        ),
        default=0,
    )
