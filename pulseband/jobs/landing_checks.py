"""Scheduled job for file-based sources: ingest new files, update the metric store and run a check against it."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, zeroifnull

from pulseband.functions.clock import at, dates_between, in_time_range
from pulseband.jobs.checks import run_check
from pulseband.jobs.metric_store import MetricStore
from pulseband.operators.series import SOURCE_METRICS
from pulseband.sources.commits import CommitLog
from pulseband.sources.folders import JsonStateFile
from pulseband.sources.landing import LandingZone

_VERDICT_COLUMNS = ["bucket", "value", "lower_bound", "upper_bound", "is_anomaly"]
_REPORT_SCHEMA = (
    "as_of timestamp_ntz, metric string, rows_taken bigint, buckets_changed bigint, "
    "bucket timestamp_ntz, value double, lower_bound double, upper_bound double, is_anomaly boolean"
)


class IncrementalChecks:
    """Keeps a metric store under `out_dir` in sync with all files that have landed in the two `sources`.

    A run reads only the new files, the stored user sets of the affected buckets and ten days of the series,
    regardless of history size. Files are assigned to a load before they are read, and a load replaces its earlier
    attempts, so the next run completes any interrupted work without double counting.
    """

    def __init__(self, spark: SparkSession, sources: Sequence[str], out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self.landing = LandingZone(spark, sources, f"{out_dir}/landing/files")
        self.store = MetricStore(spark, f"{out_dir}/store")
        self._loaded = JsonStateFile(spark, f"{out_dir}/landing/loaded")
        self._runs = CommitLog(spark, f"{out_dir}/landing/runs", _REPORT_SCHEMA)

    def run(
        self, catalog: DataFrame, as_of: datetime, detector: str = "seasonal"
    ) -> DataFrame:
        """Ingest newly landed files, run the check at `as_of` and return the run report."""
        last_run = self._runs.last()
        previous_state = {"load": 0, "rows": {}} | self._runs.note(last_run)
        current_state = self._take()
        verdicts = run_check(detector, self._series, catalog, as_of, self.out_dir)

        new_row_counts = Counter(current_state["rows"]) - Counter(
            previous_state["rows"]
        )
        sql_values = [
            f"('{metric}', {new_row_counts[source]})"
            for source, metrics in SOURCE_METRICS.items()
            for metric in metrics
        ]
        changed_rows = self.store.changed_by(
            range(previous_state["load"] + 1, current_state["load"] + 1)
        )
        report = (
            self.spark.sql(
                f"VALUES {', '.join(sql_values)} AS taken(metric, rows_taken)"
            )
            .join(changed_rows.groupBy("metric").count(), "metric", "left")
            .join(verdicts, "metric", "left")
            .withColumns({"as_of": at(as_of), "buckets_changed": zeroifnull("count")})
        )
        return self._runs.read(
            last_run, self._runs.append(report, current_state, after=last_run)
        ).drop("entry")

    def reports(self) -> DataFrame:
        """Return the ingested source row count, changed bucket count and verdict per `as_of` and metric.

        For runs with the same `as_of`, counts are summed and the verdict comes from the latest run.
        """
        sums = [F.sum(name).alias(name) for name in ("rows_taken", "buckets_changed")]
        latest_verdict = max_by(struct(*_VERDICT_COLUMNS), "entry").alias("verdict")
        return (
            self._runs.read()
            .groupBy("as_of", "metric")
            .agg(*sums, latest_verdict)
            .select("*", "verdict.*")
            .drop("verdict")
        )

    def _take(self) -> dict:
        """Merge all pending loads into the store. Return the last `load` and the cumulative `rows` per source."""
        state = {"load": 0, "rows": {}} | self._loaded.read()
        for load_id in range(state["load"] + 1, self.landing.claim() + 1):
            actions = self.landing.actions(load_id)
            self.store.apply_load(load_id, actions)
            row_counts = Counter(state["rows"]) + Counter(
                dict(actions.groupBy("source").count().collect())
            )
            self._loaded.write(state := {"load": load_id, "rows": row_counts})
        return state

    def _series(self, start: datetime, end: datetime) -> DataFrame:
        """Read the stored series, which may be empty: unlike a user-supplied store, this one cannot be misconfigured."""
        stored = self.store.table.read(dates_between(start, end))
        return stored.filter(in_time_range("bucket", start, end)).select(
            "metric", "bucket", "value"
        )
