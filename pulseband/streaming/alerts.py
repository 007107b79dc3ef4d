"""Streaming anomaly detectors that apply the batch operators incrementally as buckets close."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pulseband.functions.bands import ALERT_COLUMNS
from pulseband.functions.clock import DAY
from pulseband.jobs.baselines import BaselineVersions
from pulseband.jobs.checks import ALERT_SCHEMA
from pulseband.operators import rolling, seasonal
from pulseband.operators.alerts import compose_alerts, with_firing_state
from pulseband.operators.timeline import get_latest_records
from pulseband.runtime import broadcast_if_small
from pulseband.sources.tables import LoadPartitionedTable
from pulseband.streaming.inbox import Inbox
from pulseband.streaming.intake import ClosingWindows
from pulseband.streaming.job import BatchStateStore
from pulseband.streaming.metrics import ClosedBucketJob, build_closed_bucket_series

_VERSIONED_VERDICT_SCHEMA = (
    "metric string, bucket timestamp_ntz, valid_from timestamp_ntz, value double, lower_bound double, "
    "upper_bound double, is_anomaly boolean, deviation_pct bigint"
)


def _keep_trailing_span(span: timedelta, series: DataFrame) -> DataFrame:
    """Keep rows within `span` of each metric's latest bucket. Buckets close in order, so older rows are not needed."""
    latest_bucket = F.max("bucket").over(Window.partitionBy("metric"))
    return series.withColumn("latest", latest_bucket).filter(
        col("bucket") >= col("latest") - span
    )


class SeasonalAlerts(ClosedBucketJob):
    """Scores each bucket against a fixed baseline as it closes, and appends alerts to `seasonal_alerts`."""

    side_table = "seasonal_alerts_set_aside"

    def __init__(
        self, inbox: Inbox, out_dir: str, catalog: DataFrame, baseline: DataFrame
    ):
        super().__init__(inbox, out_dir)
        # Snapshot the baseline so that the stored one can be refreshed for the next run while this job is running.
        self.catalog = catalog
        self.baseline = broadcast_if_small(baseline)

    def close(self, closing: ClosingWindows) -> None:
        scored_df = seasonal.score(
            build_closed_bucket_series(closing), self.baseline
        ).withColumn("detector", lit("seasonal"))
        self._append(
            "seasonal_alerts", closing, compose_alerts(scored_df, self.catalog)
        )

    def result(self) -> DataFrame:
        return self._appended("seasonal_alerts", ALERT_SCHEMA).select(*ALERT_COLUMNS)


class RenewingAlerts(ClosedBucketJob):
    """Scores each bucket as it closes, using the baseline version in effect for that bucket.

    Versions are looked up whenever buckets close, so one published while the job runs takes effect immediately, and
    a backlog is still scored with point-in-time versions. Every scored row is appended to `renewing_verdicts` with
    its version's `valid_from`, and every anomaly to `renewing_alerts`.
    """

    side_table = "renewing_alerts_set_aside"

    def __init__(
        self,
        inbox: Inbox,
        out_dir: str,
        catalog: DataFrame,
        baselines: BaselineVersions,
    ):
        super().__init__(inbox, out_dir)
        self.catalog, self.baselines = catalog, baselines

    def close(self, closing: ClosingWindows) -> None:
        bands = self.baselines.bands(closing.first, closing.last)
        scored_df = seasonal.score(
            build_closed_bucket_series(closing), bands, ["valid_from"]
        )
        stored_df = self._append("renewing_verdicts", closing, scored_df).withColumn(
            "detector", lit("seasonal")
        )
        self._append(
            "renewing_alerts", closing, compose_alerts(stored_df, self.catalog)
        )

    def alerts(self) -> DataFrame:
        """Return the detected anomalies with their alert messages."""
        return self._appended("renewing_alerts", ALERT_SCHEMA)

    def result(self) -> DataFrame:
        return self._appended("renewing_verdicts", _VERSIONED_VERDICT_SCHEMA)


class RollingAlerts(ClosedBucketJob):
    """Scores each bucket against the preceding buckets as it closes, and appends alerts to `rolling_alerts`."""

    side_table = "rolling_alerts_set_aside"

    def __init__(self, inbox: Inbox, out_dir: str, catalog: DataFrame):
        super().__init__(inbox, out_dir)
        self.catalog = catalog
        self.alerts = LoadPartitionedTable(
            self.spark, f"{out_dir}/rolling_alerts", ALERT_SCHEMA, "bucket"
        )
        self._readings = BatchStateStore(
            self.spark, f"{out_dir}/state/rolling_readings"
        )

    def close(self, closing: ClosingWindows) -> None:
        series = self._readings.extend(
            closing.number,
            build_closed_bucket_series(closing),
            partial(_keep_trailing_span, rolling.LOOKBACK + DAY),
        )
        if not series.filter("fresh").isEmpty():
            scored_df = (
                rolling.backtest(series, self.catalog)
                .filter("fresh")
                .withColumn("detector", lit("rolling"))
            )
            self.alerts.put(closing.number, compose_alerts(scored_df, self.catalog))

    def result(self) -> DataFrame:
        return self.alerts.read().select(*ALERT_COLUMNS)


class AlertTransitions(ClosedBucketJob):
    """Appends one 'firing' and one 'resolved' row per incident, using a seasonal band that is recomputed daily."""

    side_table = "transitions_set_aside"

    def __init__(self, inbox: Inbox, out_dir: str, catalog: DataFrame):
        super().__init__(inbox, out_dir)
        self.catalog = catalog
        schema = "metric string, bucket timestamp_ntz, transition string, value double"
        self.transitions = LoadPartitionedTable(
            self.spark, f"{out_dir}/transitions", schema, "bucket"
        )
        self._readings = BatchStateStore(
            self.spark, f"{out_dir}/state/seasonal_readings"
        )
        self._verdicts = BatchStateStore(
            self.spark, f"{out_dir}/state/seasonal_verdicts"
        )

    def close(self, closing: ClosingWindows) -> None:
        trim_history = partial(_keep_trailing_span, (seasonal.HISTORY_DAYS + 1) * DAY)
        series = self._readings.extend(
            closing.number, build_closed_bucket_series(closing), trim_history
        )
        if series.filter("fresh").isEmpty():
            # There is nothing new to score, but the alert state must still be carried over to the next batch.
            series = series.limit(0)
        new_scores_df = seasonal.backtest(series, self.catalog).filter("fresh")
        scored_df = self._verdicts.extend(
            closing.number,
            new_scores_df.selectExpr(
                "metric",
                "bucket",
                "value",
                "is_anomaly",
                "CAST(NULL AS BOOLEAN) AS firing",
            ),
            lambda state_df: get_latest_records(
                with_firing_state(state_df), ["metric"]
            ),
        )
        self.transitions.put(
            closing.number,
            with_firing_state(scored_df).filter("transition IS NOT NULL"),
        )

    def result(self) -> DataFrame:
        return self.transitions.read().drop("load")
