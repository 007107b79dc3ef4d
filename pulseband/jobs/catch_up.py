"""Run a detector's check every 15 minutes and catch up on missed checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from pulseband.functions.clock import (
    BUCKET,
    SLOTS_PER_DAY,
    dates_between,
    to_naive_utc,
    datetime_to_epoch_seconds,
    in_time_range,
)
from pulseband.jobs.checks import CHECKS, SeriesSource, open_alert_table
from pulseband.jobs.schedule import CheckBatch, Schedule
from pulseband.jobs.settings_history import SettingsHistory
from pulseband.operators import rolling, seasonal
from pulseband.operators.alerts import compose_alerts
from pulseband.operators.revisions import run_seasonal_checks
from pulseband.operators.timeline import get_latest_records
from pulseband.runtime import materialize
from pulseband.sources.tables import KeyedTable

# Batch size for processing a backlog of checks. Each batch reads the series once.
CHECKS_PER_LOT = 7 * SLOTS_PER_DAY

_READING_SCHEMA = (
    "as_of timestamp_ntz, metric string, bucket timestamp_ntz, value double"
)
_VERDICT_SCHEMA = f"{_READING_SCHEMA}, lower_bound double, upper_bound double, is_anomaly boolean, deviation_pct bigint"
_CHART_SCHEMA = f"{_READING_SCHEMA}, value_yesterday double, lower_bound double, upper_bound double, is_forecast boolean"
_CHECK_KEY_COLUMNS = ["as_of", "metric"]


class ScheduledChecks(Schedule):
    """Runs the 'seasonal' or 'rolling' checks scheduled from `first_due` onward, writing tables under `out_dir`.

    Detectors share the alerts table. Each has its own verdicts, chart rows and checkpoint of completed checks.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        first_due: datetime,
        detector: str = "seasonal",
    ):
        self.detector = detector
        self._time_range = CHECKS[detector].time_range
        super().__init__(spark, out_dir, detector, first_due)
        self.verdicts = KeyedTable(
            spark,
            f"{out_dir}/verdicts/{detector}",
            _VERDICT_SCHEMA,
            "as_of",
            _CHECK_KEY_COLUMNS,
        )
        self.charts = KeyedTable(
            spark,
            f"{out_dir}/alert_charts/{detector}",
            _CHART_SCHEMA,
            "as_of",
            [*_CHECK_KEY_COLUMNS, "bucket"],
        )
        self.alerts = open_alert_table(spark, out_dir)

    def catch_up(
        self, source: SeriesSource, catalog: DataFrame, clock: datetime
    ) -> int:
        """Run all pending checks against the current data, oldest first, and return how many ran."""
        return self._work_off(
            clock, CHECKS_PER_LOT, lambda lot: self._perform(lot, source, catalog)
        )

    def catch_up_by_history(
        self, source: SeriesSource, history: SettingsHistory, clock: datetime
    ) -> int:
        """Like `catch_up`, but each check uses the settings in effect at its due time, however late it runs."""
        check_count, clock = 0, to_naive_utc(clock)
        while pending := self.pending(clock):
            due_time = self.first_due + pending[0] * BUCKET
            unchanged_until = (
                history.next_change(due_time) or datetime.max
            ) - timedelta.resolution
            check_count += self.catch_up(
                source,
                materialize(history.catalog_at(due_time)),
                min(clock, unchanged_until),
            )
        return check_count

    def reports(self) -> DataFrame:
        """Return the chart rows of every check that raised an alert, joined with that check's verdict."""
        anomalies = self.verdicts.read().filter("is_anomaly")
        anomalies = anomalies.selectExpr(
            *_CHECK_KEY_COLUMNS,
            "bucket AS alert_bucket",
            "value AS alert_value",
            "deviation_pct",
        )
        return anomalies.join(self.charts.read(), _CHECK_KEY_COLUMNS).select(
            lit(self.detector).alias("detector"), "*"
        )

    def _perform(
        self, lot: CheckBatch, source: SeriesSource, catalog: DataFrame
    ) -> None:
        (start, first_end), (_, end) = self._time_range(lot.first), self._time_range(
            lot.last
        )
        series = materialize(source(start, end))

        def join_lookback_window(checks: DataFrame) -> DataFrame:
            first_bucket, last_bucket = (
                col("as_of") - (lot.first - bound)
                for bound in (start, first_end - BUCKET)
            )
            buckets = explode(sequence(first_bucket, last_bucket, lit(BUCKET)))
            return checks.withColumn("bucket", buckets).join(series, "bucket")

        if self.detector == "seasonal":
            verdicts = materialize(
                run_seasonal_checks(
                    series.withColumn("arrival", col("bucket")), lot.moments, catalog
                )
            )
            charts = seasonal.charts(
                join_lookback_window(
                    verdicts.filter("is_anomaly").select("as_of").distinct()
                ),
                catalog,
            )
            charts = charts.withColumn("value_yesterday", lit(None).cast("double"))
        else:
            charts = materialize(
                rolling.charts(join_lookback_window(lot.moments), catalog, ["as_of"])
            )
            verdicts = materialize(rolling.evaluate_latest(charts, catalog, ["as_of"]))
            charts = charts.withColumn("is_forecast", lit(False))

        # Write charts first so no alert is delivered without one. Retract stale rows left by an interrupted run.
        anomalies = verdicts.filter("is_anomaly").withColumn(
            "detector", lit(self.detector)
        )
        for table, rows in (
            (self.charts, charts.join(anomalies, _CHECK_KEY_COLUMNS, "left_semi")),
            (self.verdicts, verdicts),
        ):
            batch_range = lot.first, lot.last + BUCKET
            table.upsert(
                rows,
                retract=table.read(dates_between(*batch_range)).filter(
                    in_time_range("as_of", *batch_range)
                ),
            )
        alerts = compose_alerts(
            get_latest_records(anomalies, ["metric", "bucket"], by="as_of"), catalog
        )
        self.alerts.upsert(alerts, datetime_to_epoch_seconds(lot.last))
