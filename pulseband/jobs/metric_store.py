"""A persisted metric series, updated incrementally per load so that checks need not rescan raw actions."""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, expr, isnotnull, lag, lit, struct

from pulseband.functions.clock import (
    DAY,
    SLOTS_PER_DAY,
    dates_between,
    steps_to_dates,
    in_time_range,
)
from pulseband.operators.series import fill_unknown, sum_counts
from pulseband.operators.user_sets import (
    USER_BITMAP_SCHEMA,
    pack,
    build_bitmap_revisions,
    aggregate_by_bitmap_word,
)
from pulseband.runtime import broadcast_if_small, materialize, union_all
from pulseband.sources.folders import Folder
from pulseband.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    LoadPartitionedTable,
)

_LOAD_COUNTS_SCHEMA = f"source string, bucket timestamp_ntz, {USER_BITMAP_SCHEMA}, views bigint, likes bigint, messages bigint, number int"
_VALUE_SCHEMA = "metric string, bucket timestamp_ntz, value double, first_load int, changed_load int, rebuilt boolean"


def read_range(
    table: DatePartitionedTable, start: datetime, end: datetime
) -> DataFrame:
    """Return a store's rows in [start, end), reading only the matching date partitions.

    Raise ValueError if it has none of those partitions, since a check on a wrong or stale store would never alert.
    """
    dates = dates_between(start, end)
    if not table.holds_any(dates):
        raise ValueError(
            f"{table.path} holds no metrics from {start.date()} to {end.date()}."
        )
    return table.read(dates).filter(in_time_range("bucket", start, end))


class MetricStore:
    """Stores the exact metric series over all active loads, grouped by the string columns in `keys`.

    Distinct user counts are not additive across loads, so each load's counts and user set per bucket are stored
    alongside the series, which is derived entirely from them. Every attempt at a load creates a new *version*. It
    first records its buckets and invalidates the earlier versions, then the buckets of all versions are
    recomputed. Reruns, corrections and recovery from a partial failure therefore share one code path.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark, self.keys = spark, list(keys)
        key_ddl = "".join(f"{key} string, " for key in keys)
        self._ledger = Folder(spark, f"{path}/ledger")
        self._loads = LoadPartitionedTable(
            spark,
            f"{path}/tallies",
            f"{key_ddl}{_LOAD_COUNTS_SCHEMA}, version string",
            "bucket",
        )
        self._backfills = DatePartitionedTable(
            spark,
            f"{path}/backfills",
            key_ddl + _LOAD_COUNTS_SCHEMA,
            "bucket",
            bulky=True,
        )
        self.table = KeyedTable(
            spark,
            f"{path}/series",
            key_ddl + _VALUE_SCHEMA,
            "bucket",
            [*keys, "metric", "bucket"],
        )

    def series(self, start: datetime, end: datetime) -> DataFrame:
        """Return the stored series in [start, end)."""
        return read_range(self.table, start, end).select(
            *self.keys, "metric", "bucket", "value"
        )

    def apply_load(self, load_id: int, actions: DataFrame) -> None:
        """Apply `actions` as load `load_id`, replacing any previous version of that load.

        Only buckets with rows in the old or new versions are read and recomputed, regardless of their age.
        """
        counts = materialize(self._tally(actions))
        version = uuid.uuid4().hex
        steps = self._loads.steps_of(counts)
        previous_steps = self._void(load_id)
        self._ledger.write("draft", json.dumps(sorted(steps)).encode())
        self._ledger.rename("draft", f"versions/{load_id}/{version}")
        self._loads.append(
            counts.withColumns({"number": lit(load_id), "version": lit(version)})
        )
        self._recount(steps.keys() | previous_steps, previous_steps)
        self._loads.compact_closed(steps, keep=self._in_force())

    def changed_by(self, load_ids: Collection[int]) -> DataFrame:
        """Return the rows last inserted or updated by one of these loads, reading only their date partitions."""
        steps = {step for load_id in load_ids for step in self._steps(load_id)}
        return self.table.read(steps_to_dates(steps)).filter(
            col("changed_load").isin(list(load_ids))
        )

    def withdraw_load(self, load_id: int) -> None:
        """Roll back load `load_id`. Buckets with no rows from any other load are deleted."""
        steps = self._void(load_id)
        self._recount(steps, steps)

    def correct(self, corrections: Mapping[int, DataFrame | None]) -> DataFrame:
        """Replace each given load, or roll it back if mapped to None, and return a diff of the previously stored values.

        Each row's `outcome` is 'kept', 'changed' (from `old_value` to `value`) or 'removed'.
        """
        snapshot = materialize(
            self.table.read().selectExpr(*self.table.keys, "value AS old_value")
        )
        for load_id, actions in corrections.items():
            if actions is None:
                self.withdraw_load(load_id)
            else:
                self.apply_load(load_id, actions)
        outcome = "CASE WHEN first_load IS NULL THEN 'removed' WHEN value <=> old_value THEN 'kept' ELSE 'changed' END"
        joined = snapshot.join(self.table.read(), self.table.keys, "left")
        return joined.selectExpr(*snapshot.columns, "value", f"{outcome} AS outcome")

    def backfill(self, actions: DataFrame, first_date: date, last_date: date) -> None:
        """Rebuild only the dates from `first_date` to `last_date`, inclusive, from `actions`.

        On those dates `actions` supersedes all existing loads. Later loads are added on top, so `actions`
        should not contain rows that a later load will deliver.
        """
        if last_date < first_date:
            raise ValueError(
                f"The range to backfill ends on {last_date}, before it starts on {first_date}."
            )
        start, end = (
            datetime.fromordinal(day.toordinal())
            for day in (first_date, last_date + DAY)
        )
        dates = dates_between(start, end)
        counts = self._tally(actions.filter(in_time_range("time", start, end)))
        (last_replaced_load,) = (
            self._loads.read(dates).selectExpr("ifnull(max(number), -1)").first()
        )
        # A marker row with a null source flags each date as rebuilt, even if the date has no actions.
        markers = self.spark.range(1).select(
            explode(lit(dates).cast("array<timestamp_ntz>")).alias("bucket")
        )
        self._backfills.replace(
            union_all([counts, markers]).withColumn("number", lit(last_replaced_load))
        )
        steps = range(
            *(
                (bound - datetime(1970, 1, 1)).days * SLOTS_PER_DAY
                for bound in (start, end)
            )
        )
        self._recount(steps, steps)

    def _tally(self, actions: DataFrame) -> DataFrame:
        bitmap_words = aggregate_by_bitmap_word(
            fill_unknown(actions, self.keys), self.keys
        )
        return pack(bitmap_words, ["source", *self.keys, "bucket"], sum_counts())

    def _steps(self, load_id: int) -> set[int]:
        """Return the steps of the buckets that have rows in any version of a load."""
        versions = self._ledger.names(f"versions/{load_id}/*")
        return {
            step
            for version in versions
            for step in json.loads(self._ledger.read(f"versions/{load_id}/{version}"))
        }

    def _void(self, load_id: int) -> set[int]:
        """Invalidate all versions of a load and return their steps."""
        for version in self._ledger.names(f"versions/{load_id}/*"):
            self._ledger.touch(f"void/{version}")
        return self._steps(load_id)

    def _in_force(self) -> Column:
        return ~col("version").isin(self._ledger.names("void/*"))

    def _recount(
        self, steps: Collection[int], possibly_empty_steps: Collection[int]
    ) -> None:
        stale_rows = (
            self.table.read_buckets(possibly_empty_steps)
            if possibly_empty_steps
            else None
        )
        self.table.upsert(self._values(self._tallies(steps)), retract=stale_rows)

    def _tallies(self, steps: Collection[int]) -> DataFrame:
        """Return the active counts for these buckets: each date's backfill, if any, plus subsequent loads."""
        load_counts = (
            self._loads.read_buckets(steps)
            .filter(self._in_force())
            .drop("load", "version")
        )
        load_counts = load_counts.withColumn("rebuilt", lit(False))
        dates = steps_to_dates(steps)
        if not self._backfills.holds_any(dates):
            return load_counts
        markers = self._backfills.read(dates).filter("source IS NULL")
        markers = broadcast_if_small(
            markers.selectExpr("date(bucket) AS rebuilt_date", "number AS replaced")
        )
        active_counts = (
            load_counts.join(markers, expr("date(bucket) = rebuilt_date"), "left")
            .filter("replaced IS NULL OR number > replaced")
            .withColumn("rebuilt", isnotnull("replaced"))
        )
        backfill_counts = (
            self._backfills.read_buckets(steps)
            .filter("source IS NOT NULL")
            .withColumn("rebuilt", lit(True))
        )
        return active_counts.select(load_counts.columns).unionByName(backfill_counts)

    def _values(self, counts: DataFrame) -> DataFrame:
        revisions = build_bitmap_revisions(
            counts.withColumnRenamed("number", "arrival"), [*self.keys, "rebuilt"]
        )
        previous_value = lag(struct("value")).over(
            Window.partitionBy("source", *self.table.keys).orderBy("arrival")
        )
        return (
            revisions.withColumn("changed", ~struct("value").eqNullSafe(previous_value))
            .groupBy("source", *self.table.keys, "rebuilt")
            .agg(
                expr("max_by(value, arrival) AS value"),
                expr("min(arrival) AS first_load"),
                expr("max(arrival) FILTER (WHERE changed) AS changed_load"),
            )
        )
