"""Retain raw actions for as long as the checks need them, and their aggregated metrics indefinitely."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from pulseband.functions.clock import DAY, dates_between, to_naive_utc, in_time_range
from pulseband.operators.seasonal import HISTORY_DAYS
from pulseband.operators.series import (
    count_actions,
    count_users,
    with_bucket,
    aggregate_by_source,
    sum_counts,
    unpivot_to_series,
)
from pulseband.runtime import union_all
from pulseband.sources.commits import CommitLog
from pulseband.sources.folders import Folder
from pulseband.sources.readers import normalize_actions
from pulseband.sources.schemas import ACTION_SCHEMA, SCHEMAS, SOURCE_OF_TABLE
from pulseband.sources.tables import LoadPartitionedTable

# Lookback of a seasonal check, in days.
MIN_RETENTION_DAYS = HISTORY_DAYS + 1

_TOTALS_SCHEMA = (
    "source string, bucket timestamp_ntz, users bigint, views bigint, likes bigint, messages bigint, "
    "deleted_rows bigint"
)


def _aggregate_totals(actions: DataFrame, count_column: str) -> DataFrame:
    return aggregate_by_source(
        with_bucket(actions),
        ["bucket"],
        [count_users(), *count_actions(), count("*").alias(count_column)],
    )


class RetainedActions:
    """One raw table per source, partitioned by event date. Dates past the retention period are *sealed*.

    A single archive commit both stores the totals for those dates and seals them. After that, this class neither reads
    their raw rows nor accepts new ones, so a failure at any point cannot double count or lose rows. Loads and `upkeep`
    must not run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._raw = {
            table_name: LoadPartitionedTable(
                spark, f"{path}/raw/{table_name}", SCHEMAS[table_name].toDDL(), "time"
            )
            for table_name in SOURCE_OF_TABLE
        }
        self._set_aside = LoadPartitionedTable(
            spark, f"{path}/set_aside", f"{ACTION_SCHEMA}, reason string", "received_at"
        )
        self._archive = CommitLog(spark, f"{path}/archive", _TOTALS_SCHEMA)
        self._loads = Folder(spark, f"{path}/loads")

    def first_open_date(self) -> date:
        """Return the earliest unsealed date. All dates before it are sealed."""
        return date.fromordinal(
            self._archive.note(self._archive.last()).get("first_open", 1)
        )

    def apply_load(self, load_id: int, actions: DataFrame) -> None:
        """Write load `load_id` unless it is already committed. Rows with a null time or a sealed date are quarantined.

        An attempt becomes visible only once complete, so a failed one can be retried even after more dates are sealed.
        """
        if self._loads.has(f"finished/{load_id}"):
            return
        load_names = {
            table: table.new_load() for table in (self._set_aside, *self._raw.values())
        }
        self._loads.touch(
            attempt_marker := f"unfinished/{'-'.join(load_names.values())}"
        )
        reject_reason = when(isnull("time"), "no_time").when(
            self._is_sealed("time"), "sealed"
        )
        flagged_actions = actions.withColumn("reason", reject_reason)
        self._set_aside.put(
            load_names[self._set_aside], flagged_actions.filter("reason IS NOT NULL")
        )
        for table_name, table in self._raw.items():
            table.put(
                load_names[table],
                flagged_actions.filter(
                    isnull("reason") & (col("source") == SOURCE_OF_TABLE[table_name])
                ),
            )
        self._loads.rename(attempt_marker, f"finished/{load_id}")

    def upkeep(self, as_of: datetime, keep_days: int = MIN_RETENTION_DAYS) -> list[str]:
        """Seal every date more than `keep_days` before the date of `as_of`, and delete the raw files of sealed dates.

        Only files written by this instance are deleted. Return the sealed partition directories that still contain
        files from earlier processes; these are no longer read, so the storage owner can safely delete them.
        """
        if keep_days < MIN_RETENTION_DAYS:
            raise ValueError(
                f"The checks need {MIN_RETENTION_DAYS} days of actions, so {keep_days} are too few to keep."
            )
        last_entry, first_open = (
            self._archive.last(),
            to_naive_utc(as_of).date() - keep_days * DAY,
        )
        if first_open > self.first_open_date():
            expired_rows = self._open_rows(
                [day for day in self._dates() if day < first_open.isoformat()]
            )
            self._archive.append(
                _aggregate_totals(expired_rows, "deleted_rows"),
                {"first_open": first_open.toordinal()},
                after=last_entry,
            )
        first_open = self.first_open_date().isoformat()
        sealed_dates = [day for day in self._dates() if day < first_open]
        return [
            folder
            for table in self._raw.values()
            for folder in table.release(sealed_dates)
        ]

    def actions(self, start: datetime, end: datetime) -> DataFrame:
        """Return the retained actions in [start, end). Usable as an `ActionSource` for the checks."""
        return self._open_rows(dates_between(start, end)).filter(
            in_time_range("time", start, end)
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows with their `reason`: 'no_time' or 'sealed'."""
        return self._finished(self._set_aside.read())

    def account(self) -> DataFrame:
        """Return the full series with `is_sealed`, `kept_rows`, `deleted_rows` and `refused_rows` for each bucket.

        Values exclude quarantined rows and are null if all rows in the bucket were quarantined.
        """
        quarantined_counts = aggregate_by_source(
            with_bucket(self.set_aside()),
            ["bucket"],
            [count("*").alias("refused_rows")],
        )
        partial_totals = union_all(
            [
                _aggregate_totals(self._open_rows(self._dates()), "kept_rows"),
                self._archive.read(),
                quarantined_counts,
            ]
        )
        count_columns = ["kept_rows", "deleted_rows", "refused_rows"]
        sums = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
        totals = partial_totals.groupBy("source", "bucket").agg(
            F.sum("users").alias("users"), *sum_counts(), *sums
        )
        is_sealed = self._is_sealed("bucket").alias("is_sealed")
        return unpivot_to_series(totals, count_columns).select(
            "metric", "bucket", "value", is_sealed, *count_columns
        )

    def _is_sealed(self, time_column: str) -> Column:
        return in_time_range(
            time_column, end=datetime.fromordinal(self.first_open_date().toordinal())
        )

    def _dates(self) -> list[str]:
        return sorted({day for table in self._raw.values() for day in table.dates()})

    def _open_rows(self, dates: list[str]) -> DataFrame:
        first_open = self.first_open_date().isoformat()
        dates = [day for day in dates if day >= first_open]
        return union_all(
            normalize_actions(self._finished(table.read(dates)), table_name)
            for table_name, table in self._raw.items()
        )

    def _finished(self, df: DataFrame) -> DataFrame:
        uncommitted_loads = [
            name
            for attempt in self._loads.names("unfinished/*")
            for name in attempt.split("-")
        ]
        return df.filter(~col("load").isin(uncommitted_loads)).drop("load")
