"""Output tables: plain Parquet partitioned by date, with idempotent writes.

A write only touches the partitions it has rows for. Each table supports one writer at a time. Dates are
passed as ISO strings; there is only one per calendar day, regardless of table size.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from pulseband.functions.clock import (
    SLOTS_PER_DAY,
    steps_to_dates,
    in_steps,
    timestamp_to_step,
)
from pulseband.runtime import spread
from pulseband.sources.folders import Folder

# A closed date partition is compacted once it has more loads than this.
MAX_LOADS_PER_DATE = 32

# Readers skip whole Parquet pages, so small pages reduce the data read outside the requested buckets.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class DatePartitionedTable:
    """A table partitioned as `dt=<date of the dated_by column>`.

    Set `bulky` if partition size grows with traffic: large partitions are then split across many tasks and
    files. These files are sorted by time and include a `step` column, because Spark can skip data using integer
    statistics but not TIMESTAMP_NTZ statistics. Otherwise each partition is a single file.
    """

    _partitions = ("dt",)
    _gathers_dates = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str,
        bulky: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.bulky = bulky
        self.columns = StructType.fromDDL(schema).names
        self.dated_by = dated_by
        self._date = expr(f"CAST(CAST({dated_by} AS DATE) AS STRING)")
        self._file_schema = f"step bigint, {schema}" if bulky else schema
        self._folder = Folder(spark, path)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing any other partition."""
        return self._scan(dates).drop("step")

    def read_buckets(self, steps: Collection[int]) -> DataFrame:
        """Read the buckets with the given steps. A `bulky` table skips files and pages outside them."""
        return (
            self._with_step(self._scan(steps_to_dates(steps)))
            .filter(in_steps(steps))
            .drop("step")
        )

    def read_alongside(self, rows: DataFrame) -> DataFrame:
        """Like `read_buckets`, but read the buckets that `rows` fall into, even for extreme timestamps."""
        date_by_step = dict(
            self._with_step(rows)
            .select("step", self._date)
            .dropna()
            .distinct()
            .collect()
        )
        return (
            self._with_step(self._scan(set(date_by_step.values())))
            .filter(in_steps(date_by_step))
            .drop("step")
        )

    def steps_of(self, rows: DataFrame) -> dict[int, int]:
        """Return the row count for each bucket in `rows`, keyed by step."""
        return dict(self._with_step(rows).groupBy("step").count().dropna().collect())

    def dates_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition dates of `rows`."""
        return {
            date for (date,) in rows.select(self._date).dropna().distinct().collect()
        }

    def dates(self) -> list[str]:
        """List the dates of all existing partitions, including empty ones."""
        return [name.removeprefix("dt=") for name in self._folder.names("dt=*")]

    def holds_any(self, dates: Collection[str]) -> bool:
        """Return whether a partition, even an empty one, exists for any of the given dates."""
        return bool(self._folders(dates))

    def _scan(self, dates: Collection[str] | None) -> DataFrame:
        paths = [self.path] if dates is None else self._folders(dates)
        return (
            self.spark.read.schema(self._file_schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("dt")
        )

    def _with_step(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if "step" in rows.columns
            else rows.withColumn("step", timestamp_to_step(self.dated_by))
        )

    def _folders(self, dates: Collection[str]) -> list[str]:
        return [
            f"{self.path}/dt={date}"
            for date in sorted(dates)
            if self._folder.has(f"dt={date}")
        ]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows` using dynamic partition overwrite."""
        rows = rows.selectExpr(*self.columns).withColumn("dt", self._date)
        if self.bulky:
            rows = rows.hint("rebalance", "dt") if self._gathers_dates else rows
            rows = self._with_step(rows).sortWithinPartitions(*self._partitions, "step")
        else:
            rows = spread(rows, "dt")
        writer = rows.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **_PARQUET_PAGE_OPTIONS
        )
        writer.partitionBy(*self._partitions).parquet(self.path)

    def blank(self, dates: Collection[str]) -> None:
        """Truncate the given date partitions, which `replace` cannot do."""
        for partition_path in self._folders(dates):
            self.read([]).write.mode("overwrite").parquet(partition_path)


class KeyedTable(DatePartitionedTable):
    """A date-partitioned table with one row per key, updated by upserts. The key must determine the date.

    Overwriting partitions is not atomic, so merged partitions are first staged in `<path>.journal`. If the
    swap is interrupted, `read` serves those dates from the journal and the next upsert completes the swap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema, dated_by)
        self.keys = list(keys)
        self._journal = Folder(spark, f"{path}.journal")

    def _scan(self, dates: Collection[str] | None) -> DataFrame:
        df = super()._scan(dates)
        if not self._journal.has("swapping"):
            return df
        merged_df = (
            self._merged()
            if dates is None
            else self._merged().filter(self._date.isin(set(dates)))
        )
        return df.filter(~self._date.isin(self.dates_of(merged_df))).union(merged_df)

    def upsert(self, rows: DataFrame, retract: DataFrame | None = None) -> None:
        """Upsert `rows` by key, and delete the keys in `retract` that are not also in `rows`."""
        changes_df = rows.selectExpr(*self.columns, "true AS stays")
        if retract is not None:
            changes_df = changes_df.unionByName(
                retract.select(self.keys), allowMissingColumns=True
            )
        changes_df = save(changes_df, f"{self._journal.path}/changes")
        if self._journal.has("swapping"):
            self._swap()
        rows = changes_df.filter("stays").drop("stays")
        dates = self.dates_of(changes_df)
        if self.holds_any(dates):
            unchanged_df = self.read(dates).join(changes_df, self.keys, "left_anti")
            merged_df = save(
                unchanged_df.unionByName(rows), f"{self._journal.path}/merged"
            )
            if retract is not None:
                self.blank(dates - self.dates_of(merged_df))
            self._journal.touch("settled")
            self._journal.rename("settled", "swapping")
            self._swap()
        elif dates:
            self.replace(rows)

    def _merged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self._journal.path}/merged"
        )

    def _swap(self) -> None:
        self.replace(self._merged())
        self._journal.rename("swapping", "settled")


class LoadPartitionedTable(DatePartitionedTable):
    """A `bulky` table written in incremental loads and partitioned as `dt=<date>/load=<name>`.

    A date can be compacted into a single load. Like an upsert, compaction is staged in `<path>.journal`: if it is
    interrupted, `read` serves that date from the journal and the next write completes it.

    Set `gathers_dates=False` to write without a shuffle when each task's rows already span only a few dates.
    """

    _partitions = ("dt", "load")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str,
        gathers_dates: bool = True,
    ):
        super().__init__(spark, path, f"{schema}, load string", dated_by, bulky=True)
        self._gathers_dates = gathers_dates
        self._journal = Folder(spark, f"{path}.journal")
        self._own_loads = set()

    def _scan(self, dates: Collection[str] | None) -> DataFrame:
        df = super()._scan(dates)
        pending_date = self._unsettled_date()
        if pending_date is None or (dates is not None and pending_date not in dates):
            return df
        return df.filter(self._date != pending_date).union(self._compacted())

    def put(self, load: int | str, rows: DataFrame) -> None:
        """Write a load. Writing the same load again overwrites it on every date that has not been compacted."""
        self._settle()
        if self._journal.has(f"loads/{load}"):
            for date in self.dates_of_load(load):
                self.read([]).drop("load").write.mode("overwrite").parquet(
                    f"{self.path}/dt={date}/load={load}"
                )
        self._journal.touch(f"loads/{load}")
        self.replace(rows.withColumn("load", lit(str(load))))

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as a new load."""
        self._settle()
        self.replace(rows.withColumn("load", lit(uuid.uuid4().hex)))

    def new_load(self) -> str:
        """Generate a unique load ID, whose files `release` can therefore safely delete."""
        self._own_loads.add(load := uuid.uuid4().hex)
        return load

    def release(self, dates: Collection[str]) -> list[str]:
        """Delete this instance's `new_load` loads from `dates`. Return the partition paths that still have loads."""
        for date in dates:
            for load in self._own_loads:
                self._folder.discard(f"dt={date}/load={load}")
        return [
            f"{self.path}/dt={date}"
            for date in dates
            if self._folder.names(f"dt={date}/load=*")
        ]

    def dates_of_load(self, load: int | str) -> set[str]:
        """Return the dates that have a partition for `load`, including empty ones."""
        return {
            partition.removeprefix("dt=")
            for partition in self._folder.holders_of(f"load={load}")
        }

    def add_missing(self, rows: DataFrame, key: str, steps: Collection[int]) -> None:
        """Append the rows whose key is not stored yet. `steps` must cover `rows` and any stored duplicates."""
        if self.holds_any(steps_to_dates(steps)):
            rows = rows.join(self.read_buckets(steps), key, "left_anti")
        self.append(rows)

    def compact_closed(
        self, row_counts_by_step: Mapping[int, int], keep: Column | str = "true"
    ) -> None:
        """Compact closed dates that have too many loads, given the `steps_of` counts of the latest load.

        A date is closed once a load's largest bucket falls on a later date. Only the previous day and the dates
        that the load touched can have changed, so no others are checked.
        """
        if row_counts_by_step:
            previous_day_step = (
                max(row_counts_by_step, key=row_counts_by_step.get) - SLOTS_PER_DAY
            )
            (latest_closed_date,) = steps_to_dates([previous_day_step])
            for date in sorted(
                steps_to_dates([*row_counts_by_step, previous_day_step])
            ):
                if (
                    date <= latest_closed_date
                    and len(self._folder.names(f"dt={date}/load=*"))
                    > MAX_LOADS_PER_DATE
                ):
                    self.compact(date, keep)

    def compact(self, date: str, keep: Column | str = "true") -> None:
        """Rewrite a date partition as a single time-sorted load, retaining only the rows that match `keep`."""
        self._settle()
        df = self._scan([date]).filter(keep).withColumn("load", lit("compacted"))
        df.orderBy("step").write.mode("overwrite").parquet(
            f"{self._journal.path}/compacted"
        )
        self._journal.write("settled", date.encode())
        self._journal.rename("settled", "swapping")
        self._settle()

    def _unsettled_date(self) -> str | None:
        return (
            self._journal.read("swapping").decode()
            if self._journal.has("swapping")
            else None
        )

    def _compacted(self) -> DataFrame:
        return self.spark.read.schema(self._file_schema).parquet(
            f"{self._journal.path}/compacted"
        )

    def _settle(self) -> None:
        if date := self._unsettled_date():
            writer = (
                self._compacted()
                .sortWithinPartitions("load", "step")
                .write.mode("overwrite")
            )
            writer = writer.options(
                partitionOverwriteMode="static", **_PARQUET_PAGE_OPTIONS
            )
            writer.partitionBy("load").parquet(f"{self.path}/dt={date}")
            self._journal.rename("swapping", "settled")
