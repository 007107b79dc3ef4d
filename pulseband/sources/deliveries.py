"""Split stored tables into deliveries that can be landed one at a time, to replay history through a job."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, floor, lit, lpad

from pulseband.functions.clock import epoch_seconds
from pulseband.runtime import configured, new_scratch_folder, union_all
from pulseband.sources.folders import Folder
from pulseband.sources.readers import read_arrivals, read_table

# Small row groups and input splits let all cores read in parallel, even when a batch has only a few files.
SPLIT_BYTES = 1 << 20

_COPY_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(SPLIT_BYTES),
    # With concurrent file writers, tasks rarely need to sort their rows by delivery.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def delivery_by_arrival_date() -> Column:
    """Return a delivery key that groups rows by arrival date."""
    return col("received_at").cast("date")


def delivery_by_equal_spans(
    spark: SparkSession, data_dir: str, tables: Sequence[str], num_spans: int
) -> Column:
    """Return a delivery key that splits arrival time into `num_spans` equal intervals and sorts chronologically."""
    arrivals = union_all(read_arrivals(spark, data_dir, table) for table in tables)
    bounds = arrivals.selectExpr(
        "min(received_at) AS earliest", "max(received_at) AS latest"
    )
    earliest, latest = (
        bounds.select(epoch_seconds("earliest"), epoch_seconds("latest"))
        .fillna(0)
        .first()
    )
    span_index = floor(
        (epoch_seconds("received_at") - earliest) * num_spans / (latest - earliest + 1)
    )
    return lpad(span_index.cast("string"), 9, "0")


class StagedDeliveries:
    """Unmodified copies of tables, split into deliveries that stay in `waiting` until moved to `<inbox>/<table>`."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._work = Folder(spark, new_scratch_folder(spark, "deliveries"))
        self.inbox = f"{self._work.path}/inbox"
        self.waiting = set()
        self._tables = ()
        self._landed = 0
        self._first_landing = 0

    def cut(self, data_dir: str, tables: Sequence[str], delivery_key: Column) -> None:
        """Stage the `tables` in `data_dir`, partitioned into one delivery per value of `delivery_key`."""
        spark, self._tables = self._spark, tables
        for table in tables:
            Folder(spark, f"{self.inbox}/{table}")
        rows = union_all(
            read_table(spark, data_dir, table).withColumn("table", lit(table))
            for table in tables
        )
        with configured(spark, _COPY_SETTINGS):
            writer = rows.withColumn("delivery", delivery_key).write.option(
                "parquet.block.size", SPLIT_BYTES
            )
            writer.partitionBy("table", "delivery").parquet(
                f"{self._work.path}/waiting"
            )
        self.waiting = {
            dir_name.removeprefix("delivery=")
            for dir_name in self._work.names("waiting/table=*/delivery=*")
        }
        self._first_landing = time.time_ns() // 10**6 - 1_000 * len(self.waiting)

    def land(self, names: Sequence[str]) -> None:
        """Move the named deliveries from `waiting` to the inbox, in the given order."""
        for name in names:
            for table in self._tables:
                if self._work.has(
                    partition_dir := f"waiting/table={table}/delivery={name}"
                ):
                    self._work.set_time(
                        partition_dir, self._first_landing + 1_000 * self._landed
                    )
                    self._work.rename(
                        partition_dir, f"inbox/{table}/{self._landed:09d}"
                    )
            self.waiting.remove(name)
            self._landed += 1
