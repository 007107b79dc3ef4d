"""Incremental file discovery for the two sources, backed by a durable log of previously claimed files."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from pulseband.runtime import configured, materialize, get_shuffle_partitions, union_all
from pulseband.sources.commits import CommitLog
from pulseband.sources.readers import describe_table, read_action_files
from pulseband.sources.schemas import ACTION_TABLES

# A backlog is split into loads of about this many files. The driver collects only one load's paths at a time.
FILES_PER_LOAD = 20_000


def _file_set_digest(condition: Column) -> Column:
    """Return an aggregate that fingerprints the files matching `condition` as [count, XOR of their hashes]."""
    return array(
        count_if(condition),
        zeroifnull(bit_xor(when(condition, xxhash64("table", "file")))),
    )


class LandingZone:
    """Assigns incoming feed and messenger Parquet files to numbered batches, called *loads*.

    Each of the two `sources` is a folder path or, if it has no slash, a table name. Files may land anywhere under it,
    with any name and modification time, and may be deleted once loaded. They must appear atomically and must not be
    rewritten. Names starting with `_` or `.` are treated as in-progress writes. The sources are never modified.
    """

    def __init__(self, spark: SparkSession, sources: Sequence[str], path: str):
        self.spark = spark
        self._sources = dict(zip(ACTION_TABLES, sources, strict=True))
        self._record = CommitLog(spark, path, "table string, file string")

    def claim(self) -> int:
        """Assign all unclaimed files to new loads and return the latest load number.

        No data files are opened, and the anti-join against the log is usually skipped: if the files up to the previous
        maximum modification time still match the previous digest, the new files are exactly those modified later.
        """
        # Cap the partition count. Spark would otherwise size tasks by file size, even though no contents are read.
        with configured(
            self.spark,
            {
                "spark.sql.files.maxPartitionNum": str(
                    get_shuffle_partitions(self.spark)
                )
            },
        ):
            return self._claim(
                union_all(self._list(*source) for source in self._sources.items())
            )

    def _claim(self, landed: DataFrame) -> int:
        last_load = self._record.last()
        last_metadata = self._record.note(last_load)
        is_old = col("landed") <= last_metadata.get("newest", -1)
        max_mtime, digest, old_digest = landed.agg(
            F.max("landed"), _file_set_digest(lit(True)), _file_set_digest(is_old)
        ).first()
        if old_digest == last_metadata.get("digest"):
            new_files = landed.filter(~is_old)
            num_new_files = digest[0] - old_digest[0]
        else:
            new_files = materialize(
                landed.join(
                    self._record.read(until=last_load), ["table", "file"], "left_anti"
                )
            )
            num_new_files = new_files.count()
        num_loads = -(-num_new_files // FILES_PER_LOAD)
        for load_index in range(num_loads):
            metadata = (
                {"newest": max_mtime, "digest": digest}
                if load_index == num_loads - 1
                else {}
            )
            last_load = self._record.append(
                new_files.filter(pmod(xxhash64("file"), lit(num_loads)) == load_index),
                metadata,
                after=last_load,
            )
        return last_load

    def files(self, load: int) -> dict[str, list[str]]:
        """Return the file paths in a load, grouped by table."""
        file_rows = self._record.read(load - 1, load).collect()
        return {
            table: [unquote(row.file) for row in file_rows if row.table == table]
            for table in ACTION_TABLES
        }

    def actions(self, load: int) -> DataFrame:
        """Read the actions in a load without opening or listing any other source files."""
        return read_action_files(self.spark, self.files(load))

    def _list(self, table: str, source: str) -> DataFrame:
        """Return a snapshot of a source's file listing, which stays the same each time it is evaluated."""
        folder = (
            source if "/" in source else describe_table(self.spark, source)["location"]
        )
        listing = self.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        metadata_exprs = (
            "_metadata.file_path AS file",
            "unix_millis(modificationTime) AS landed",
        )
        return listing.selectExpr(f"'{table}' AS table", *metadata_exprs)
