"""File source for the streaming jobs: a landing directory for Parquet files and its arrival-time clock."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from pulseband.functions.clock import datetime_to_epoch_seconds
from pulseband.runtime import union_all
from pulseband.sources.folders import Folder, HighWaterMark
from pulseband.sources.readers import (
    normalize_actions,
    validate_columns,
    schema_with_sentinels,
)

BATCH_BYTES = 4 << 30

# Source file metadata for each row: the URL-encoded path relative to the table directory, and the modification time.
ORIGIN_SCHEMA = "file string, landed bigint"

# Later than any timestamp, even one from a badly skewed clock.
_MAX_EPOCH_SECONDS = 10**12


def read_file_stream(
    spark: SparkSession, schema: StructType | str, path: str, batch_bytes: int
) -> DataFrame:
    """Stream the files under `path`, oldest first, in size-limited micro-batches. Old files are never skipped."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.parquet(Folder(spark, path).path, recursiveFileLookup=True)


def get_delivery_name(file_column: str) -> Column:
    """Return the name of the delivery a file belongs to, which is the first segment of its relative path."""
    return substring_index(file_column, "/", 1)


class Inbox:
    """A landing directory with one subdirectory per table. Each file or directory placed there is a *delivery*.

    Delivery modification times should follow `received_at` order. If deliveries can arrive out of order, set
    `disorder` to the maximum lag; results are delayed by that amount. Rows beyond it go to the job's side table.
    A backlog is processed in micro-batches of `batch_bytes` per table.

    Any number of jobs can share an inbox, but each must then list and track every file. A job that is the only
    consumer can enable `archive`: consumed files move to `archive/<table>/<batch>`, where they are retained but
    never listed again, so the job can run indefinitely. Deliveries must then land atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        disorder: timedelta = timedelta(0),
        batch_bytes: int = BATCH_BYTES,
        archive: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.disorder = disorder
        self.batch_bytes = batch_bytes
        self.archive = archive
        self._folder = Folder(spark, path)
        self._clock = HighWaterMark(spark, f"{path}/clock")

    def stream(self, table: str) -> DataFrame:
        """Stream a table's rows with their source file metadata. A file with a missing column fails the query."""
        df = read_file_stream(
            self.spark,
            schema_with_sentinels(table),
            f"{self.path}/{table}",
            self.batch_bytes,
        )
        file_expr = f"substring_index(_metadata.file_path, '/{table}/', -1) AS file"
        landed_expr = "unix_millis(_metadata.file_modification_time) AS landed"
        return validate_columns(df, table).selectExpr(
            *df.columns, file_expr, landed_expr
        )

    def actions(self, tables: Sequence[str]) -> DataFrame:
        """Union the action tables into one stream with a `source` column."""
        return union_all(
            normalize_actions(self.stream(table), table, "file", "landed")
            for table in tables
        )

    def files(self, table: str) -> set[str]:
        """List a table's files currently in the inbox, in the same format as the `file` column."""
        return {
            quote(path.removeprefix(f"{table}/")) for path in self._folder.files(table)
        }

    def retire(self, table: str, files: set[str], batch: str) -> None:
        """Archive consumed files, moving fully consumed directories as a whole. This is idempotent."""
        for delivery, delivery_files in groupby(
            sorted(map(unquote, files)), key=lambda file: file.partition("/")[0]
        ):
            consumed_paths = {f"{table}/{file}" for file in delivery_files}
            is_fully_consumed = consumed_paths.issuperset(
                self._folder.files(f"{table}/{delivery}")
            )
            for path in (
                [f"{table}/{delivery}"] if is_fully_consumed else consumed_paths
            ):
                self._folder.publish(
                    path, f"archive/{table}/{batch}/{path.removeprefix(f'{table}/')}"
                )

    def advance_clock(self, timestamp: datetime) -> None:
        """Declare that all rows received before `timestamp` have landed, so an idle table does not block progress."""
        self._clock.raise_to(datetime_to_epoch_seconds(timestamp))

    def close(self) -> None:
        """Signal the end of the input, which closes all open buckets."""
        self._clock.raise_to(_MAX_EPOCH_SECONDS)

    def declared_clock(self) -> int:
        """Return the latest declared time in epoch seconds."""
        return self._clock.value()
