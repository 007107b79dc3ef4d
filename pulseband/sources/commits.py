"""Tables that support concurrent writers, coordinated only through a shared folder.

Storage is append-only and lock-free. A writer stages a draft in its own folder and then renames it to the next free
entry number, so commits are atomic and a crashed writer leaves only an uncommitted draft. This requires a file
system with atomic directory renames, such as HDFS or a local file system.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, split_part, struct
from pyspark.sql.types import StructType

from pulseband.sources.folders import Folder

# Compaction fan-in: the number of entries per bundle, and of bundles per bundle at the next level.
BUNDLE = 16


class CommitConflictError(RuntimeError):
    """Raised when another writer has committed to the log since it was read."""


class CommitLog:
    """An append-only log of entries numbered consecutively from 1, each with rows matching `schema` and JSON metadata.

    Entries are also compacted into bundles, so a read opens O(log n) folders for a log of n entries. During
    compaction, `condense` may drop rows that are superseded by others in the same bundle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self._condense = condense or (lambda df: df)

    def last(self) -> int:
        """Return the latest entry number, or 0 if the log is empty. Uses binary search to avoid listing entries."""
        upper_bound = 1
        while self._folder.has(f"entries/{upper_bound}"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._folder.has(f"entries/{number}"),
        )

    def note(self, number: int) -> dict:
        """Return an entry's metadata, or an empty dict if `number` is 0."""
        return (
            json.loads(self._folder.read(f"entries/{number}/note.json"))
            if number
            else {}
        )

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the entries in the range (`after`, `until`], with each row's entry number in the `entry` column."""
        rows = self._scan(*self._cover(after, self.last() if until is None else until))
        entry_from_path = split_part("_metadata.file_path", lit("/"), lit(-3))
        return rows.withColumn(
            "entry", coalesce("entry", entry_from_path.try_cast("long"))
        )

    def draft(self, rows: DataFrame) -> str:
        """Stage `rows` as a draft that is invisible to readers, and return the relative path to pass to `commit`."""
        fields = StructType.fromDDL(self._schema)
        return self._write(
            rows.select(*(col(field.name).cast(field.dataType) for field in fields))
        )

    def drafted(self, draft_path: str) -> DataFrame:
        """Read the rows of an uncommitted draft."""
        return self._scan(draft_path).drop("entry")

    def commit(
        self, draft_path: str, metadata: dict | None = None, after: int | None = None
    ) -> int:
        """Commit a draft as the next entry and return its number.

        For optimistic concurrency control, set `after` to the last entry the draft was derived from.
        `CommitConflictError` is raised if another writer has committed since that entry.
        """
        self._folder.write(
            f"{draft_path}/note.json", json.dumps(metadata or {}).encode()
        )
        number = 1 + (self.last() if after is None else after)
        while not self._folder.claim(draft_path, f"entries/{number}"):
            if after is not None:
                raise CommitConflictError(
                    f"Another writer has added entry {number} to {self._folder.path}."
                )
            number += 1
        bundle_size = BUNDLE
        while number % bundle_size == 0:
            bundle_path = self._write(
                self._condense(self.read(number - bundle_size, number))
            )
            self._folder.claim(
                bundle_path, f"bundles/{number - bundle_size + 1}-{number}"
            )
            bundle_size *= BUNDLE
        return number

    def append(
        self, rows: DataFrame, metadata: dict | None = None, after: int | None = None
    ) -> int:
        """Stage and commit `rows` in one call, and return the new entry number."""
        return self.commit(self.draft(rows), metadata, after)

    def _write(self, rows: DataFrame) -> str:
        draft_path = f"drafts/{uuid.uuid4().hex}"
        rows.hint("rebalance").write.parquet(f"{self._folder.path}/{draft_path}/rows")
        return draft_path

    def _scan(self, *folders: str) -> DataFrame:
        paths = (f"{self._folder.path}/{folder}/rows" for folder in folders)
        return self.spark.read.schema(f"{self._schema}, entry bigint").parquet(
            *paths, recursiveFileLookup=True
        )

    def _cover(self, after: int, until: int) -> Iterator[str]:
        """Yield the fewest folders that cover (`after`, `until`]. A bundle may be missing if its writer crashed."""
        while after < until:
            size = 1
            while after % (size * BUNDLE) == 0 and after + size * BUNDLE <= until:
                size *= BUNDLE
            while size > 1 and not self._folder.has(
                f"bundles/{after + 1}-{after + size}"
            ):
                size //= BUNDLE
            yield (
                f"bundles/{after + 1}-{after + size}"
                if size > 1
                else f"entries/{after + 1}"
            )
            after += size


class ConcurrentTable:
    """A table with one row per key that supports upserts from any number of concurrent writers.

    Each write has a `revision`, such as the timestamp of its input data. For each key the highest revision wins, with
    ties going to the later commit. A slow writer therefore cannot overwrite a newer row, and writes with different
    revisions are order-independent and idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        log_schema = (
            f"{schema}, stays boolean, first_revision bigint, last_revision bigint"
        )
        self.log = CommitLog(spark, path, log_schema, self._winners)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of log entry `version`."""
        return self.with_revisions(version).select(self.columns)

    def with_revisions(self, version: int | None = None) -> DataFrame:
        """Like `read`, but include the `first_revision` and `last_revision` that wrote each row."""
        return (
            self._winners(self.log.read(until=version))
            .filter("stays")
            .drop("stays", "entry")
        )

    def prepare(
        self, rows: DataFrame, revision: int, retract: DataFrame | None = None
    ) -> str:
        """Stage an upsert and return its draft path. It takes effect once committed to `log`."""
        changes = rows.selectExpr(
            *self.columns, "true AS stays", f"{revision} AS first_revision"
        )
        if retract is not None:
            changes = changes.unionByName(
                retract.selectExpr(*self.keys, "false AS stays"),
                allowMissingColumns=True,
            )
        return self.log.draft(changes.withColumn("last_revision", lit(revision)))

    def upsert(
        self, rows: DataFrame, revision: int, retract: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key, and delete any keys in `retract` that are not also in `rows`."""
        self.log.commit(self.prepare(rows, revision, retract))

    def _winners(self, changes: DataFrame) -> DataFrame:
        payload = struct(*changes.drop(*self.keys, "first_revision").columns)
        latest = max_by(payload, struct("last_revision", "entry", "stays")).alias(
            "winner"
        )
        merged = changes.groupBy(self.keys).agg(
            latest, F.min("first_revision").alias("first_revision")
        )
        return merged.select("*", "winner.*").select(changes.columns)
