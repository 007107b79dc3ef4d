"""Spark session setup, shared scratch storage, and helpers for persisting and combining DataFrames."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct

from pulseband.sources.folders import Folder

BROADCAST_ROW_LIMIT = 500_000

# In a hash table or sort buffer, action rows take about 20 times their compressed size.
TASK_BYTES = 8 << 20
_MIN_SHUFFLE_PARTITIONS = 512

# Keep a task's sketches (up to 16 KB each) in a hash table. By default, Spark falls back to sort-based
# aggregation after 128 groups.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}

_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Resource sizing is left to spark-submit or `settings`."""
    builder = (
        SparkSession.builder.appName("pulseband")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=SKETCH_SETTINGS | (settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings and restore them on exit. Streams started inside the block keep the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that scale task count with input size, keeping tasks small for stages that buffer rows in memory.

    Files are split at `TASK_BYTES`. Shuffles start with many small partitions, which AQE coalesces up to that size.
    """
    num_partitions = max(get_shuffle_partitions(spark), _MIN_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="pulseband-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"{label}-{uuid.uuid4().hex}"
    try:
        yield Folder(spark, f"{shared_folder.path}/{name}").path
    finally:
        shared_folder.discard(name)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per SparkContext, so it need not be installed on them."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = Folder(spark, new_scratch_folder(spark, "source"))
    folder.write("pulseband-source.zip", buffer.getvalue())
    context.addPyFile(f"{folder.path}/pulseband-source.zip")
    _contexts_with_package.add(context)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, which unlike a checkpoint supports column pruning.

    Upstream shuffle files are cleaned up as soon as the write finishes.
    """
    return _write_and_reload(rows, new_scratch_folder(rows.sparkSession, label))


@contextmanager
def stored_meanwhile(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `store`, but delete the table on exit. Derived DataFrames must be materialized before then."""
    with temporary_folder(rows.sparkSession, label) as path:
        yield _write_and_reload(rows, f"{path}/table")


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors' local disks for the duration of the block, so they need not fit in memory.

    To free up disk space, each query in the block cleans up its shuffle files as soon as it finishes.
    """
    try:
        with configured(
            rows.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist(blocking=True)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize a narrow join side and add a broadcast hint if it has at most `limit` rows.

    AQE only detects that a derived side is small after it has started shuffling the other side.
    Counting first avoids that shuffle. A larger side is returned without a hint.
    """
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= limit else rows


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition aggregated rows by `keys` into a fixed number of partitions to preserve parallelism.

    AQE sizes partitions by bytes, so it would coalesce a small table into one task regardless of compute cost.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def with_columns_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns while preventing the optimizer from inlining their expressions.

    Predicate pushdown through `withColumns` copies an expression into every reference, which compounds across
    chained transformations. These columns come from a generator, so filters on them cannot be pushed down.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
