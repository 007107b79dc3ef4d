"""Batch readers. A data directory stores each table as `<name>.parquet`, either a file or a directory of files.

Action tables may be partitioned as `dt=<date of time>`, in which case time-range reads use partition pruning.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from pulseband.functions.clock import dates_between, to_naive_utc, in_time_range
from pulseband.runtime import union_all
from pulseband.sources.folders import Folder
from pulseband.sources.schemas import ACTION_TABLES, SCHEMAS, SOURCE_OF_TABLE

# One sentinel per data type. Each never occurs in real data and falls outside any real file's min/max statistics.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "double": "-1.797e308D",
    "string": "'\U0010ffff absent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000037'",
}
_TIMESTAMP_COLUMNS = ("time", "received_at")


class MissingColumnError(ValueError):
    """Raised when an input file is missing a column of the declared schema."""


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def schema_with_sentinels(table: str) -> StructType:
    """Return the declared schema with sentinel defaults for columns that are missing from a file.

    Spark would otherwise fill them with nulls, and a metric would silently drop to zero.
    """
    fields = SCHEMAS[table]
    return StructType(
        [
            StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _get_sentinel(f)})
            for f in fields
        ]
    )


def missing_column_check_sql(table: str, columns: Collection[str]) -> tuple[str, str]:
    """Return a SQL predicate and error message for rows whose source file is missing any of `columns`.

    The rows must be read with `schema_with_sentinels`. The message names the file and the missing columns.
    """
    checks = {
        name: f"{name} = {_get_sentinel(SCHEMAS[table][name])}" for name in columns
    }
    missing_names = ", ".join(
        f"if({check}, '{name}', NULL)" for name, check in checks.items()
    )
    message = f"'File ' || _metadata.file_path || ' of table {table} lacks the column(s): ' || concat_ws(', ', {missing_names})"
    return " OR ".join(checks.values()), message


def _require_columns_sql(table: str, columns: Collection[str], value_expr: str) -> str:
    """Return SQL that evaluates to `value_expr`, or raises if the row's source file is missing any of `columns`."""
    is_missing, message = missing_column_check_sql(table, columns)
    return f"if({is_missing}, raise_error({message}), {value_expr})"


def _validated_arrival_sql(table: str) -> str:
    return _require_columns_sql(table, ["received_at"], "received_at")


def validate_columns(df: DataFrame, table: str) -> DataFrame:
    """Add a check that fails the query if a file is missing any column. Read `df` with `schema_with_sentinels`."""
    return df.filter(_require_columns_sql(table, SCHEMAS[table].names, "true"))


def _validate_action_columns(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Validate and union action tables. Unlike `validate_columns`, this preserves column pruning.

    The executors scan for sentinels eagerly, and Parquet footer statistics let them skip all rows of a valid file.
    Spark ignores timestamp statistics, so the two timestamp columns are instead checked when a query reads them.
    """
    error_dfs, action_dfs = [], []
    for table, df in dfs_by_table.items():
        is_missing, message = missing_column_check_sql(
            table,
            [name for name in SCHEMAS[table].names if name not in _TIMESTAMP_COLUMNS],
        )
        error_dfs.append(df.filter(is_missing).selectExpr(f"{message} AS problem"))
        # Validate `time` in a filter so that time-range predicates can still be pushed down to the scan.
        checked_df = df.filter(_require_columns_sql(table, ["time"], "true"))
        action_dfs.append(
            normalize_actions(
                checked_df.withColumn(
                    "received_at", F.expr(_validated_arrival_sql(table))
                ),
                table,
            )
        )
    for (error_message,) in union_all(error_dfs).orderBy("problem").take(1):
        raise MissingColumnError(error_message)
    return union_all(action_dfs)


def _align_columns_sql(table: str, target_table: str) -> list[str]:
    """Return SQL expressions that align `table` to the schema of `target_table`. The casts drop sentinel metadata."""
    source_columns = SCHEMAS[table].names
    target_schema = SCHEMAS[target_table]
    exprs = [name if name in source_columns else "NULL" for name in target_schema.names]
    return [
        f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"
        for expr, field in zip(exprs, target_schema)
    ]


def _files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(schema_with_sentinels(table)).parquet(
        f"{data_dir}/{table}.parquet"
    )


def _filter_date_partitions(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start and "dt" in df.columns:
        df = df.filter(col("dt") >= to_naive_utc(start).date())
    if end and "dt" in df.columns:
        df = df.filter(col("dt") <= (to_naive_utc(end) - timedelta.resolution).date())
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Every file must contain all declared columns."""
    return validate_columns(_files(spark, data_dir, table), table).selectExpr(
        *_align_columns_sql(table, table)
    )


def read_arrivals(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's `received_at` column. No other column is read or validated."""
    return _files(spark, data_dir, table).selectExpr(
        f"{_validated_arrival_sql(table)} AS received_at"
    )


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, such as its `location`."""
    (description,) = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    ).first()
    return json.loads(description)


def read_action_files(
    spark: SparkSession, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read actions from the files or directories given for each action table."""
    readers = {
        table: spark.read.schema(schema_with_sentinels(table)).options(
            recursiveFileLookup=True
        )
        for table in paths
    }
    return _validate_action_columns(
        {table: reader.parquet(*paths[table]) for table, reader in readers.items()}
    )


def read_named_actions(
    spark: SparkSession,
    names: Sequence[str],
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read actions from the feed and message Parquet tables registered in the catalog.

    If both `start` and `end` are given, the tables must be partitioned by `dt` and only matching partitions are read.
    """
    paths = {}
    for table, name in zip(ACTION_TABLES, names, strict=True):
        metadata = describe_table(spark, name)
        folder = Folder(spark, metadata["location"])
        paths[table] = [folder.path]
        if start and end:
            if metadata.get("partition_columns", [])[:1] != ["dt"]:
                raise ValueError(f"Table {name} is not partitioned by dt first.")
            paths[table] = [
                f"{folder.path}/dt={day}"
                for day in dates_between(start, end)
                if folder.has(f"dt={day}")
            ]
    return read_action_files(spark, paths).filter(in_time_range("time", start, end))


def normalize_actions(df: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Project an action table onto the schema that all operators expect: `source` plus the feed columns."""
    return df.selectExpr(
        f"'{SOURCE_OF_TABLE[table]}' AS source",
        *_align_columns_sql(table, "feed_actions"),
        *extra_columns,
    )


def read_actions(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    tables: Sequence[str] = ACTION_TABLES,
) -> DataFrame:
    """Read the action tables as one DataFrame with a `source` column, optionally filtered to [`start`, `end`)."""
    dfs_by_table = {
        table: _filter_date_partitions(_files(spark, data_dir, table), start, end)
        for table in tables
    }
    return _validate_action_columns(dfs_by_table).filter(
        in_time_range("time", start, end)
    )


def read_loads(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime]
) -> dict[int, DataFrame]:
    """Split actions into loads at the arrival-time `cutoffs`, numbered from 1. The last load holds the remainder."""
    actions = read_actions(spark, data_dir)
    time_ranges = pairwise([None, *cutoffs, None])
    return {
        load_id: actions.filter(in_time_range("received_at", *bounds))
        for load_id, bounds in enumerate(time_ranges, start=1)
    }


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed actions."""
    return read_actions(spark, data_dir, tables=["feed_actions"])


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message actions."""
    return read_actions(spark, data_dir, tables=["message_actions"])


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metric catalog: one row per metric with its title, links and settings for both detectors."""
    return read_table(spark, data_dir, "metric_catalog")
