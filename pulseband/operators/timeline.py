"""Time-series building blocks: latest record, as-of join, overlapping time chunks and sequential scan."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    expr,
    floor,
    isnull,
    last,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from pulseband.functions.clock import bucket_to_step
from pulseband.runtime import spread

ScanFunction = Callable[[Iterator[tuple]], Iterable[tuple]]

_ROWS_PER_BATCH = 10_000


def get_latest_records(
    df: DataFrame, keys: Sequence[str], by: str = "bucket"
) -> DataFrame:
    """Return the row with the largest `by` value for each key."""
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(by)))
    return df.withColumn("recency", recency_rank).where("recency = 1").drop("recency")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before it, with nulls where there is no match.

    With `forward`, match the earliest right row at or after it instead. Both sides are unioned and sorted
    per key, which avoids the row explosion of a range join. `right` must be unique on `keys` and `on`.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    right_structs = right.select(*keys, on, struct(*value_cols).alias("mark"))
    order = desc(on) if forward else asc(on)
    window = (
        Window.partitionBy(*keys)
        .orderBy(order, isnull("mark"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    unioned = left.unionByName(right_structs, allowMissingColumns=True)
    matched = unioned.withColumn("found", last("mark", ignorenulls=True).over(window))
    return matched.where("mark IS NULL").select(*left.columns, "found.*")


def is_in_effect(
    settings: DataFrame, start_step: str = "step", end_step: str = "step"
) -> Column:
    """Return whether a `settings` row is in effect at any step from `start_step` to `end_step`, inclusive.

    Always true unless `settings` has the validity columns `first_step` and `last_step`.
    """
    return expr(
        f"first_step <= {end_step} AND last_step >= {start_step}"
        if "first_step" in settings.columns
        else "true"
    )


def apply_in_time_chunks(
    series: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lookback_steps: int,
    chunk_steps: int,
) -> DataFrame:
    """Apply `transform` to `series` in parallel time chunks of `chunk_steps` steps.

    `transform` must partition by the chunk id column `stretch` and look back at most `lookback_steps` steps.
    Those preceding rows are replicated into each chunk, so the result matches an unchunked run.
    """
    own_chunk, last_chunk = (
        floor((bucket_to_step("bucket") + offset) / chunk_steps)
        for offset in (0, lookback_steps)
    )
    transformed = transform(
        series.withColumn("stretch", explode(sequence(own_chunk, last_chunk)))
    )
    return transformed.where(col("stretch") == own_chunk).drop("stretch")


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    scan_fn: ScanFunction,
    output_schema: str,
) -> DataFrame:
    """Run a stateful scan over each series, for recurrences that window functions cannot express.

    `scan_fn` receives the `input_cols` of one series as tuples, sorted by the first column, and yields tuples
    matching `output_schema`. Spark partitions and sorts the rows, then streams them in Arrow batches, so a
    series is never fully loaded into memory. Define `scan_fn` as a nested function so that it is serialized
    with the task and executors do not need this package installed.
    """
    df = df.select(*keys, *input_cols)
    schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(output_schema).fields
    )
    num_keys, column_names = len(keys), schema.names

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            record
            for batch in batches
            for record in batch.itertuples(index=False, name=None)
        )
        results = (
            key + result
            for key, series in groupby(records, key=lambda record: record[:num_keys])
            for result in scan_fn(record[num_keys:] for record in series)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pd.DataFrame.from_records(chunk, columns=column_names)

    return (
        spread(df, *keys)
        .sortWithinPartitions(*keys, input_cols[0])
        .mapInPandas(scan_partition, schema)
    )
