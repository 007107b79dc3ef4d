"""Skew-resistant joins and running aggregates that keep a hot key from overloading a single task."""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from pulseband.runtime import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    materialize,
    get_shuffle_partitions,
)

SAMPLE_FRACTION = 1 / 32

# A key is hot if it exceeds half of an average partition and has enough sampled rows for a reliable estimate.
_SALTS_PER_TASK = 2
_MIN_SAMPLE_COUNT = 8


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key in `sample` and the number of salts to split it across.

    There are at most twice as many hot keys as shuffle partitions, so the result is always safe to broadcast.
    Sampling affects only how rows are partitioned, never the query result.
    """
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(sample.sparkSession)
    key_counts = sample.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    key_fraction = col("count") / key_counts.select(F.sum("count")).scalar()
    hot_keys = key_counts.withColumn("_parts", ceil(key_fraction * total_salts)).filter(
        f"_parts > 1 AND count >= {_MIN_SAMPLE_COUNT}"
    )
    return materialize(hot_keys.drop("count"))


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        rows.withColumn("_key_hash", xxhash64(*keys))
        .join(broadcast(hot_keys), "_key_hash", "left")
        .drop("_key_hash")
    )


def with_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add a `_salt` column: a 1-based salt hashed from `spread_by` for hot keys, and 0 for all other keys."""
    salt = coalesce(pmod(xxhash64(*spread_by), col("_parts")) + 1, lit(0))
    return (
        _with_salt_counts(rows, hot_keys, keys).withColumn("_salt", salt).drop("_parts")
    )


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys in `rows` and replicating their `side` rows for each salt.

    Hot keys are detected by sampling `rows`. Pass `keys_from` to sample a cheaper DataFrame with the same keys.
    """
    hot_keys = find_hot_keys(
        (rows if keys_from is None else keys_from).sample(SAMPLE_FRACTION, seed=0), keys
    )
    salts = coalesce(sequence(lit(1), "_parts"), array(lit(0)))
    replicated_side = (
        _with_salt_counts(side, hot_keys, keys)
        .withColumn("_salt", explode(salts))
        .drop("_parts")
    )
    return (
        with_salt(rows, hot_keys, keys, spread_by)
        .join(replicated_side.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a narrow `side` to `rows`, using a broadcast join if it has at most `limit` rows, else a salted join."""
    side = materialize(side)
    if side.count() <= limit:
        return rows.join(broadcast(side), list(keys), how)
    return salted_join(rows, side, keys, spread_by, how)


def prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    order: Sequence[Column | str],
    sums: dict[str, Column],
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` of non-negative values over each key's preceding rows, or 0 if there are none.

    `chunk_id` splits a key's rows into chunks that fit in one task, and must be non-decreasing along `order`.
    Chunks are scanned in parallel, and only their totals are scanned sequentially. Keys must not be null, and
    `rows` is read twice.
    """
    scans = [(name, value, F.sum, add) for name, value in sums.items()]
    scans += [(name, value, F.max, greatest) for name, value in (maxima or {}).items()]
    across_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_chunk = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    rows = rows.withColumn("_stretch", chunk_id)
    chunk_totals = rows.groupBy(*keys, "_stretch").agg(
        *[agg_fn(value).alias(name) for name, value, agg_fn, _ in scans]
    )
    prefix = struct(
        *[
            zeroifnull(agg_fn(name).over(across_chunks)).alias(name)
            for name, _, agg_fn, _ in scans
        ]
    )
    chunk_prefixes = broadcast_if_small(
        chunk_totals.select(*keys, "_stretch", prefix.alias("_carried"))
    )
    result_cols = {
        name: combine(
            col("_carried")[name], zeroifnull(agg_fn(value).over(within_chunk))
        )
        for name, value, agg_fn, combine in scans
    }
    return (
        rows.join(chunk_prefixes, [*keys, "_stretch"])
        .withColumns(result_cols)
        .drop("_stretch", "_carried")
    )
