"""Prefilter rows by 64-bit fingerprint to reduce shuffle volume. Candidate rows still need an exact comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from pulseband.runtime import (
    BROADCAST_ROW_LIMIT,
    configured,
    materialize,
    get_small_task_settings,
)

# Bloom filter stored as a table: a fingerprint's high bits select a word, and its low 18 bits select three bits in it.
_BLOOM_WORD_INDEX_SQL = f"pmod(shiftright(_fingerprint, 18), {BROADCAST_ROW_LIMIT})"
_BLOOM_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_fingerprint, {shift}) & 63))"
    for shift in (0, 6, 12)
)


def flag_possible_matches(
    df: DataFrame, fingerprint: Column, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if `fingerprint` may be in the single-column `lookup_df`. There are no false negatives.

    The broadcast Bloom filter has a bounded size. False positives are rare for up to a few million lookup fingerprints.
    """
    bloom_filter = (
        lookup_df.toDF("_fingerprint")
        .groupBy(expr(f"{_BLOOM_WORD_INDEX_SQL} AS _word"))
        .agg(expr(f"bit_or({_BLOOM_BIT_MASK_SQL}) AS _bits"))
    )
    keyed_df = df.withColumn("_fingerprint", fingerprint).withColumn(
        "_word", expr(_BLOOM_WORD_INDEX_SQL)
    )
    joined_df = keyed_df.join(broadcast(materialize(bloom_filter)), "_word", "left")
    return joined_df.select(
        *df.columns,
        expr(f"(({_BLOOM_BIT_MASK_SQL}) & ~ifnull(_bits, 0)) = 0").alias(flag_col),
    )


def flag_possible_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `maybe_repeated` flag. False guarantees that the row is unique on `columns`, using null-safe equality."""
    fingerprint = xxhash64(*columns)
    spark = df.sparkSession
    duplicate_fingerprints = (
        df.groupBy(fingerprint).count().filter("count > 1").drop("count")
    )
    with configured(spark, get_small_task_settings(spark)):
        return flag_possible_matches(
            df, fingerprint, duplicate_fingerprints, "maybe_repeated"
        )
