"""Helpers for joining per-document verdicts back to their source rows without shuffling the text in between."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from pulseband.runtime import broadcast_if_small


def document_key() -> Column:
    """Build a composite key of `doc_id` and a text hash, which distinguishes documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def join_verdicts(
    docs: DataFrame, verdicts: DataFrame, narrow: bool = True
) -> tuple[DataFrame, str]:
    """Left join `verdicts` (`document`, `verdict`) to `docs`, returning the result and the new column's name.

    The column is null for documents with no verdict. Only `narrow` (fixed-width) verdicts may be broadcast.
    """
    key_column = unique_column_name(docs, "document")
    verdict_column = unique_column_name(docs, "verdict")
    lookup_df = verdicts.select(
        col("document").alias(key_column), col("verdict").alias(verdict_column)
    )
    lookup_df = broadcast_if_small(lookup_df) if narrow else lookup_df
    return (
        docs.join(lookup_df, document_key() == col(key_column), "left").drop(
            key_column
        ),
        verdict_column,
    )


def deduplicate_documents(
    docs: DataFrame, is_duplicate: Column, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per document key and `partition_by` values. Only rows flagged by `is_duplicate` are shuffled."""
    selected_row = min_by(struct("*"), xxhash64(to_json(struct("*")))).alias("row")
    deduplicated = (
        docs.filter(is_duplicate)
        .groupBy(struct(document_key(), *partition_by).alias("key"))
        .agg(selected_row)
        .select("row.*")
    )
    return docs.filter(~coalesce(is_duplicate, lit(False))).union(deduplicated)


def rewrite_text(
    docs: DataFrame, condition: Column, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Apply `rewrite` to the text of rows matching `condition`, and update `n_chars` if that column exists."""
    docs = docs.withColumn(
        "text", when(condition, rewrite(col("text"))).otherwise(col("text"))
    )
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", when(condition, length).otherwise(col("n_chars")))
