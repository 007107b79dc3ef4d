"""Exact sets of active users per source and bucket, updated incrementally with each load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pulseband.functions.clock import dates_between, in_time_range
from pulseband.operators.user_sets import (
    USER_BITMAP_SCHEMA,
    pack,
    bitmap_cardinality,
    turnover,
    bitmap_union_agg,
    explode_bitmaps,
    aggregate_by_bitmap_word,
)
from pulseband.runtime import materialize
from pulseband.sources.tables import LoadPartitionedTable

_KEY_COLUMNS = ["source", "bucket"]


class AudienceStore:
    """Stores user bitmaps so that audience queries over any time range do not need to rescan raw actions.

    A bucket's user set is the union of its rows. Each load appends only the missing users, so loads are idempotent,
    safe to retry after a partial failure, and need no IDs or ordering.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"source string, bucket timestamp_ntz, {USER_BITMAP_SCHEMA}"
        self.sets = LoadPartitionedTable(spark, f"{path}/user_sets", schema, "bucket")

    def apply_load(self, actions: DataFrame) -> None:
        """Merge in the users from `actions`, reading only affected buckets. Rows with a null time or user are ignored."""
        incoming_words = materialize(
            aggregate_by_bitmap_word(actions.filter("user_id IS NOT NULL"), counts=())
        )
        steps = self.sets.steps_of(incoming_words)
        existing_words = explode_bitmaps(
            self.sets.read_buckets(steps).drop("load")
        ).withColumnRenamed("bits", "known")
        grouped_words = incoming_words.unionByName(
            existing_words, allowMissingColumns=True
        ).groupBy(*_KEY_COLUMNS, "word")
        new_bits = grouped_words.agg(
            expr("bit_or(bits) & ~ifnull(bit_or(known), 0) AS bits")
        ).filter("bits != 0")
        self.sets.append(pack(new_bits, _KEY_COLUMNS))
        self.sets.compact_closed(steps)

    def users(self, start: datetime, end: datetime) -> DataFrame:
        """Return the exact count of distinct `users` per source for the buckets in [start, end)."""
        bitmaps = self.sets.read(dates_between(start, end)).filter(
            in_time_range("bucket", start, end)
        )
        return (
            explode_bitmaps(bitmaps)
            .groupBy("source", "word")
            .agg(bitmap_union_agg())
            .groupBy("source")
            .agg(bitmap_cardinality().alias("users"))
        )

    def turnover(self) -> DataFrame:
        """Return daily counts of new, retained, returned and lapsed users."""
        return turnover(self.sets.read())
