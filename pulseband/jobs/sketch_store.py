"""A metric store that estimates distinct users with HLL sketches, so its size is independent of the user count."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    collect_list,
    flatten,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
)

from pulseband.jobs.metric_store import read_range
from pulseband.operators.series import (
    count_actions,
    with_bucket,
    aggregate_by_source,
    sum_counts,
    unpivot_to_series,
)
from pulseband.operators.sketches import materialize_sketches, user_sketch
from pulseband.sources.tables import KeyedTable

_KEY_COLUMNS = ["source", "bucket"]
_SUMMARY_SCHEMA = "source string, bucket timestamp_ntz, sketch binary, views bigint, likes bigint, messages bigint, loads array<int>"


class SketchStore:
    """Stores one summary per source and bucket: exact action counts, a user sketch and the IDs of the merged loads.

    Users are deduplicated across loads. Unlike in a `MetricStore`, a load cannot be rolled back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, f"{path}/summaries", _SUMMARY_SCHEMA, "bucket", _KEY_COLUMNS
        )

    def series(self, start: datetime, end: datetime) -> DataFrame:
        """Return the stored series in [start, end)."""
        return unpivot_to_series(
            read_range(self.table, start, end).withColumn(
                "users", hll_sketch_estimate("sketch")
            )
        )

    def apply_load(self, load_id: int, actions: DataFrame) -> None:
        """Merge load `load_id` into the stored summaries, skipping those that already include it."""
        incoming = materialize_sketches(
            aggregate_by_source(
                with_bucket(actions),
                ["bucket"],
                [user_sketch().alias("sketch"), *count_actions()],
            )
        )
        stored = self.table.read_buckets(self.table.steps_of(incoming))
        unmerged = incoming.join(
            stored.filter(array_contains("loads", load_id)), _KEY_COLUMNS, "left_anti"
        )
        grouped = stored.unionByName(
            unmerged.withColumn("loads", lit([load_id]))
        ).groupBy(_KEY_COLUMNS)
        load_ids = sort_array(flatten(collect_list("loads"))).alias("loads")
        self.table.upsert(
            grouped.agg(
                hll_union_agg("sketch").alias("sketch"), *sum_counts(), load_ids
            )
        )
