"""Exact, mergeable user sets and the audience metrics derived from them.

A set is a sparse bitmap. The high bits of a user id give the `word` index, and the low six bits select one of that
word's 64 `bits`. Union is then `bit_or` and cardinality a sum of `bit_count`, both hash aggregates with codegen. Spark's
built-in bitmaps use sort-based aggregation and take 4 KB even for a single user, which is too costly for sparse ids.

Sets are processed as one row per word and stored *packed*, with an array of words per row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from pulseband.operators.revisions import accumulate_deltas
from pulseband.operators.series import (
    COUNT_METRICS,
    count_actions,
    with_bucket,
    aggregate_by_source,
    sum_counts,
)

USER_WORD_INDEX_SQL = "shiftright(user_id, 6)"
USER_BITMAP_SCHEMA = "users array<struct<word: bigint, bits: bigint>>"

# Each run of 2**_RUN_BITS consecutive words goes to one shard, and a packed set spans at most _NUM_SHARDS rows.
_RUN_BITS = 14
_NUM_SHARDS = 64

BOTH_SOURCES = "any"


def user_bitmap_agg() -> Column:
    """Return an aggregate that builds `bits` from user ids grouped by word."""
    return expr("bit_or(shiftleft(1L, int(user_id & 63))) AS bits")


def bitmap_union_agg() -> Column:
    """Return an aggregate that unions the `bits` of rows grouped by word."""
    return bit_or("bits").alias("bits")


def bitmap_cardinality(bits_expr: str = "bits") -> Column:
    """Return an aggregate that counts the users in a group of words. The words must be disjoint."""
    return expr(f"ifnull(sum(bit_count({bits_expr})), 0)")


def aggregate_by_bitmap_word(
    actions: DataFrame, keys: Sequence[str] = (), counts: Sequence[str] = COUNT_METRICS
) -> DataFrame:
    """Aggregate user bitmaps and `counts` by source, keys, bucket and word. Null user ids get a null word and no bits."""
    group_cols = [*keys, "bucket", expr(f"{USER_WORD_INDEX_SQL} AS word")]
    return aggregate_by_source(
        with_bucket(actions), group_cols, [user_bitmap_agg(), *count_actions(counts)]
    )


def pack(
    words: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Pack the words of each key into one `users` array per shard, computing `extra_aggs` for each packed row."""
    shard = pmod(shiftright(zeroifnull("word"), _RUN_BITS), lit(_NUM_SHARDS)).alias(
        "shard"
    )
    users = sort_array(
        collect_list(when(isnotnull("word"), struct("word", "bits")))
    ).alias("users")
    return words.groupBy(*keys, shard).agg(users, *extra_aggs).drop("shard")


def explode_bitmaps(bitmaps: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """Explode packed bitmaps to one row per word. Only a row's first word keeps its `counts`, to avoid double counting."""
    words = bitmaps.select("*", posexplode_outer("users").alias("place", "entry"))
    words = words.withColumns(
        {name: expr(f"if(place > 0, 0, {name})") for name in counts}
    )
    return words.select(*bitmaps.drop("users").columns, "entry.*")


def _previously_seen_bits(window: WindowSpec) -> Column:
    return zeroifnull(
        bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def build_bitmap_revisions(bitmaps: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build revisions like `build_series_revisions`, from packed bitmaps with counts and an `arrival` column."""
    bucket_keys = ["source", *keys, "bucket"]
    seen_bits = _previously_seen_bits(
        Window.partitionBy(*bucket_keys, "word").orderBy("arrival")
    )
    by_arrival = (
        explode_bitmaps(bitmaps, COUNT_METRICS)
        .withColumn("known", seen_bits)
        .groupBy(*bucket_keys, "arrival")
    )
    return accumulate_deltas(
        by_arrival.agg(
            bitmap_cardinality("bits & ~known").alias("users"), *sum_counts()
        ),
        keys,
    )


def turnover(bitmaps: DataFrame) -> DataFrame:
    """Compute daily user turnover per `source` and overall ('any'), from packed bitmaps per source and bucket.

    A day's `users` split into `new_users` (never seen before), `retained_users` (active the previous day) and
    `returned_users` (the rest). `lapsed_users` were active the previous day but not on this one.
    A day has a row if it or the previous day has users.
    """
    sources = explode(array("source", lit(BOTH_SOURCES)))
    daily_words = (
        explode_bitmaps(bitmaps)
        .groupBy("source", col("bucket").cast("date").alias("day"), "word")
        .agg(bitmap_union_agg())
    )
    daily_words = daily_words.withColumn("source", sources).repartition(
        "source", "word"
    )
    daily_words = daily_words.groupBy("source", "word", "day").agg(bitmap_union_agg())
    window = Window.partitionBy("source", "word").orderBy(unix_date("day"))
    prev_day_bits = bit_or("bits").over(window.rangeBetween(-1, -1))
    daily_counts = daily_words.withColumns(
        {"known": _previously_seen_bits(window), "yesterday": prev_day_bits}
    ).groupBy("source", "day")
    bitmap_exprs = {
        "users": "bits",
        "new_users": "bits & ~known",
        "retained_users": "bits & yesterday",
    }
    daily_counts = daily_counts.agg(
        *(
            bitmap_cardinality(bits_expr).alias(name)
            for name, bits_expr in bitmap_exprs.items()
        )
    )

    with_day_offsets = daily_counts.withColumn("later", explode(lit([0, 1])))
    same_day_aggs = (
        expr(f"sum({name} * (1 - later)) AS {name}") for name in bitmap_exprs
    )
    totals = with_day_offsets.groupBy("source", date_add("day", "later").alias("day"))
    totals = totals.agg(*same_day_aggs, expr("sum(users * later) AS before"))
    derived_exprs = (
        "users - new_users - retained_users AS returned_users",
        "before - retained_users AS lapsed_users",
    )
    return totals.selectExpr("source", "day", *bitmap_exprs, *derived_exprs)
