import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from pulseband.runtime import configured
from pulseband.skew import find_hot_keys, lookup, prefix_scan
from tests.rows import make_df, collect_sorted


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where two thirds of the rows have key 0 and some have a null key."""
    return spark.range(6_000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 2 = 0 THEN id END AS key"
    )


def test_only_hot_keys_are_split(rows):
    assert collect_sorted(find_hot_keys(rows, ["key"]), "_parts") == [(2,), (6,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_limit_spreads_hot_key_across_partitions(
    spark, rows, how
):
    lookup_df = spark.range(0, 6_000, 4).selectExpr("id AS key", "-id AS value")
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, shuffle_conf):
        joined_df = lookup(rows, lookup_df, ["key"], ["id"], how, limit=10).withColumn(
            "task", spark_partition_id()
        )
        assert collect_sorted(joined_df.drop("task")) == collect_sorted(
            rows.join(lookup_df, "key", how)
        )
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in collect_sorted(joined_df, "key", "task")
                    if key == 0
                }
            )
            > 8
        )


def test_prefix_scan_carries_running_sum_and_max_across_chunks(spark):
    amounts = [("a", 1, 5), ("a", 2, 1), ("a", 11, None), ("a", 30, 2), ("b", 12, 9)]
    df = make_df(spark, "key string, at int, amount int", amounts)
    amount = col("amount")
    result_df = prefix_scan(
        df, ["key"], expr("at DIV 10"), ["at"], {"total": amount}, {"most": amount}
    )
    assert collect_sorted(result_df, "at", "total", "most") == [
        (1, 0, 0),
        (2, 5, 5),
        (11, 6, 5),
        (12, 0, 0),
        (30, 6, 5),
    ]
