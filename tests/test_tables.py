from datetime import datetime
from unittest.mock import patch

import pytest

from pulseband.sources.tables import KeyedTable, LoadPartitionedTable
from tests.rows import make_df, collect_sorted, t

SCHEMA = "bucket timestamp_ntz, value int"


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, "bucket", ["bucket"])
    table.upsert(make_df(spark, SCHEMA, [(t(0), 1), (t(0, 1), 2), (t(1), 3)]))
    return table


def test_new_table_is_empty_and_accepts_empty_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "new"), SCHEMA, "bucket", ["bucket"])
    table.upsert(make_df(spark, SCHEMA, []))
    assert table.read().columns == ["bucket", "value"]
    assert table.read().isEmpty()


def test_upsert_replaces_by_key_without_rewriting_other_partitions(
    spark, keyed, tmp_path
):
    files_before = set((tmp_path / "table" / "dt=2024-01-02").iterdir())
    keyed.upsert(make_df(spark, SCHEMA, [(t(0), 10), (t(2), 4)]))
    expected = [(t(0), 10), (t(0, 1), 2), (t(1), 3), (t(2), 4)]
    assert collect_sorted(keyed.read()) == expected
    assert collect_sorted(spark.read.parquet(keyed.path).drop("dt")) == expected
    assert set((tmp_path / "table" / "dt=2024-01-02").iterdir()) == files_before


def test_retraction_can_empty_a_partition(spark, keyed):
    keyed.upsert(
        make_df(spark, SCHEMA, [(t(0), 10)]),
        retract=make_df(spark, SCHEMA, [(t(0), 0), (t(1), 0), (t(5), 0)]),
    )
    assert collect_sorted(keyed.read()) == [(t(0), 10), (t(0, 1), 2)]


def test_crash_during_partition_overwrite_loses_no_data(spark, keyed):
    def crash_after_clearing_partition(df):
        keyed.blank(["2024-01-01"])
        raise KeyboardInterrupt

    with patch.object(keyed, "replace", crash_after_clearing_partition), pytest.raises(
        KeyboardInterrupt
    ):
        keyed.upsert(make_df(spark, SCHEMA, [(t(0), 10)]))
    reopened = KeyedTable(spark, keyed.path, SCHEMA, "bucket", ["bucket"])
    assert collect_sorted(reopened.read()) == [(t(0), 10), (t(0, 1), 2), (t(1), 3)]
    assert collect_sorted(reopened.read(["2024-01-02"])) == [(t(1), 3)]

    reopened.upsert(
        reopened.read().filter("value = 3").selectExpr("bucket", "value * 10 AS value")
    )
    assert collect_sorted(spark.read.parquet(keyed.path).drop("dt")) == [
        (t(0), 10),
        (t(0, 1), 2),
        (t(1), 30),
    ]


def test_rewriting_a_load_is_idempotent(spark, tmp_path):
    table = LoadPartitionedTable(spark, str(tmp_path), SCHEMA, "bucket")
    for load_id, rows in [
        (1, [(t(0), 1), (t(1), 1)]),
        (2, [(t(0), 2)]),
        (2, [(t(0), 2)]),
        (3, []),
    ]:
        table.put(load_id, make_df(spark, SCHEMA, rows))
    assert collect_sorted(table.read()) == [
        (t(0), 1, "1"),
        (t(0), 2, "2"),
        (t(1), 1, "1"),
    ]
    assert [table.dates_of_load(load_id) for load_id in (2, 3)] == [
        {"2024-01-01"},
        set(),
    ]


def test_corrected_load_clears_stale_partitions(spark, tmp_path):
    table = LoadPartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "bucket")
    table.put(1, make_df(spark, SCHEMA, [(t(0), 1), (t(1), 1)]))
    table.put(1, make_df(spark, SCHEMA, [(t(1), 2)]))
    assert collect_sorted(table.read()) == [(t(1), 2, "1")]


def test_crash_during_compaction_loses_no_data(spark, tmp_path):
    table = LoadPartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "bucket")
    rows = [(t(0), 1), (t(0), 2), (t(1), 3)]
    for load_id, row in enumerate(rows):
        table.put(load_id, make_df(spark, SCHEMA, [row]))
    error_expr = "string(raise_error('lost the machine')) AS load"
    failing_df = (
        make_df(spark, SCHEMA, rows)
        .repartition(2)
        .selectExpr("0L AS step", "*", error_expr)
    )
    with patch.object(table, "_compacted", return_value=failing_df), pytest.raises(
        Exception, match="lost the machine"
    ):
        table.compact("2024-01-01")
    assert collect_sorted(table.read().drop("load")) == rows
    table.put(3, make_df(spark, SCHEMA, [(t(0), 4)]))
    expected = [(1, "compacted"), (2, "compacted"), (3, "2"), (4, "3")]
    assert collect_sorted(spark.read.parquet(table.path), "value", "load") == expected


@pytest.mark.parametrize(
    "time", [datetime.min, datetime(1969, 12, 31, 23, 59, 59, 5), datetime.max]
)
def test_read_buckets_handles_boundary_timestamps(spark, tmp_path, time):
    table = LoadPartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "bucket")
    df = make_df(spark, SCHEMA, [(time, 1)])
    table.append(df)
    table.compact_closed(steps := table.steps_of(df))
    assert collect_sorted(table.read_buckets(steps), "value") == [(1,)]
