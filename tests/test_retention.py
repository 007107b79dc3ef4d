from unittest.mock import patch

import pytest

from pulseband.jobs.retention import RetainedActions
from pulseband.operators import seasonal
from pulseband.sources.tables import LoadPartitionedTable
from tests.rows import act, actions, collect_sorted, t


def collect_view_rows(store):
    return collect_sorted(store.account().filter("metric = 'views'").drop("metric"))


def dates_with_files(base_dir):
    return sorted(
        {file.parents[1].name for file in base_dir.glob("raw/*_actions/*/*/*.parquet")}
    )


def test_retention_deletes_expired_partitions_and_reconciles_rows_across_crashes_and_retries(
    spark, tmp_path
):
    store = RetainedActions(spark, str(tmp_path))
    as_of = t(12, 0, 7)
    first_load_df = actions(spark, [act(t(0)), act(t(0)), act(t(2)), act(None)])
    second_load_df = actions(spark, [act(t(0)), act(t(1, 23, 59)), act(t(2))])
    store.apply_load(1, first_load_df)
    with patch.object(
        store._loads, "rename", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        store.apply_load(2, second_load_df)
    with patch.object(
        LoadPartitionedTable, "release", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        store.upkeep(as_of)
    assert collect_view_rows(store) == [
        (t(0), 2, True, 0, 2, 0),
        (t(2), 1, False, 1, 0, 0),
    ]

    for _ in range(2):
        assert store.upkeep(as_of) == []
        store.apply_load(1, first_load_df)
        store.apply_load(2, second_load_df)
    assert collect_view_rows(store) == [
        (t(0), 2, True, 0, 2, 1),
        (t(1, 23, 45), None, True, 0, 0, 1),
        (t(2), 2, False, 2, 0, 0),
    ]
    assert collect_sorted(store.set_aside(), "reason") == [
        ("no_time",),
        ("sealed",),
        ("sealed",),
    ]
    assert (
        collect_sorted(store.actions(*seasonal.time_range(as_of)), "time")
        == [(t(2),)] * 2
    )
    assert dates_with_files(tmp_path) == ["dt=2024-01-03"]


def test_files_from_previous_process_are_sealed_and_reported_but_not_deleted(
    spark, tmp_path
):
    RetainedActions(spark, str(tmp_path)).apply_load(1, actions(spark, [act(t(0))]))
    new_store = RetainedActions(spark, str(tmp_path))
    with pytest.raises(ValueError, match="too few"):
        new_store.upkeep(t(30), keep_days=9)
    assert (
        new_store.upkeep(t(30))
        == new_store.upkeep(t(5))
        == [f"{tmp_path}/raw/feed_actions/dt=2024-01-01"]
    )
    assert collect_view_rows(new_store) == [
        (t(0), 1, True, 0, 1, 0)
    ] and dates_with_files(tmp_path) == ["dt=2024-01-01"]
