import random

from pulseband.jobs.audience_store import AudienceStore
from pulseband.jobs.metric_store import MetricStore
from pulseband.operators.series import aggregate_by_user
from pulseband.operators.user_sets import explode_bitmaps
from pulseband.sources.readers import read_actions
from pulseband.sources.tables import LoadPartitionedTable
from tests.rows import act, actions, collect_sorted, t


def test_user_sets_are_exact_union_of_loads_and_reload_is_idempotent(spark, tmp_path):
    rng = random.Random(0)
    store = AudienceStore(spark, str(tmp_path))
    users = [
        -(2**63),
        2**63 - 1,
        *range(-200, 200),
        *(rng.getrandbits(64) - 2**63 for _ in range(600)),
    ]
    loads = [rng.sample(users, 700), users[::-1]]
    for load in loads:
        store.apply_load(
            actions(
                spark,
                [*(act(t(), user) for user in load), act(t(), None), act(None, 12_345)],
            )
        )
    stored_sets = collect_sorted(store.sets.read())
    store.apply_load(actions(spark, [act(t(), user) for user in loads[0]]))
    assert collect_sorted(store.sets.read()) == stored_sets and len(stored_sets) <= 128

    bitmap_words = collect_sorted(explode_bitmaps(store.sets.read()), "word", "bits")
    assert sorted(
        64 * word + bit
        for word, bits in bitmap_words
        for bit in range(64)
        if bits >> bit & 1
    ) == sorted(users)
    assert collect_sorted(store.users(t(), t(1))) == [("feed", len(users))]


def test_turnover_includes_late_rows_and_both_sources(spark, tmp_path):
    store = AudienceStore(spark, str(tmp_path))
    store.apply_load(
        actions(
            spark,
            [act(t(0), 1), act(t(1), 1), act(t(1, 5), 1), act(t(4), 2)],
            [act(t(2), 1)],
        )
    )
    store.apply_load(actions(spark, [act(t(0, 23, 59), 2, "share")]))
    daily_counts = {
        (source, day.day): tuple(counts)
        for source, day, *counts in collect_sorted(store.turnover())
    }
    # Values are (active, new, retained, returned, lapsed) users; new, retained and returned sum to active.
    assert daily_counts == {
        **{(source, 1): (2, 2, 0, 0, 0) for source in ("feed", "any")},
        **{(source, 2): (1, 0, 1, 0, 1) for source in ("feed", "any")},
        ("feed", 3): (0, 0, 0, 0, 1),
        ("message", 3): (1, 1, 0, 0, 0),
        ("any", 3): (1, 0, 1, 0, 0),
        **{(source, 4): (0, 0, 0, 0, 1) for source in ("message", "any")},
        **{(source, 5): (1, 0, 0, 1, 0) for source in ("feed", "any")},
        **{(source, 6): (0, 0, 0, 0, 1) for source in ("feed", "any")},
    }


def test_metric_store_is_smaller_than_one_row_per_user_and_bucket(
    spark, large_dir, tmp_path
):
    actions_df = read_actions(spark, large_dir)
    MetricStore(spark, str(tmp_path / "store")).apply_load(1, actions_df)
    user_counts_df = aggregate_by_user(actions_df)
    LoadPartitionedTable(
        spark, str(tmp_path / "rows"), user_counts_df.schema.toDDL(), "bucket"
    ).append(user_counts_df)
    store_bytes, row_table_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("store/tallies", "rows")
    )
    assert store_bytes < row_table_bytes
