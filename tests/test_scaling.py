"""Check that queries scale to large tables and clusters by inspecting their executed plans."""

import re
from datetime import date
from unittest.mock import Mock

import pytest

from pulseband import skew
from pulseband.cli import QUERIES
from pulseband.operators import revisions
from pulseband.operators.quality import build_quality_report
from pulseband.operators.versions import build_daily_baselines
from pulseband.plans import sql
from pulseband.runtime import (
    broadcast_if_small,
    configured,
    materialize,
    get_shared_folder,
)
from tests.duck import assert_equals_sql
from tests.metering import measure_max_stage_tasks
from tests.rows import act, actions, catalog, make_df, collect_sorted, t


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "seasonal_backtest",
        "alert_cooldown",
        "slice_series",
        "outage_gaps",
        "missed_alerts",
        "rolling_parameter_sweep",
    ],
)
def test_plan_avoids_repeated_scans_unscalable_operators_and_oversized_expressions(
    spark, messy_dir, name
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES[name](spark, messy_dir))
    scanned_tables = re.findall(r"(\w+_actions)\.parquet", plan)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )
    assert max(map(len, plan.splitlines())) < 5_000


def test_sender_bursts_broadcasts_thresholds_instead_of_shuffling_by_bucket(
    spark, messy_dir
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(QUERIES["sender_bursts"](spark, messy_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search("FileScan|hashpartitioning|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["sender_bursts", "alert_top_contributors", "scheduled_checks_replay"]
)
def test_salted_join_fallback_matches_reference_sql(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr(skew.lookup, "__defaults__", ("inner", -1))
    monkeypatch.setattr(
        skew, "salted_join", salted_join_spy := Mock(wraps=skew.salted_join)
    )
    assert_equals_sql(
        QUERIES[name](spark, messy_dir).toArrow(), sql.get_statement(name), messy_dir
    )
    assert salted_join_spy.called


def test_baseline_task_count_scales_with_user_count(spark):
    actions_df = actions(spark, [act(t(), user) for user in range(20_000)])
    day = date(2024, 1, 2)
    bands = []

    def collect_bands():
        bands.extend(
            collect_sorted(
                build_daily_baselines(
                    actions_df, catalog(spark, "feed_users"), day, day
                ),
                "slot",
                "upper_bound",
            )
        )

    assert measure_max_stage_tasks(spark, collect_bands) > 12
    assert bands == [(0, 20_000)]


def test_baseline_has_at_most_one_user_hash_aggregate_per_stage(spark, monkeypatch):
    monkeypatch.setattr(
        revisions, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    build_daily_baselines(
        actions(spark, [act(t())]), catalog(spark), date(2024, 1, 2), date(2024, 1, 3)
    )
    stages = get_executed_plan(*materialize_spy.call_args.args).split("Exchange")
    assert (
        max(
            len(re.findall(r"HashAggregate\(keys=\[[^]]*user_id", stage))
            for stage in stages
        )
        == 1
    )


@pytest.mark.parametrize("summed", [False, True])
def test_user_is_counted_from_first_arrival_with_or_without_preaggregation(
    spark, summed
):
    schema = "source string, bucket timestamp_ntz, user_id bigint, arrival int, views int, likes int, messages int"
    user_arrivals = [
        (1, 2),
        (1, 1),
        (1, 1),
        (1, None),
        (None, 1),
        (None, 3),
        (2, 2),
        (3, None),
    ]
    counts_df = make_df(
        spark,
        schema,
        [("feed", t(), user, arrival, 1, 0, 0) for user, arrival in user_arrivals],
    )
    series_df = revisions.build_series_revisions(counts_df, summed=summed)
    assert collect_sorted(
        series_df.filter("metric = 'feed_users'"), "arrival", "value"
    ) == [(None, 1), (1, 2), (2, 3), (3, 3)]
    assert collect_sorted(series_df.filter("metric = 'views'"), "arrival", "value") == [
        (None, 0),
        (1, 3),
        (2, 5),
        (3, 6),
    ]
    assert (
        collect_sorted(
            revisions.build_series_revisions(counts_df.limit(0), summed=summed)
        )
        == []
    )


def count_shuffled_rows(plan):
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_count = shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    return node_count + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_quality_report_shuffles_full_rows_only_for_duplicate_candidates(spark):
    # Spark's hash functions skip nulls, so these two distinct rows have the same hash.
    colliding_rows = [act(t(), 5, post=None), act(t(), None, post=5)]
    feed = (
        [act(t(), user) for user in [*range(2_000), 1, 1, None, None]]
        + colliding_rows
        + [act(t(), received=t(1))]
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        report_df = build_quality_report(actions(spark, feed)).select(
            "total_rows", "null_user", "late_rows", "repeated_rows"
        )
        assert collect_sorted(report_df) == [(1, 0, 1, 0), (2_006, 3, 0, 3)]
    assert 0 < count_shuffled_rows(report_df._jdf.queryExecution().executedPlan()) < 50


def test_check_prunes_columns_and_pushes_down_time_filter(spark, messy_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["slice_rolling_check"](spark, messy_dir))
    assert (
        plan.count(
            "GreaterThanOrEqual(time,2024-01-27T18:45), LessThan(time,2024-01-29T18:00)"
        )
        == 2
    )
    assert "city" not in plan and "received_at" not in plan


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, limit, broadcast):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), limit), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
        assert joined_df.count() == 10


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_path = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_path


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
