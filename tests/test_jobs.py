from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pulseband.functions.clock import in_time_range
from pulseband.jobs import catch_up
from pulseband.jobs.alert_history import AlertHistory
from pulseband.jobs.checks import (
    CHECKS,
    open_alert_table,
    run_check,
    make_series_source,
)
from pulseband.jobs.metric_store import MetricStore
from pulseband.jobs.outages import OutageMonitor
from pulseband.jobs.sketch_store import SketchStore
from pulseband.operators import seasonal
from pulseband.plans.alerts import alert_messages
from pulseband.plans.checks import approx_seasonal_check, seasonal_check
from pulseband.plans.defaults import AS_OF
from pulseband.plans.metrics import metric_series
from pulseband.sources import tables
from pulseband.sources.readers import read_catalog
from tests.metering import count_scanned_rows
from tests.rows import (
    act,
    actions,
    catalog,
    collect_sorted,
    series,
    make_catalog_row,
    t,
    write_tables,
)


def make_view_actions(last_count):
    """Build three days with 4 to 6 views in each of the first four buckets, and `last_count` in the final bucket."""
    counts = {
        t(day, minute=15 * slot): 4 + (day + slot) % 3
        for day in range(3)
        for slot in range(4)
    }
    return [
        act(time)
        for time, count in {**counts, t(2, minute=45): last_count}.items()
        for _ in range(count)
    ]


@pytest.mark.parametrize("detector", ["seasonal", "rolling"])
def test_check_rerun_overwrites_only_its_own_alerts_and_charts(
    spark, tmp_path, detector
):
    catalog_df = catalog(spark, "views", "likes", "messages")
    alert_table = open_alert_table(spark, str(tmp_path))

    def check(last_count, as_of):
        return run_check(
            detector,
            make_series_source(actions(spark, make_view_actions(last_count))),
            catalog_df,
            as_of,
            str(tmp_path),
        )

    check(50, t(2, 0, 52))
    assert collect_sorted(check(50, t(2, 1, 7)), "metric", "value", "is_anomaly") == [
        ("likes", 0, True),
        ("views", 50, True),
    ]
    likes_alerts = [("likes", t(2, 0, 30)), ("likes", t(2, 0, 45))]
    with_message_df = alert_table.read().filter("message IS NOT NULL")
    assert collect_sorted(with_message_df, "metric", "bucket") == [
        *likes_alerts,
        ("views", t(2, 0, 45)),
    ]
    charts_dir = tmp_path / "charts" / detector / "20240103-0100"
    buckets = pq.read_table(charts_dir / "metric=views")["bucket"].to_pylist()
    assert buckets == sorted(buckets) and t(2, 0, 45) in buckets

    check(5, t(2, 1, 7))
    assert collect_sorted(alert_table.read(), "metric", "bucket") == likes_alerts
    assert [partition.name for partition in charts_dir.glob("metric=*")] == [
        "metric=likes"
    ]
    assert (charts_dir.parent / "20240103-0045" / "metric=likes").exists()


def test_catch_up_after_crash_matches_uninterrupted_run(spark, tmp_path):
    source = make_series_source(actions(spark, make_view_actions(50)))
    catalog_df = catalog(spark)
    uninterrupted, interrupted = (
        catch_up.ScheduledChecks(spark, str(tmp_path / name), t(2, 0, 7))
        for name in ("smooth", "bumpy")
    )
    assert uninterrupted.catch_up(source, catalog_df, t(2, 0, 6)) == 0
    assert uninterrupted.catch_up(source, catalog_df, t(2, 1, 22)) == 6

    with patch.object(
        interrupted.finished, "upsert", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        interrupted.catch_up(source, catalog_df, t(2, 0, 40))
    assert interrupted.verdicts.read().count() == 2
    with patch.object(catch_up, "CHECKS_PER_LOT", 5):
        assert interrupted.catch_up(source, catalog_df, t(2, 1, 22)) == 6
    assert interrupted.catch_up(source, catalog_df, t(2, 1, 36)) == 0

    assert collect_sorted(interrupted.verdicts.read()) == collect_sorted(
        uninterrupted.verdicts.read()
    )
    assert collect_sorted(interrupted.alerts.read()) == collect_sorted(
        uninterrupted.alerts.read()
    )
    assert [
        table.read().filter("value = 50").count()
        for table in (interrupted.verdicts, interrupted.alerts)
    ] == [2, 1]


@pytest.mark.parametrize("detector", ["seasonal", "rolling"])
def test_every_scheduled_alert_has_matching_chart_after_crash_recovery(
    spark, tmp_path, detector
):
    source = make_series_source(actions(spark, make_view_actions(50)))
    catalog_df = catalog(spark, uplift=1)
    checks = catch_up.ScheduledChecks(spark, str(tmp_path), t(2, 0, 37), detector)
    with patch.object(
        checks.charts, "replace", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        checks.catch_up(source, catalog_df, t(2, 1, 7))
    assert checks.alerts.read().isEmpty()
    assert checks.catch_up(source, catalog_df, t(2, 1, 22)) == 4

    expected, detector_impl = [], CHECKS[detector]
    for as_of in (t(2, 0, minute) for minute in (37, 52, 67, 82)):
        results_df, chart_df = detector_impl.check_with_chart(
            source(*detector_impl.time_range(as_of)), catalog_df, as_of
        )
        for alert in collect_sorted(
            results_df.filter("is_anomaly"), "bucket", "value", "deviation_pct"
        ):
            expected += [(as_of, *alert, *row) for row in collect_sorted(chart_df)]
    assert (
        collect_sorted(
            checks.reports(),
            "as_of",
            "alert_bucket",
            "alert_value",
            "deviation_pct",
            *chart_df.columns,
        )
        == expected
    )
    assert 2 <= len({row[0] for row in expected}) < 4
    assert collect_sorted(checks.alerts.read(), "detector", "bucket") == sorted(
        {(detector, row[1]) for row in expected}
    )


def test_total_outage_is_detected_on_schedule_and_resolved_in_same_alert(
    spark, tmp_path
):
    baseline_rows = [act(t(day, hour)) for day in range(5) for hour in (1, 2)]
    feed_df = actions(
        spark, [*baseline_rows, act(t(5, 1), delay=22 * 60), act(t(5, 9))]
    )
    monitor = OutageMonitor(spark, str(tmp_path), t(5, 0, 7))

    def catch_up_to(as_of):
        monitor.catch_up(
            lambda start, end: feed_df.filter(in_time_range("time", start, end)), as_of
        )
        ((message,),) = collect_sorted(
            monitor.alerts.read().filter("detector = 'outage'"), "message"
        )
        return collect_sorted(monitor.notices.read()), message.splitlines()[-1]

    assert catch_up_to(t(5, 1, 22)) == (
        [("feed", t(5, 1), t(5, 1, 22), None)],
        "Still silent",
    )
    with patch.object(
        monitor.alerts, "upsert", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        catch_up_to(t(5, 10))
    resolved = [
        ("feed", t(5, 1), t(5, 1, 22), t(5, 9, 22))
    ], r"Resolved at *2024\-01\-06 09:22:00*"
    assert catch_up_to(t(5, 12)) == resolved


def test_messages_after_correction_match_fresh_run_and_preserve_check_alerts(
    spark, tmp_path
):
    def write_dataset(last_count):
        return write_tables(
            tmp_path / f"data-{last_count}",
            feed_actions=make_view_actions(last_count),
            metric_catalog=[make_catalog_row()],
        )

    out_dir = str(tmp_path / "out")
    faulty_dir = write_dataset(50)
    corrected_dir = write_dataset(5)
    seasonal_check(spark, faulty_dir, t(2, 1, 7), out_dir)
    original_alerts = collect_sorted(open_alert_table(spark, out_dir).read())
    assert (
        alert_messages(spark, faulty_dir, out_dir).filter("value_text = '50'").count()
        == 2
    )
    assert collect_sorted(
        alert_messages(spark, corrected_dir, out_dir)
    ) == collect_sorted(alert_messages(spark, corrected_dir))
    assert (
        collect_sorted(open_alert_table(spark, out_dir).read()) == original_alerts != []
    )


def read_stored_metric(store, metric):
    return collect_sorted(
        store.table.read().filter(f"metric = '{metric}'").drop("metric")
    )


def test_loads_deduplicate_users_and_are_idempotent_and_resumable(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path))
    first_df = actions(spark, [act(t(0), action="like"), act(t(0, 5)), act(t(1))])
    second_df = actions(spark, [act(t(0), action="like"), act(t(2)), act(None)])
    store.apply_load(1, first_df)
    unaffected_files = set((tmp_path / "series" / "dt=2024-01-02").iterdir())
    with patch.object(
        store.table, "replace", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        store.apply_load(2, second_df)
    store.apply_load(2, second_df)
    assert set((tmp_path / "series" / "dt=2024-01-02").iterdir()) == unaffected_files
    store.apply_load(1, first_df)

    assert [row[:4] for row in read_stored_metric(store, "feed_users")] == [
        (t(0), 1, 1, 1),
        (t(0, 5), 1, 1, 1),
        (t(1), 1, 1, 1),
        (t(2), 1, 2, 2),
    ]
    assert read_stored_metric(store, "likes")[0] == (t(0), 2, 1, 2, False)
    assert read_stored_metric(store, "ctr")[0] == (t(0), None, 1, 1, False)
    assert collect_sorted(
        store.series(t(0, 5), t(2)).filter("metric = 'views'"), "bucket"
    ) == [(t(0, 5),), (t(1),)]


def test_correcting_or_withdrawing_load_retracts_only_its_contribution(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path))
    store.apply_load(
        1, actions(spark, [act(t(0)), act(t(0), user=2), act(t(0, 5)), act(t(1))])
    )
    store.apply_load(2, actions(spark, [act(t(0)), act(t(2))]))
    unaffected_files = set((tmp_path / "series" / "dt=2024-01-03").iterdir())
    corrected_df = actions(spark, [act(t(0), user=3)])
    with patch.object(
        store.table, "upsert", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        store.apply_load(1, corrected_df)
    store.apply_load(1, corrected_df)
    assert read_stored_metric(store, "feed_users") == [
        (t(0), 2, 1, 2, False),
        (t(2), 1, 2, 2, False),
    ]
    report_df = store.correct({1: None, 9: None}).filter("metric = 'views'")
    assert collect_sorted(report_df) == [
        ("views", t(0), 2, 1, "changed"),
        ("views", t(2), 1, 1, "kept"),
    ]
    store.withdraw_load(1)
    assert read_stored_metric(store, "feed_users") == [
        (t(0), 1, 2, 2, False),
        (t(2), 1, 2, 2, False),
    ]
    assert set((tmp_path / "series" / "dt=2024-01-03").iterdir()) == unaffected_files


def test_rows_scanned_per_load_stay_bounded_and_closed_partitions_are_compacted(
    spark, tmp_path, monkeypatch
):
    store = MetricStore(spark, str(tmp_path))
    scanned_row_counts = []
    monkeypatch.setattr(tables, "MAX_LOADS_PER_DATE", 3)

    def values_spy(partial_aggregates_df):
        scanned_row_counts.append(count_scanned_rows(partial_aggregates_df))
        return MetricStore._values(store, partial_aggregates_df)

    with patch.object(store, "_values", values_spy):
        for load_id in range(7):
            assert len(list(tmp_path.glob("tallies/dt=2024-01-01/load=*"))) == load_id
            new_rows = [act(t(hour=4 * load_id), user) for user in range(100)]
            store.apply_load(
                load_id,
                actions(spark, [*new_rows, act(t(hour=4 * load_id - 4), user=-1)]),
            )
    assert (
        scanned_row_counts == [2, 3] + [4] * 5
    ), "one set of users for each load that has rows in the two buckets"
    assert [
        partition.name for partition in tmp_path.glob("tallies/dt=2024-01-01/load=*")
    ] == ["load=compacted"]
    store.withdraw_load(2)
    assert [row[1] for row in read_stored_metric(store, "feed_users")] == [
        1,
        101,
        100,
        1,
        101,
        101,
        101,
        100,
    ]


def test_sketch_store_deduplicates_users_and_loads(spark, tmp_path):
    store = SketchStore(spark, str(tmp_path))
    loads = {1: [act(t()), act(t(), 2)], 2: [act(t(), 2), act(t(), 3), act(t(1), None)]}
    for load_id in (1, 2, 1):
        store.apply_load(load_id, actions(spark, loads[load_id]))
    counts_df = store.series(t(), t(2)).filter("metric IN ('feed_users', 'views')")
    assert collect_sorted(counts_df) == [
        ("feed_users", t(), 3),
        ("feed_users", t(1), 0),
        ("views", t(), 4),
        ("views", t(1), 1),
    ]


def test_approx_check_is_within_five_percent_and_evaluates_its_own_estimates(
    spark, large_dir
):
    approx_df = approx_seasonal_check(spark, large_dir)
    exact_rows = collect_sorted(
        metric_series(spark, large_dir).filter(
            in_time_range("bucket", *seasonal.time_range(AS_OF))
        )
    )
    estimates_df = approx_df.select("metric", "bucket", "value")
    expected = [
        (*key, pytest.approx(value, rel=0.05) if "users" in key[0] else value)
        for *key, value in exact_rows
    ]
    assert collect_sorted(estimates_df) == expected
    results_df = seasonal.check(estimates_df, read_catalog(spark, large_dir), AS_OF)
    assert (
        collect_sorted(
            approx_df.filter("judged OR lower_bound IS NOT NULL"), *results_df.columns
        )
        == collect_sorted(results_df)
        != []
    )


def test_backfill_overwrites_date_range_and_later_loads_apply_incrementally(
    spark, tmp_path
):
    store = MetricStore(spark, str(tmp_path))
    store.apply_load(
        1, actions(spark, [act(time) for time in (t(0), t(1), t(1, 5), t(2))] * 10)
    )
    corrected_df = actions(spark, [act(t(0)), act(t(1)), act(t(3))])
    with pytest.raises(ValueError, match="before it starts"):
        store.backfill(corrected_df, t(2).date(), t(1).date())
    for _ in range(2):
        store.backfill(corrected_df, t(1).date(), t(2).date())
        assert read_stored_metric(store, "views") == [
            (t(0), 10, 1, 1, False),
            (t(1), 1, 1, 1, True),
        ]
    store.apply_load(2, actions(spark, [act(t(0)), act(t(1)), act(t(2))]))
    assert read_stored_metric(store, "views") == [
        (t(0), 11, 1, 2, False),
        (t(1), 2, 1, 2, True),
        (t(2), 1, 2, 2, True),
    ]


def test_reevaluation_confirms_withdraws_and_adds_alerts_without_deleting(
    spark, tmp_path
):
    def make_check_results(values_by_hour):
        series_df = series(
            spark, {t(0, hour): value for hour, value in values_by_hour.items()}
        )
        return series_df.selectExpr(
            "*", "0D AS lower_bound", "10D AS upper_bound", "value >= 10 AS is_anomaly"
        )

    history = AlertHistory(spark, str(tmp_path))
    for _ in range(2):
        history.record(make_check_results({0: 20, 1: 20, 2: 5, 3: 5, 4: 20}))
        history.rejudge(make_check_results({0: 21, 1: 6, 2: 30, 3: 6}))
        assert collect_sorted(
            history.table.read(), "bucket", "status", "first_value", "value"
        ) == [
            (t(0, 0), "confirmed", 20, 21),
            (t(0, 1), "withdrawn", 20, 6),
            (t(0, 2), "new", None, 30),
            (t(0, 4), "raised", 20, 20),
        ]
