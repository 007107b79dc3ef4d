"""Test named queries on tables small enough to verify by hand. Comments show the calculations."""

from datetime import timedelta

import pytest
from pytest import approx

from pulseband.cli import QUERIES
from tests.rows import act, collect_sorted, make_catalog_row, t, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_view_actions(counts, **fields):
    return [act(time, **fields) for time, count in counts.items() for _ in range(count)]


@pytest.fixture(scope="module")
def four_days(spark, tmp_path_factory):
    """Return a query runner over four days of views at 00:00 and 00:15, with both band factors 1 and no smoothing:

    day  00:00  00:15  seasonal band at 00:00 and 00:15     rolling and sigma band at 00:15
    0    2      2
    1    4      4      [2, 2] above      [2, 2] above       [4, 4] on bound
    2    3      2      [1.5, 4.5] within [1.5, 4.5] within  [3, 3] below
    3    9      1      [1.5, 4.5] above  [1, 4] on bound    [9, 9] below

    The 00:00 bucket has no rolling history because the previous data point is almost a full day old.
    """
    steady_counts = {
        t(0): 2,
        t(1): 4,
        t(2): 3,
        t(0, 0, 15): 2,
        t(1, 0, 15): 4,
        t(2, 0, 15): 2,
        t(3, 0, 15): 1,
    }
    spike_rows = [
        *make_view_actions({t(3): 1}),
        *make_view_actions({t(3): 4}, os=None, post=8),
        *make_view_actions({t(3): 2}, os="web", post=5),
        *make_view_actions({t(3): 2}, os="Web", country="B", post=6),
    ]
    incidents = [
        ("views", t(2, 0, 15) - ONE_MICROSECOND, t(2, 0, 15)),
        ("views", t(3) - ONE_MICROSECOND, t(3, 0, 15)),
        ("views", t(3, 0, 10), t(3, 0, 15) + ONE_MICROSECOND),
        ("Views", t(0), t(9)),
        ("views", t(1), None),
        ("views", t(1), t(1)),
    ]
    ticket_columns = "ticket_id", "metric", "started_at", "ended_at"
    tickets = [
        dict(zip(ticket_columns, (ticket_id, *incident)))
        for ticket_id, incident in enumerate(incidents)
    ]
    monitor_configs = [
        {"k": 1},
        {"k": 1},
        {"k": 100},
        {"k": 1, "os": "unknown"},
        {"k": 1, "metric": "Views"},
    ]
    run_starts = [
        t(1, 0, 15),
        t(1, 0, 15),
        t(1, 0, 45),
        t(3, 0, 30) - ONE_MICROSECOND,
        None,
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("four-days"),
        feed_actions=make_view_actions(steady_counts) + spike_rows,
        metric_catalog=[make_catalog_row(rolling_k=1.0, uplift=50)],
        incident_tickets=tickets,
        monitors=[
            {"monitor_id": monitor_id, "metric": "views", **config}
            for monitor_id, config in enumerate(monitor_configs)
        ],
        check_runs=[
            {"run_id": run_id, "started_at": start}
            for run_id, start in enumerate(run_starts)
        ],
    )
    return lambda name: QUERIES[name](spark, data_dir)


def test_city_alerts_require_three_days_of_history(four_days):
    # City a in country B is a separate group, so the spike is 7. The band midpoints are 3 and 2.5.
    assert collect_sorted(four_days("city_seasonal_alerts")) == [
        ("A", "a", "views", t(3), 7, 1.5, 4.5, 133),
        ("A", "a", "views", t(3, 0, 15), 1, 1, 4, 60),
    ]


def test_monitors_use_their_own_factor_and_exact_filters(four_days):
    # Day 1 bands have zero width for any factor, and a null os does not match the 'unknown' filter here.
    catalog_result = 6, 4, t(3, 0, 15)
    expected = [
        catalog_result,
        catalog_result,
        (6, 2, t(1, 0, 15)),
        (0, 0, None),
        (0, 0, None),
    ]
    assert collect_sorted(four_days("monitor_backtest")) == [
        (monitor_id, *row) for monitor_id, row in enumerate(expected)
    ]


def test_attribution_breaks_ties_by_code_point(four_days):
    # 'Web', 'ios' and 'web' each have an absolute deviation of 2.
    slices_df = (
        four_days("alert_slice_attribution")
        .filter("bucket = TIMESTAMP_NTZ '2024-01-04'")
        .drop("metric", "bucket")
    )
    assert collect_sorted(slices_df) == [
        (1, "unknown", "A", 4, 0, 4),
        (2, "Web", "B", 2, 0, 2),
        (3, "ios", "A", 1, 3, -2),
    ]


def test_top_contributors_are_reported_only_for_spikes(four_days):
    assert collect_sorted(four_days("alert_top_contributors").drop("metric")) == [
        (t(1), 1, 7, None, 4, 1),
        (t(1, 0, 15), 1, 7, None, 4, 1),
        (t(3), 1, 8, None, 4, 4 / 9),
        (t(3), 2, 5, None, 2, 2 / 9),
        (t(3), 3, 6, None, 2, 2 / 9),
        (t(3), 4, 7, None, 1, 1 / 9),
    ]


def test_agreement_counts_missing_detector_results_as_none(four_days):
    assert collect_sorted(
        four_days("detector_agreement").filter("metric IN ('views', 'ctr')")
    ) == [
        ("ctr", "none", "none", "none", 8, 1),
        ("views", "anomaly", "anomaly", "anomaly", 2, 2 / 8),
        ("views", "anomaly", "anomaly", "normal", 1, 1 / 8),
        ("views", "none", "none", "anomaly", 2, 2 / 8),
        ("views", "none", "none", "none", 2, 2 / 8),
        ("views", "none", "none", "normal", 1, 1 / 8),
    ]


def test_scorecard_counts_bucket_once_for_overlapping_tickets(four_days):
    # Tickets cover 00:00 on day 2 and both buckets on day 3.
    assert collect_sorted(four_days("detector_scorecard")) == [
        ("rolling", "views", 1, 2, 0, 0, 1 / 3, 1),
        ("seasonal", "views", 2, 2, 1, 1, 1 / 2, 2 / 3),
        ("sigma", "views", 1, 2, 0, 0, 1 / 3, 1),
    ]


def test_detection_time_is_end_of_first_anomalous_bucket(four_days):
    assert collect_sorted(four_days("incident_detection_delay")) == [
        (0, "rolling", 0, None, None),
        (0, "seasonal", 0, None, None),
        (1, "rolling", 0, None, None),
        (1, "seasonal", 1, t(3, 0, 15), 900),
        (2, "rolling", 1, t(3, 0, 30), 1200),
        (2, "seasonal", 2, t(3, 0, 15), 300),
        (3, "rolling", 0, None, None),
        (3, "seasonal", 0, None, None),
    ]


def test_impact_baseline_is_median_of_incident_free_days(four_days):
    # The history is 2, 4 for 00:00 on both days and 2, 4, 2 for 00:15. The empty 23:45 bucket has no history.
    assert collect_sorted(four_days("incident_impact").drop("metric")) == [
        (t(2), t(2), "A", 3, 3, 0),
        (t(2, 23, 45), t(3, 0, 15), "A", 8, 5, 3),
        (t(2, 23, 45), t(3, 0, 15), "B", 2, 0, 2),
    ]


def test_seasonal_sweep_true_positives_decrease_as_band_widens(four_days):
    # After smoothing, the lower bound at 00:15 is 2.25 - k on day 3 and 2.5 - k on day 2.
    counts_by_k = {
        0.5: (2, 3, 1),
        0.7: (2, 2, 1),
        1.5: (1, 2, 2),
        3.5: (1, 2, 2),
        5: (1, 2, 2),
    }
    expected = [
        ("views", k, slots, 6, *counts)
        for k, counts in counts_by_k.items()
        for slots in (2, 3, 4, 7)
    ]
    assert collect_sorted(four_days("seasonal_parameter_sweep")) == expected


def test_band_widths_are_aggregated_by_hour(four_days):
    # Widths are 0, 0, 3, 3, 3, 3 and spreads are 0, 0, 50, 50, 50, 60.
    assert collect_sorted(four_days("band_width_by_hour")) == [
        ("views", 0, 6, 1, 3, 2, 35)
    ]


def test_run_covers_bucket_if_started_less_than_15_minutes_after_its_end(four_days):
    assert collect_sorted(four_days("missed_alerts")) == [
        ("views", t(1, 0, 15), 4, 100, t(1, 0, 15), t(1, 0, 45)),
        ("views", t(3, 0, 15), 1, 60, t(3, 0, 30) - ONE_MICROSECOND, None),
    ]


def test_rolling_sweep_true_positives_decrease_as_band_widens(query):
    # 3 is outside [1, 1]. With history 1, 3 the upper bound is 2.5 + k, so 4 is flagged for k <= 1.5.
    feed = make_view_actions(
        {t(day, hour): count for day in (0, 1) for hour, count in enumerate([1, 3, 4])}
    )
    ticket = {
        "ticket_id": 1,
        "metric": "views",
        "started_at": t(1, 2),
        "ended_at": t(1, 3),
    }
    sweep_df = query(
        "rolling_parameter_sweep",
        feed_actions=feed,
        metric_catalog=[make_catalog_row()],
        incident_tickets=[ticket],
    )
    expected = [
        (n, k, 2, int(k <= 1.5), 1, int(k > 1.5))
        for n in (8, 10, 16, 24)
        for k in (1, 1.5, 2, 3)
    ]
    assert (
        collect_sorted(sweep_df.filter("metric = 'views'").drop("metric")) == expected
    )


def test_distinct_users_are_not_additive_across_slices(query):
    slices_df = query(
        "slice_series", feed_actions=[act(t()), act(t(), os=None, action="like")]
    )
    assert collect_sorted(
        slices_df.filter("metric = 'feed_users'"), "slice_level", "value"
    ) == [
        (level, 1)
        for level in ("all", "country", "os", "os", "os_country", "os_country")
    ]
    assert collect_sorted(
        slices_df.filter("metric = 'ctr'"), "os", "country", "value"
    ) == [
        (os, country, ctr)
        for os, ctr in [("*", 100), ("ios", 0), ("unknown", None)]
        for country in "*A"
    ]


def test_overlap_ignores_duplicates_and_null_keys(query):
    feed = [act(t(), user, action=None) for user in (1, 1, 2, 3, None)] + [
        act(t(1), None),
        act(None),
    ]
    messages = [
        act(t(minute=15) - ONE_MICROSECOND, 3),
        act(t(), 4),
        act(t(minute=15), 1),
    ]
    overlap_df = query("product_overlap", feed_actions=feed, message_actions=messages)
    assert collect_sorted(overlap_df) == [(t(), 2, 1, 1, 4), (t(minute=15), 0, 1, 0, 1)]


def test_each_slice_is_evaluated_at_its_latest_complete_bucket(query):
    # The check runs at 18:07 on day 28. With history 1, 3 the band is [0, 4] and the mean is 2.
    feed = make_view_actions(
        {
            t(day, hour): count
            for day in (27, 28)
            for hour, count in [(15, 1), (16, 3), (17, 3), (18, 50)]
        }
    )
    feed += make_view_actions({t(27, 1): 1, t(28, 1): 2, t(28, 2): 9}, os=None)
    assert collect_sorted(
        query(
            "slice_rolling_check",
            feed_actions=feed,
            metric_catalog=[make_catalog_row()],
        )
    ) == [
        ("ios", "A", "views", t(28, 17), 3, 0, 4, False, 50, 52),
        ("unknown", "A", "views", t(28, 1), 2, None, None, None, None, 16 * 60 + 52),
    ]


def test_weekday_history_uses_four_week_lookback_without_gap_filling(query):
    feed = make_view_actions({t(0): 2, t(7): 4, t(8): 99, t(21): 3, t(35): 9})
    assert collect_sorted(
        query(
            "weekday_backtest",
            feed_actions=feed,
            metric_catalog=[make_catalog_row(uplift=50)],
        ).drop("metric")
    ) == [
        (t(7), 4, 2, 2, True, 100, 1),
        (t(21), 3, 1.5, 4.5, False, 0, 2),
        (t(35), 9, 2.75, 4.25, True, 157, 2),
    ]


def test_event_type_backtest_skips_empty_buckets(query):
    users_by_time = [(t(0), [1, 1]), (t(5), [1, 2, 3]), (t(50), [None]), (None, [1])]
    events = [
        {"ts": time, "user_id": user, "event_type": "click"}
        for time, users in users_by_time
        for user in users
    ]
    assert collect_sorted(
        query("event_type_backtest", events=[*events, {"ts": t(), "user_id": 1}]).drop(
            "event_type"
        )
    ) == [
        (t(0), 1, None, None, None),
        (t(5), 3, 1, 1, True),
        (t(50), 0, 0, 4, True),
    ]


def test_post_spike_must_strictly_exceed_band_of_ten_prior_active_hours(query):
    # The values 1 to 10 have quartiles 3.25 and 7.75.
    hourly_views = {1: [*range(1, 11), 15], 2: [*range(1, 10), 99], 3: [2] * 11}
    counts_by_post = {
        post: {t(hour=5 * n, minute=59): count for n, count in enumerate(views)}
        for post, views in hourly_views.items()
    }
    feed = [
        row
        for post, counts in counts_by_post.items()
        for row in make_view_actions(counts, post=post)
    ]
    assert collect_sorted(query("post_view_spikes", feed_actions=feed)) == [
        (1, t(hour=50), 15, 14.5, 5.5)
    ]


def test_sender_bursts_use_pooled_nine_day_baseline(query):
    # Day 9 pools the counts 1 and 3, giving an upper bound of 2.5 + 3.5. Day 19 has no history.
    message_counts = [
        (0, 1, 1),
        (0, 2, 3),
        (9, 1, 6),
        (9, 2, 7),
        (9, None, 50),
        (19, 1, 99),
    ]
    messages = [
        act(t(day), user) for day, user, count in message_counts for _ in range(count)
    ]
    assert collect_sorted(query("sender_bursts", message_actions=messages)) == [
        (t(9), 2, 7, 6, 7 / 13)
    ]


def test_action_falls_in_four_sliding_windows_if_at_most_one_day_late(query):
    feed = [
        act(t(0, 1) - ONE_MICROSECOND),
        act(t(0, 1), action="like", delay=86_400),
        act(t(0, 1), delay=86_401),
        act(None),
    ]
    assert collect_sorted(
        query("stream_sliding_hour", feed_actions=feed).drop("os")
    ) == [
        (t(), 1, 0, 0),
        *[(t(minute=minute), 1, 1, 100) for minute in (15, 30, 45)],
        (t(0, 1), 0, 1, None),
    ]


def test_band_factor_is_quantile_of_required_training_factors(query):
    # The required factor is (8 - 4) / 2 on day 19 and 0 on day 20, so k is 0.98 * 2. Holdout day 21 requires (9 - 4.5) / 2.
    feed = make_view_actions(
        {t(14 + day): count for day, count in enumerate([1, 2, 3, 4, 5, 8, 3, 9, 4])}
    )
    assert collect_sorted(query("fit_band_factor", feed_actions=feed)) == [
        ("views", 0, 2, approx(1.96), 2, 1)
    ]


def test_outage_gaps_are_bounded_by_rows_and_report_previous_day_counts(query):
    times = [t(0), t(0, 0, 15), t(0, 0, 15), t(0, 0, 30), t(1), t(1, 0, 30)]
    feed = [
        *[act(time, country=None) for time in times],
        act(t(1, 0, 15), country=None, delay=7 * 86_400 + 1),
    ]
    assert collect_sorted(query("outage_gaps", feed_actions=feed)) == [
        ("feed", "unknown", t(0, 0, 45), t(1), 93, 0),
        ("feed", "unknown", t(1, 0, 15), t(1, 0, 30), 1, 2),
    ]


def test_row_can_fail_multiple_quality_checks(query):
    rows = [
        act(t(), delay=900),
        act(t(), delay=901),
        act(t(0, 1), delay=-1, action="View"),
    ]
    rows += [act(None, None, None, None)] * 2
    assert collect_sorted(
        query("source_quality_report", feed_actions=rows, message_actions=rows)
    ) == [
        ("feed", t().date(), 5, 2, 2, 2, 3, 1, 1, 2),
        ("message", t().date(), 5, 2, 2, 0, 0, 1, 1, 2),
    ]


def test_deduplicates_on_all_columns_except_arrival_time(query):
    duplicates = [act(t(), city=None), act(t(), city=None, received=t(20))]
    feed = [*duplicates, act(t() + ONE_MICROSECOND, city=None), act(t(), action="like")]
    assert collect_sorted(
        query("deduplicated_series", feed_actions=feed).drop("bucket")
    ) == [
        ("ctr", 50, 33.33),
        ("feed_users", 1, 1),
        ("likes", 1, 1),
        ("views", 2, 3),
    ]


def test_p99_arrival_time_is_exact_when_all_rows_arrive_in_one_minute(query):
    # 99% of 301 rows rounds up to 298, and the 298th row arrives 297 * 0.19 seconds into the minute.
    delayed_rows = [
        act(t(), received=t(0, 5) + index * 190_000 * ONE_MICROSECOND)
        for index in range(301)
    ]
    boundary_rows = [
        act(t(), received=t(minute=minute) - offset * ONE_MICROSECOND)
        for minute in (15, 22, 75)
        for offset in (1, 0)
    ]
    assert collect_sorted(
        query(
            "bucket_completeness",
            feed_actions=delayed_rows,
            message_actions=boundary_rows,
        )
    ) == [
        ("feed", t(), 301, 0, 0, 0, t(0, 5, 0, 56.43)),
        ("message", t(), 6, 1, 3, 5, t(minute=75)),
    ]
