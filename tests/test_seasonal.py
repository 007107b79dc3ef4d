import pytest
from pyspark.sql.functions import col, isnull

from pulseband.functions.clock import BUCKET
from pulseband.operators import seasonal
from pulseband.operators.revisions import replay_checks, run_seasonal_checks
from tests import by_hand
from tests.rows import act, actions, catalog, make_df, collect_sorted, series, t, table

VERDICT_COLUMNS = (
    "bucket",
    "value",
    "lower_bound",
    "upper_bound",
    "is_anomaly",
    "deviation_pct",
)


@pytest.mark.parametrize(
    ("k", "smooth_slots"), [(0.7, 2), (1.5, 7), (0.0, 1), (0.5, 500)]
)
def test_backtest_matches_exact_reference(spark, k, smooth_slots):
    values = by_hand.make_series_with_gaps(seed=smooth_slots)
    expected = []
    for bucket, value in values.items():
        if value is not None and by_hand.get_slot_history(values, bucket):
            lower, upper = by_hand.seasonal_band(values, bucket, k, smooth_slots)
            expected.append(
                (bucket, *by_hand.verdict(value, lower, upper, (lower + upper) / 2))
            )
    verdicts_df = seasonal.backtest(
        series(spark, values), catalog(spark, seasonal_k=k, smooth_slots=smooth_slots)
    )
    assert collect_sorted(verdicts_df, *VERDICT_COLUMNS) == expected


def test_missing_days_do_not_extend_lookback_window(spark):
    verdicts_df = seasonal.backtest(
        series(spark, {t(0): 1000, t(1): 10, t(10): 10, t(20): 10}), catalog(spark)
    )
    assert collect_sorted(verdicts_df, "bucket", "upper_bound", "history_values") == [
        (t(1), 1000, 1),
        (t(10), 10, 1),
    ]


def test_empty_bucket_is_reported_only_when_data_is_expected(spark):
    steady = {t(day): 50 for day in range(6)}
    sparse = {t(day, 5): 50 for day in (1, 4)}
    often_zero = {t(day, 9): day % 2 for day in range(6)}
    missing_df = seasonal.find_missing_readings(
        series(spark, steady | sparse | often_zero), catalog(spark), t(7, 0, 14)
    )
    assert collect_sorted(missing_df) == [("views", t(6), 50, 50, 6)]


def test_smoothing_skips_empty_slots_and_resets_at_midnight(spark):
    values = {t(0): 10, t(0, 0, 15): 20, t(0, 12): 60, t(0, 23, 45): 100}
    bands_df = seasonal.baseline(
        series(spark, values), catalog(spark, smooth_slots=3, uplift=5), t(2)
    )
    assert collect_sorted(bands_df, "slot", "q2", "lower_bound") == [
        (0, 10, 15),
        (1, 20, 20),
        (48, 60, 35),
        (95, 100, 65),
    ]


def test_chart_covers_12_hours_of_history_and_12_hours_of_forecast(spark):
    chart_df = seasonal.chart(
        series(spark, range(11 * 96)), catalog(spark), t(10, 18, 7)
    )
    rows = collect_sorted(chart_df, "bucket", "is_forecast", isnull("value"))
    assert rows == [
        (t(10, 6) + index * BUCKET, index >= 48, index >= 48) for index in range(96)
    ]


@pytest.mark.parametrize(
    ("as_of", "judged"),
    [(t(1, 0, 14), []), (t(1, 12, 14), [(t(1),)]), (t(1, 12, 15), [])],
)
def test_check_evaluates_complete_buckets_from_last_12_hours(spark, as_of, judged):
    assert (
        collect_sorted(
            seasonal.check(series(spark, {t(0): 10, t(1): 10}), catalog(spark), as_of),
            "bucket",
        )
        == judged
    )


def test_individual_checks_match_batched_checks_and_backtest(spark):
    series_df = series(spark, by_hand.make_series_with_gaps(seed=5))
    catalog_df = catalog(spark, seasonal_k=0.7, smooth_slots=4, uplift=1)
    check_times = [t(12, 0, 7), t(12, 0, 22), t(13, 1), t(14, 10, 15), t(14, 23, 59)]
    individual_rows = [
        (as_of, *row)
        for as_of in check_times
        for row in collect_sorted(
            seasonal.check(series_df, catalog_df, as_of), *VERDICT_COLUMNS
        )
    ]
    assert len(individual_rows) == len(check_times)

    check_times_df = make_df(spark, "as_of timestamp_ntz", zip(check_times))
    batched_df = run_seasonal_checks(
        series_df.withColumn("arrival", col("bucket")), check_times_df, catalog_df
    )
    assert collect_sorted(batched_df, "as_of", *VERDICT_COLUMNS) == individual_rows

    backtest_rows = collect_sorted(
        seasonal.backtest(series_df, catalog_df, uplifted=True), *VERDICT_COLUMNS
    )
    assert all(
        row[1:] in backtest_rows
        for row in individual_rows
        if row[0].date() == row[1].date()
    )


def test_replay_uses_only_rows_received_by_run_start(spark):
    first_start = t(1, 0, 22)
    second_start = t(1, 0, 25)
    feed = [
        act(t(0)),
        act(t(0), received=second_start),
        act(t(1)),
        act(t(1), received=first_start),
        act(t(1), received=t(2)),
    ]
    runs = [
        {"run_id": run_id, "started_at": start}
        for run_id, start in enumerate([first_start, second_start, second_start, None])
    ]
    verdicts_df = replay_checks(
        actions(spark, feed), table(spark, "check_runs", runs), catalog(spark)
    )
    assert collect_sorted(verdicts_df, "run_id", "value", "upper_bound") == [
        (0, 2, 1),
        (1, 2, 2),
        (2, 2, 2),
    ]
