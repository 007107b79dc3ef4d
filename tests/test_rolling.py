import pytest

from pulseband.functions.clock import BUCKET, DAY
from pulseband.operators import rolling
from pulseband.runtime import configured
from tests import by_hand
from tests.rows import catalog, collect_sorted, series, t

VERDICT_COLUMNS = (
    "bucket",
    "value",
    "lower_bound",
    "upper_bound",
    "is_anomaly",
    "deviation_pct",
)


def repeat_for_two_days(values):
    """Repeat the readings on two consecutive days so that each second-day bucket has a previous-day match."""
    return {
        t(day) + index * BUCKET: value
        for day in (0, 1)
        for index, value in enumerate(values)
    }


def get_last_verdict(spark, values, detector=rolling.backtest, **settings):
    return collect_sorted(
        detector(
            series(spark, repeat_for_two_days(values)), catalog(spark, **settings)
        ),
        *VERDICT_COLUMNS
    )[-1][2:]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        pytest.param([5] * 12, (5, 5, True, 0), id="a flat series is anomalous"),
        pytest.param(
            [10, 20, 30, 200],
            (0, 40, True, 900),
            id="a spike is not part of its own band",
        ),
        pytest.param(
            [10, 20, 30, 40], (0, 40, True, 100), id="a value on the bound is outside"
        ),
        pytest.param(
            [10, 20, 30, 39.99], (0, 40, False, 100), id="a value just inside is normal"
        ),
        pytest.param(
            [10], (None, None, None, None), id="the first reading has no verdict"
        ),
        pytest.param(
            [0, 0, 5], (0, 0, True, None), id="a mean of zero gives no deviation"
        ),
        pytest.param(
            [10, None],
            (10, 10, None, None),
            id="a null value has a band but no verdict",
        ),
    ],
)
def test_verdict_for_last_reading(spark, values, expected):
    assert get_last_verdict(spark, values) == expected


def test_null_value_counts_toward_window_size(spark):
    assert get_last_verdict(spark, [1000, 10, None, 10], rolling_n=2) == (
        10,
        10,
        True,
        0,
    )


def test_sigma_band_uses_population_stddev(spark):
    assert get_last_verdict(
        spark, [2, 4, 4, 4, 5, 5, 7, 9, 10], rolling.sigma_backtest
    ) == (-1, 11, False, 100)


def test_sigma_band_is_exact_for_large_counts(spark):
    values = [10**10 + offset for offset in (2, 4, 4, 4, 5, 5, 7, 9, 11)]
    assert get_last_verdict(spark, values, rolling.sigma_backtest) == (
        10**10 - 1,
        10**10 + 11,
        True,
        0,
    )


def test_row_without_previous_day_match_is_excluded_from_output_and_history(spark):
    values = repeat_for_two_days([10, 1000, 10])
    del values[t(0, minute=15)]
    verdicts = collect_sorted(
        rolling.backtest(series(spark, values), catalog(spark)), "bucket", "upper_bound"
    )
    assert verdicts == [(t(1), None), (t(1, minute=30), 10)]


@pytest.mark.parametrize(("gap", "bound"), [(93, 10), (94, None)])
def test_history_lookback_is_23_hours_15_minutes(spark, gap, bound):
    values = {t(day) + steps * BUCKET: 10 for day in (0, 1) for steps in (0, gap)}
    assert (
        collect_sorted(
            rolling.backtest(series(spark, values), catalog(spark)),
            "bucket",
            "upper_bound",
        )[-1][1]
        == bound
    )


def test_backtest_matches_exact_reference(spark):
    values = by_hand.make_series_with_gaps(seed=3, days=4, slots=range(96))
    matched_buckets = [bucket for bucket in values if bucket - DAY in values]
    expected = []
    for index, bucket in enumerate(matched_buckets):
        history = [
            by_hand.to_fraction(values[b])
            for b in matched_buckets[:index][-6:]
            if values[b] is not None
        ]
        if history and values[bucket] is not None:
            lower, upper = (round(bound, 2) for bound in by_hand.fences(history, 0.7))
            mean = round(sum(history) / len(history), 2)
            expected.append(
                (bucket, *by_hand.verdict(values[bucket], lower, upper, mean))
            )
    verdicts_df = rolling.backtest(
        series(spark, values), catalog(spark, rolling_n=6, rolling_k=0.7)
    )
    assert (
        collect_sorted(verdicts_df.filter("is_anomaly IS NOT NULL"), *VERDICT_COLUMNS)
        == expected
    )


def test_check_and_chart_match_backtest_and_skip_incomplete_bucket(spark):
    series_df = series(spark, repeat_for_two_days([10, 30, 20, 25, 99, 1]))
    catalog_df = catalog(spark)
    as_of = t(1, 1, 22)
    (check_row,) = collect_sorted(
        rolling.check(series_df, catalog_df, as_of), *VERDICT_COLUMNS
    )
    assert (
        check_row
        == collect_sorted(rolling.backtest(series_df, catalog_df), *VERDICT_COLUMNS)[-2]
    )
    chart_rows = collect_sorted(
        rolling.chart(series_df, catalog_df, as_of),
        "bucket",
        "lower_bound",
        "upper_bound",
    )
    assert chart_rows[-1][0] == check_row[0] == t(1, 1)
    assert chart_rows[-2][1:] == check_row[2:4]


@pytest.mark.parametrize(("second", "first"), [(400, t(0, 0, 30)), (401, t(0, 0, 45))])
def test_time_range_includes_only_complete_buckets(second, first):
    assert rolling.time_range(t(2, second=second)) == (first, t(2))


@pytest.mark.parametrize("detector", [rolling.backtest, rolling.sigma_backtest])
def test_chunked_backtest_splits_series_across_partitions_with_same_result(
    spark, detector
):
    values = {
        t(minute=15 * step): (step * step) % 23 or None
        for step in range(900)
        if step % 7
    }
    series_df = series(spark, values)
    catalog_df = catalog(spark, rolling_n=200)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chunked_df = rolling.run_chunked_backtest(
            detector, series_df, catalog_df, span=DAY
        ).selectExpr("*", "spark_partition_id()")
        verdicts = collect_sorted(chunked_df)
    assert [row[:-1] for row in verdicts] == collect_sorted(
        detector(series_df, catalog_df)
    )
    assert len({row[-1] for row in verdicts}) > 2
