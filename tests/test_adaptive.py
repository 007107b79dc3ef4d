import random

import pandas as pd
import pytest

from pulseband.functions.clock import BUCKET
from pulseband.operators import adaptive, seasonal
from pulseband.runtime import configured
from tests import by_hand
from tests.rows import catalog, make_df, collect_sorted, series, t


def make_bounds_df(spark, rows):
    schema = "metric string, bucket timestamp_ntz, value double, lower_bound double, upper_bound double"
    return make_df(
        spark,
        schema,
        [("views", t() + index * BUCKET, *row) for index, row in enumerate(rows)],
    )


def test_ewma_matches_pandas_across_arrow_batches(spark):
    values = {
        metric: by_hand.make_series_with_gaps(seed)
        for seed, metric in enumerate(["ctr", "views"])
    }
    series_df = (
        series(spark, values["ctr"], "ctr")
        .union(series(spark, values["views"]))
        .union(series(spark, [1], "likes"))
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        backtest_pdf = (
            adaptive.ewma_backtest(series_df)
            .toArrow()
            .to_pandas()
            .sort_values("bucket")
        )
    assert set(backtest_pdf.metric) == set(values)
    for metric, result in backtest_pdf.groupby("metric"):
        observations = pd.Series(values[metric]).dropna()
        ewm = observations.ewm(alpha=0.2, adjust=False)
        mean = ewm.mean().shift().iloc[1:]
        std = ewm.std(bias=True).shift().iloc[1:]
        assert list(result.bucket) == list(mean.index)
        assert list(result.expected) == pytest.approx(list(mean))
        assert list(result.spread) == pytest.approx(list(std))
        assert list(result.is_anomaly) == list(
            (observations.iloc[1:] - mean).abs() > 3 * std + 1e-6
        )


def test_cusum_matches_brute_force(spark):
    rng = random.Random(1)
    bands = [(6, 14), (6, 14), (5, 5)]
    rows = [
        (rng.randint(2, 16) + 2 * (index // 50 % 2), *rng.choice(bands))
        for index in range(600)
    ]
    expected, segment = [], []
    for index, (value, lower, upper) in enumerate(rows):
        if lower < upper:
            segment.append((t() + index * BUCKET, (value - 10) / 4))
        for direction, sign in (("up", 1), ("down", -1)):
            suffix_sums = [
                (sum(sign * z - 0.25 for _, z in segment[start:]), segment[start][0])
                for start in range(len(segment))
            ]
            if suffix_sums and max(suffix_sums)[0] > 3:
                expected.append(("views", segment[-1][0], direction, *max(suffix_sums)))
                segment = []
    assert {row[2] for row in expected} == {"up", "down"}
    assert (
        collect_sorted(adaptive.detect_cusum_shifts(make_bounds_df(spark, rows)))
        == expected
    )


def test_cusum_does_not_signal_at_exact_threshold(spark):
    assert adaptive.detect_cusum_shifts(make_bounds_df(spark, [(23, 6, 14)])).isEmpty()


def test_clean_history_backtest_matches_exact_arithmetic_reference(spark):
    values = by_hand.make_series_with_gaps(seed=2, days=30)
    values = {
        bucket: value for bucket, value in values.items() if not t(17) <= bucket < t(21)
    }
    clean_values, expected = dict(values), []
    for bucket, value in values.items():
        if value is not None and (
            history := by_hand.get_slot_history(clean_values, bucket)
        ):
            _, lower, upper, is_anomaly, _ = by_hand.verdict(
                value, *by_hand.seasonal_band(clean_values, bucket, 0.7, 3), 0
            )
            excluded = is_anomaly and len(history) >= 5
            expected.append(
                (
                    "views",
                    bucket,
                    value,
                    len(history),
                    lower,
                    upper,
                    is_anomaly,
                    excluded,
                )
            )
            if excluded:
                del clean_values[bucket]
    assert len(clean_values) < len(values)
    catalog_df = catalog(spark, seasonal_k=0.7, smooth_slots=3)
    assert (
        collect_sorted(
            adaptive.clean_history_backtest(series(spark, values), catalog_df)
        )
        == expected
    )


def test_clean_history_matches_seasonal_backtest_until_first_exclusion(spark):
    inputs = series(spark, by_hand.make_series_with_gaps(seed=3, days=12)), catalog(
        spark, seasonal_k=1.125, smooth_slots=7
    )
    clean_df = adaptive.clean_history_backtest(*inputs)
    date_filter = f"date(bucket) <= '{collect_sorted(clean_df.where('excluded'), 'bucket')[0][0].date()}'"
    columns = "bucket", "lower_bound", "upper_bound", "is_anomaly", "history_values"
    assert collect_sorted(clean_df.where(date_filter), *columns) == collect_sorted(
        seasonal.backtest(*inputs).where(date_filter), *columns
    )


def test_growth_scaling_uses_only_prior_observations(spark):
    scaled_df = adaptive.scale_bands_by_growth(
        make_bounds_df(spark, [(0, -1, 1), (15, 5, 15), (1000, 0.01, 0.03)])
    )
    assert collect_sorted(
        scaled_df, "bucket", "factor", "lower_bound", "upper_bound"
    ) == [
        (t(), 1, -1, 1),
        (t(minute=15), 1, 5, 15),
        (t(minute=30), 1.5, 0.02, 0.04),
    ]
