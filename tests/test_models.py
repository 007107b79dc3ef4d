import math
import random
from itertools import cycle, product
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import dayofmonth

from pulseband.functions.clock import BUCKET
from pulseband.models import (
    band_forecast,
    incidents,
    joint,
    nowcast,
    rhythms,
    smoothing,
    tuning,
)
from pulseband.operators import seasonal
from pulseband.operators.series import METRICS
from pulseband.plans import learning, metrics
from tests import by_hand
from tests.rows import act, actions, catalog, make_df, collect_sorted, series, t


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_hourly_factor_is_used_with_fallback_to_catalog(spark):
    values = {t(day, hour): 10 * day for day in range(1, 5) for hour in (3, 4)}
    factors_df = make_df(
        spark, "metric string, hour_of_day int, k double", [("views", 3, 2.5)]
    )
    verdicts_df = seasonal.backtest(
        series(spark, values), tuning.build_hourly_settings(catalog(spark), factors_df)
    )
    assert collect_sorted(verdicts_df, "bucket", "upper_bound")[-2:] == [
        (t(4, 3), 50),
        (t(4, 4), 35),
    ]


def test_fitted_factors_keep_holdout_alert_rate_low_for_every_metric(spark, large_dir):
    pdf = to_pandas(learning.fitted_band_backtest(spark, large_dir))
    alert_rates = pdf.groupby("metric").is_anomaly.mean()
    assert len(alert_rates) == len(METRICS) and alert_rates.between(0.001, 0.1).all()


def test_daily_growth_is_within_slot_slope(spark):
    values = {
        t(day, hour): 100 * hour + 3 * day
        for day in range(12)
        for hour in range(1, 4)
        if day > 2 * hour
    }
    series_df = series(spark, values).union(
        series(spark, {t(5): 1, t(6, 1): 9}, "likes")
    )
    fitted = collect_sorted(
        tuning.fit_growth_uplift(series_df, t(12)), "metric", "daily_growth", "uplift"
    )
    assert fitted == [
        ("likes", None, None),
        ("views", pytest.approx(3), pytest.approx(15)),
    ]


@pytest.mark.parametrize(
    "values",
    [by_hand.make_series_with_gaps(seed=7), {t(0): 4.0, t(1): 4.0}],
    ids=["patchy", "flat"],
)
def test_smoothing_forecast_matches_reference_grid_search(spark, values):
    start = t(14, 18)
    readings = [
        (bucket.time(), value)
        for bucket, value in values.items()
        if value is not None and bucket < start
    ]
    trials = []
    for alpha, gamma in product((0.02, 0.1, 0.3), (0.05, 0.2, 0.4)):
        level, offsets, sse = readings[0][1], {}, 0
        for slot, value in readings:
            error = value - level - offsets.get(slot, 0)
            level, offsets[slot], sse = (
                level + alpha * error,
                offsets.get(slot, 0) + gamma * error,
                sse + error**2,
            )
        trials.append((sse, alpha, gamma, level, offsets))
    _, alpha, gamma, level, offsets = min(trials)
    buckets = [start + step * BUCKET for step in range(48)]
    expected = [
        ("views", bucket, alpha, gamma, level + offsets.get(bucket.time(), 0))
        for bucket in buckets
    ]
    assert (
        collect_sorted(
            smoothing.smoothing_forecast(series(spark, values), t(14, 18, 7))
        )
        == expected
    )


def test_learned_band_meets_holdout_coverage_and_beats_previous_day_baseline(
    spark, small_dir
):
    pdf = to_pandas(learning.learned_band_forecast(spark, small_dir))
    assert ((pdf.lower_bound <= pdf.expected) & (pdf.expected <= pdf.upper_bound)).all()
    assert (1 - pdf.groupby("metric").is_anomaly.mean()).between(0.85, 0.95).all()
    pdf = pdf.merge(to_pandas(metrics.day_over_day(spark, small_dir))).dropna(
        subset="value_yesterday"
    )
    mae = (
        pdf[["expected", "value_yesterday"]]
        .sub(pdf.value, axis=0)
        .abs()
        .groupby(pdf.metric)
        .mean()
    )
    assert len(mae) == len(METRICS)
    assert (mae.expected < 0.85 * mae.value_yesterday).all()


def test_learned_band_does_not_leak_current_or_future_values(spark):
    def predict_bands(values):
        features_df = band_forecast.build_band_features(
            series(spark, values).union(series(spark, {t(13): 5}, "untrained"))
        )
        predictions_df = band_forecast.predict(
            features_df, band_forecast.fit(features_df, t(12)), t(12)
        )
        return [
            row
            for row in collect_sorted(predictions_df.drop("value", "is_anomaly"))
            if row[1] <= t(14)
        ]

    values = {**by_hand.make_series_with_gaps(seed=1), t(14): 20.0}
    original = predict_bands(values)
    assert all(math.isfinite(value) for row in original for value in row[2:])
    assert original == predict_bands(
        {
            **{bucket: values[bucket] for bucket in values if bucket < t(14)},
            t(14): 999.0,
        }
    )


@pytest.mark.parametrize(
    ("folder", "least"), [("small_dir", 0.75), ("large_dir", 0.85)]
)
def test_incident_classifier_meets_minimum_holdout_auc(spark, request, folder, least):
    pdf = to_pandas(
        learning.incident_classifier(spark, request.getfixturevalue(folder))
    )
    assert pdf.score.between(0, 1).all()
    num_positive = pdf.ticketed.sum()
    num_negative = (~pdf.ticketed).sum()
    assert (
        pdf.score.rank()[pdf.ticketed].mean() - (num_positive + 1) / 2
    ) / num_negative >= least


def test_incident_features_ignore_later_buckets(spark):
    values = by_hand.make_series_with_gaps(seed=2)
    earlier = {
        bucket: value for bucket, value in values.items() if bucket <= t(12, 0, 15)
    }
    full, truncated = (
        collect_sorted(incidents.build_incident_features(series(spark, data)))
        for data in (values, earlier)
    )
    assert full[: len(truncated)] == truncated


@pytest.mark.parametrize(
    "train_until", [t(0), t(9)], ids=["no training rows", "one class"]
)
def test_incident_scores_are_constant_unless_trained_on_both_classes(
    spark, train_until
):
    features_df = incidents.build_incident_features(
        series(spark, by_hand.make_series_with_gaps(seed=2))
    )
    labeled_df = features_df.withColumn("ticketed", dayofmonth("bucket") > 12)
    ((score,),) = (
        incidents.predict(labeled_df, incidents.fit(labeled_df, train_until))
        .select("score")
        .distinct()
        .collect()
    )
    assert 0 < score <= 0.5


def joint_scores(spark, residuals, training):
    rows = [
        (metric, t() + step * BUCKET, 100 + float(residual), 90, 110)
        for step, vector in enumerate(residuals)
        for metric, residual in zip(METRICS, vector)
    ]
    schema = "metric string, bucket timestamp_ntz, value double, lower_bound double, upper_bound double"
    return collect_sorted(
        joint.compute_joint_scores(
            make_df(spark, schema, rows), t() + training * BUCKET
        )
    )


def test_joint_scores_match_numpy_and_skip_incomplete_buckets(spark):
    rng = np.random.default_rng(0)
    residuals = (
        rng.normal(size=(60, 6))
        @ rng.normal(size=(6, 6))
        * [1e6, 1e7, 1e5, 1, 100, 100]
    ).round(2)
    residuals[-1, 3] += 50
    centered = residuals - residuals[:40].mean(axis=0)
    expected = (centered @ np.linalg.inv(np.cov(residuals[:40].T)) * centered).sum(
        axis=1
    )
    _, is_training, scores, is_anomaly = zip(
        *joint_scores(spark, [*residuals, [1, 2, 3]], training=40)
    )
    assert scores == pytest.approx(expected)
    assert list(is_anomaly) == list(expected > 22.46) and is_anomaly[-1]
    assert sum(is_training) == 40


@pytest.mark.parametrize("flaw", ["few", "constant", "dependent"])
def test_joint_scores_are_null_when_covariance_is_singular(spark, flaw):
    residuals = np.random.default_rng(0).integers(-50, 50, size=(30, 6))
    residuals[:, 0] = {
        "few": residuals[:, 0],
        "constant": 3,
        "dependent": residuals[:, 1] + residuals[:, 2],
    }[flaw]
    scored_rows = joint_scores(spark, residuals, training=6 if flaw == "few" else 20)
    assert [row[2:] for row in scored_rows] == [(None, None)] * 30


def test_nowcast_is_closer_to_final_count_than_observed_count(spark, large_dir):
    pdf = to_pandas(learning.late_data_nowcast(spark, large_dir))
    assert (pdf.predicted_rows >= pdf.seen_rows).all()
    errors = pdf[["predicted_rows", "seen_rows"]].sub(pdf.final_rows, axis=0)
    sse = (errors**2).groupby(pdf.source).sum()
    assert (sse.predicted_rows < sse.seen_rows).all()
    assert errors.predicted_rows.abs().sum() < errors.seen_rows.abs().sum()


def test_nowcast_ignores_rows_arriving_after_check_time(spark):
    train_rows = (
        [act(t(0))] * 10 + [act(t(0), delay=22 * 60)] + [act(t(0), received=t(9))] * 50
    )
    holdout_rows = (
        [act(t(5))] * 20 + [act(t(5), delay=3600)] * 99 + [act(t(6), delay=3600)]
    )
    predictions_df = nowcast.nowcast(
        actions(spark, train_rows + holdout_rows, [act(t(5))]), t(5)
    )
    assert collect_sorted(predictions_df) == [
        ("feed", t(5), 20, 119, 22),
        ("message", t(5), 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("stragglers", "predicted"), [(1, 100), (10, 10)], ids=["stall", "real drop"]
)
def test_nowcast_corrects_drop_only_if_late_arrivals_also_drop(
    spark, stragglers, predicted
):
    feed = []
    for day, (on_time_count, late_count) in enumerate(
        [(100, 10), (100, 10), (100, 10), (10, stragglers)]
    ):
        feed += [act(t(day, 12))] * on_time_count + [
            act(t(day, 9), received=t(day, 12, 10))
        ] * late_count
    assert collect_sorted(
        nowcast.nowcast(actions(spark, feed), t(3)), "bucket", "predicted_rows"
    ) == [(t(3, 12), predicted)]


def run_city_clustering(spark, hours_by_city):
    feed = [
        act(t(hour=hour), city=city)
        for city, hours in hours_by_city.items()
        for hour in hours
    ]
    return (
        to_pandas(rhythms.cluster_cities(actions(spark, feed), min_rows=2))
        .set_index("city")
        .sort_index()
    )


def test_each_city_is_assigned_to_nearest_centroid(spark):
    rng = random.Random(0)
    hours = {
        f"city {i}": rng.choices(range(4), k=rng.randint(5, 30)) for i in range(40)
    }
    result = run_city_clustering(spark, {**hours, "tiny": [3], None: [1, 2, 3]})
    counts = pd.DataFrame(
        {city: np.bincount(hours[city], minlength=24) for city in sorted(hours)}
    )
    profiles = (counts / counts.sum()).T
    centroids = profiles.groupby(result.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(result.distance) == pytest.approx(distances.min(axis=1))
    assert list(result.distance) == pytest.approx(distances[range(40), result.cluster])
    assert list(result.peak_hour) == list(profiles.idxmax(axis=1))
    assert result.equals(run_city_clustering(spark, dict(reversed(hours.items()))))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    result = run_city_clustering(
        spark, {"a": [1, 1, 2], "b": [1, 1, 2] * 3, "c": [5, 5]}
    )
    assert result.cluster["a"] == result.cluster["b"] and set(result.cluster) == {0, 1}
    assert run_city_clustering(spark, {}).empty


def test_clustering_raises_when_centroids_oscillate(spark):
    actions_df = actions(spark, [act(t(hour=hour), city=str(hour)) for hour in (0, 1)])
    centroids = np.eye(24)[:2].tolist()
    oscillation_patch = patch.object(
        rhythms, "_next_centres", side_effect=cycle([centroids, centroids[::-1]])
    )
    with oscillation_patch, pytest.raises(RuntimeError, match="every 2 passes"):
        rhythms.cluster_cities(actions_df, min_rows=1)
