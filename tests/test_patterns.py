import random

import pandas as pd
import pytest

from pulseband.functions.clock import BUCKET
from pulseband.operators import patterns
from tests import by_hand
from tests.rows import act, actions, collect_sorted, series, t


def test_clipped_baseline_matches_exact_reference(spark):
    rng = random.Random(0)
    slots = [
        [round(rng.paretovariate(0.8), 2) for _ in range(rng.randint(1, 40))]
        for _ in range(60)
    ]
    slots += [
        [5.0],
        [1.0, 2.0, 2.0, 3.0, 4.5],
        [0.1, 0.2, 0.2, 0.3, 0.45],
        [float(2**power) for power in range(30)],
    ]
    expected = []
    for slot, values in enumerate(slots):
        inliers, passes = [by_hand.to_fraction(value) for value in values], 0
        while True:
            lower, upper = by_hand.fences(inliers, 1.5)
            if all(lower <= value <= upper for value in inliers):
                break
            inliers, passes = [
                value for value in inliers if lower <= value <= upper
            ], passes + 1
        quartiles = [float(by_hand.quantile(inliers, p)) for p in (0.25, 0.5, 0.75)]
        expected.append(
            (
                "views",
                slot,
                passes,
                len(inliers),
                len(values) - len(inliers),
                *quartiles,
            )
        )
    assert max(row[2] for row in expected) > 3
    readings = {
        t(day) + slot * BUCKET: value
        for slot, values in enumerate(slots)
        for day, value in enumerate(values)
    }
    assert (
        collect_sorted(
            patterns.fit_clipped_slot_baseline(series(spark, {**readings, t(99): None}))
        )
        == expected
    )


def test_median_polish_matches_pandas(spark):
    values = by_hand.make_series_with_gaps(seed=1)
    residual = pd.Series(values).dropna()
    effects = {"time": 0.0, "date": 0.0}
    for dimension in ["time", "date"] * 5:
        median = residual.groupby(getattr(residual.index, dimension)).transform(
            "median"
        )
        residual, effects[dimension] = residual - median, effects[dimension] + median
    result = (
        patterns.decompose_by_day_and_slot(series(spark, values))
        .toArrow()
        .to_pandas()
        .sort_values("bucket")
    )
    assert list(result.slot_effect) == pytest.approx(list(effects["time"]))
    assert list(result.day_effect) == pytest.approx(list(effects["date"]))
    assert list(result.residual) == pytest.approx(list(residual))


def test_level_segments_split_at_change_points(spark):
    daily_counts = {
        "two steps": [2, 2, 2, 9, 9, 0, 9, 9, 4, 4, 4],
        "flat": [3] * 8,
        "too short": [1, 1, 1, 9, 9],
        "noise": [1, 9, 1, 9, 1, 9, 1, 9],
        "tie": [1, 1, 1, 2, 3, 3, 3],
        None: [1],
    }
    feed = [
        act(t(day), country=country)
        for country, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    invalid_time_rows = [
        act(t(-400), received=t(), country="flat"),
        act(None, country="flat"),
    ]
    segments = collect_sorted(
        patterns.find_level_segments(actions(spark, feed + invalid_time_rows)).drop(
            "source"
        )
    )
    assert [
        (country, first.day, last.day, days, mean)
        for country, first, last, days, mean in segments
    ] == [
        ("flat", 1, 8, 8, 3),
        ("noise", 1, 8, 8, 5),
        ("tie", 1, 3, 3, 1),
        ("tie", 4, 7, 4, 2.75),
        ("too short", 1, 5, 5, 4.2),
        ("two steps", 1, 3, 3, 2),
        ("two steps", 4, 8, 4, 9),
        ("two steps", 9, 11, 3, 4),
        ("unknown", 1, 1, 1, 1),
    ]
