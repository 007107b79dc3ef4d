import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

from pulseband.functions import clock
from pulseband.functions.bands import iqr_bounds, outer_quartiles, quartile
from pulseband.functions.exact import from_hundredths, percent, scale_by_ratio
from tests import by_hand
from tests.rows import make_df, collect_sorted


def test_percent_rounds_exact_value_half_to_even(spark):
    cases = {
        (1, 32): 3.12,
        (3, 32): 9.38,
        (203, 20000): 1.02,
        (205, 20000): 1.02,
        (5, 2): 250.0,
        (1, 0): None,
    }
    df = make_df(spark, "likes bigint, views bigint", cases).withColumn(
        "ctr", percent("likes", "views")
    )
    assert {(likes, views): ctr for likes, views, ctr in df.collect()} == cases


def test_rounding_does_not_return_negative_zero(spark):
    assert str(spark.range(1).select(from_hundredths("-0.3D")).first()[0]) == "0.0"


def test_iqr_bounds_match_exact_fractions_for_small_and_large_counts(spark):
    rng = random.Random(0)
    cases = [
        (
            sorted(
                float(level + rng.randrange(spread)) for _ in range(rng.randint(1, 12))
            ),
            k,
        )
        for level, spread in [(0, 30), (10**5, 10**3), (10**12, 10**10)]
        for k in (0.0, 0.1, 0.7, 1.5, 0.333, 1.0625)
        for _ in range(150)
    ]
    df = make_df(spark, "history array<double>, k double", cases).withColumns(
        outer_quartiles("history")
    )
    for row in df.withColumns(
        {**iqr_bounds("k"), "q2": quartile("history", 2)}
    ).collect():
        history = [int(value) for value in row.history]
        assert [row.low, row.high] == [
            round(bound) for bound in by_hand.fences(history, row.k)
        ]
        assert row.q2 == by_hand.quantile(history, 0.5)


def test_quartiles_are_null_for_empty_history(spark):
    df = make_df(spark, "history array<double>", [([],)]).withColumns(
        outer_quartiles("history")
    )
    assert collect_sorted(df, "q1", "q3") == [(None, None)]


def test_scale_by_ratio_is_exact_beyond_double_precision(spark):
    unit = 10**14 + 1
    cases = [
        (amount, 3 * unit + offset, 2 * unit)
        for amount in (1, -1, 3, 10**11 + 1, 10**11 + 3, -(10**11) - 3)
        for offset in (-1, 0, 1)
    ]
    df = make_df(spark, "a double, n double, d double", cases).withColumn(
        "scaled", scale_by_ratio("a", "n", "d")
    )
    for amount, numerator, denominator, scaled in df.collect():
        assert scaled == round(Fraction(int(amount) * int(numerator), int(denominator)))


def test_time_bucketing_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 44, 59, 999999)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    df = make_df(spark, "time timestamp_ntz", [(in_dst_gap,), (before_epoch,), (None,)])
    df = df.withColumn("bucket", clock.floor_to_bucket("time")).withColumn(
        "step", clock.bucket_to_step("bucket")
    )
    assert collect_sorted(
        df, "bucket", clock.step_to_bucket("step"), clock.bucket_to_slot("bucket")
    ) == [
        (datetime(1969, 12, 31, 23, 45), datetime(1969, 12, 31, 23, 45), 95),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30), 10),
    ]


def test_bucket_start_converts_timezone_aware_timestamp_to_utc():
    timestamp = datetime(2024, 1, 29, 21, 7, tzinfo=timezone(timedelta(hours=3)))
    assert clock.bucket_start(timestamp) == datetime(2024, 1, 29, 18)
