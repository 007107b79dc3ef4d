"""Reference implementations of the two detectors, computed per reading with exact fractions."""

import random
from fractions import Fraction

from pulseband.functions.clock import BUCKET, DAY
from tests.rows import t


def to_fraction(number):
    return Fraction(str(number))


def quantile(values, p):
    values, position = sorted(values), (len(values) - 1) * to_fraction(p)
    index = int(position)
    return values[index] + (position - index) * (
        values[min(index + 1, len(values) - 1)] - values[index]
    )


def fences(values, k):
    q1 = quantile(values, 0.25)
    q3 = quantile(values, 0.75)
    return q1 - to_fraction(k) * (q3 - q1), q3 + to_fraction(k) * (q3 - q1)


def verdict(value, lower, upper, centre):
    deviation = (
        round(100 * abs(to_fraction(value) - centre) / centre) if centre else None
    )
    return (
        value,
        float(lower),
        float(upper),
        not lower < to_fraction(value) < upper,
        deviation,
    )


def get_slot_history(values, bucket):
    previous_values = (values.get(bucket - days * DAY) for days in range(1, 10))
    return [to_fraction(value) for value in previous_values if value is not None]


def seasonal_band(values, bucket, k, smooth_slots):
    same_day_slots = [
        bucket - lag * BUCKET
        for lag in range(96)
        if (bucket - lag * BUCKET).date() == bucket.date()
    ]
    histories = [
        history
        for slot in same_day_slots
        if (history := get_slot_history(values, slot))
    ][:smooth_slots]
    raw_fences = [
        [round(fence, 2) for fence in fences(history, k)] for history in histories
    ]
    return [round(sum(bounds) / len(bounds), 2) for bounds in zip(*raw_fences)]


def make_series_with_gaps(seed, days=16, slots=(0, 1, 2, 3, 5, 40, 94, 95)):
    """Generate a {bucket: value} series of two-decimal values with missing buckets, nulls and spikes."""
    rng = random.Random(seed)
    buckets = [
        t(day) + slot * BUCKET
        for day in range(days)
        for slot in slots
        if rng.random() < 0.85
    ]
    levels = [None, 0, 9000, *[2000] * 17]
    return {
        bucket: (level := rng.choice(levels)) and (level + rng.randrange(60)) / 100
        for bucket in buckets
    }
