"""Time utilities for 15-minute buckets.

A *bucket* is a 15-minute interval identified by its start time. Its *step* is its index since
1970-01-01, and its *slot* is its index within the day, 0 to 95. All timestamps are TIMESTAMP_NTZ in
UTC, and nothing here depends on the session or system time zone.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, window

MINUTE = timedelta(minutes=1)
BUCKET = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SLOTS_PER_DAY = DAY // BUCKET

# Checks run this long after a bucket ends, to allow for late-arriving data.
CHECK_DELAY = timedelta(minutes=7)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_PUSHDOWN_GAPS = 16


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def bucket_start(timestamp: datetime) -> datetime:
    """Return the start of the bucket containing `timestamp`."""
    timestamp = to_naive_utc(timestamp)
    return timestamp - (timestamp - datetime.min) % BUCKET


def datetime_to_epoch_seconds(timestamp: datetime) -> int:
    """Convert `timestamp` to whole seconds since the Unix epoch."""
    return (to_naive_utc(timestamp) - datetime(1970, 1, 1)) // timedelta(seconds=1)


def datetime_to_step(timestamp: datetime) -> int:
    """Return the step of the bucket containing `timestamp`."""
    return datetime_to_epoch_seconds(timestamp) // BUCKET.seconds


def dates_between(start: datetime, end: datetime) -> list[str]:
    """Return the ISO dates that overlap the interval [start, end)."""
    first_date = to_naive_utc(start).date()
    last_date = (to_naive_utc(end) - timedelta.resolution).date()
    return [
        (first_date + offset * DAY).isoformat()
        for offset in range((last_date - first_date).days + 1)
    ]


def steps_to_dates(steps: Collection[int]) -> set[str]:
    """Return the ISO dates of the given steps, clamping dates before `date.min` to that date."""
    ordinals = {date(1970, 1, 1).toordinal() + step // SLOTS_PER_DAY for step in steps}
    return {date.fromordinal(max(ordinal, 1)).isoformat() for ordinal in ordinals}


def at(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal. `F.lit` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(' ')}'")


def in_time_range(
    time_col: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Build a `start <= time_col < end` predicate that is pushed down to the Parquet scan. Either bound may be omitted."""
    after_start = col(time_col) >= at(start) if start else lit(True)
    return after_start & (col(time_col) < at(end)) if end else after_start


def in_steps(steps: Collection[int]) -> Column:
    """Check whether `step` is in `steps`. Parquet skips files via the IN list, and pages via filters on the widest gaps."""
    if not steps:
        return lit(False)
    gaps = nlargest(
        _MAX_PUSHDOWN_GAPS, pairwise(sorted(steps)), key=lambda pair: pair[1] - pair[0]
    )
    gap_filters = [
        f"(step <= {gap_start} OR step >= {gap_end})"
        for gap_start, gap_end in gaps
        if gap_end - gap_start > 1
    ]
    return expr(" AND ".join([f"step IN ({', '.join(map(str, steps))})", *gap_filters]))


def arrived_within(delay: timedelta) -> Column:
    """Check whether an action was received at most `delay` after its event time; null if the event time is null."""
    return col("received_at") <= col("time") + delay


def floor_to_bucket(time_col: str, width: timedelta = BUCKET) -> Column:
    """Floor `time_col` to a multiple of `width`. Selecting this column also drops rows with a null timestamp."""
    return window(time_col, f"{width // MINUTE} minutes")["start"]


def floor_to_week(time_col: str) -> Column:
    """Floor `time_col` to Monday 00:00, like `floor_to_bucket`. The first Monday of 1970 is four days after the epoch."""
    return window(time_col, "7 days", startTime="4 days")["start"]


def epoch_seconds(time_col: str) -> Column:
    """Convert `time_col` to whole seconds since the Unix epoch."""
    return expr(f"CAST({time_col} - {_EPOCH} AS BIGINT)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def seconds_between(start: str, end: str) -> Column:
    """Return `end - start` in signed, fractional seconds."""
    return expr(f"CAST(CAST(({end}) - ({start}) AS DECIMAL(18, 6)) AS DOUBLE)")


def bucket_to_step(bucket: str) -> Column:
    """Convert a bucket start time to its step."""
    return expr(f"CAST({bucket} - {_EPOCH} AS BIGINT) DIV {BUCKET.seconds}")


def timestamp_to_step(time_col: str) -> Column:
    """Return the step of the bucket containing `time_col`; null if the timestamp is null."""
    slot = expr(f"(hour({time_col}) * 60 + minute({time_col})) DIV {BUCKET // MINUTE}")
    return epoch_days(time_col).cast("bigint") * SLOTS_PER_DAY + slot


def step_to_bucket(step: str) -> Column:
    """Convert a step to its bucket start time."""
    return expr(f"{_EPOCH} + ({step}) * INTERVAL {BUCKET.seconds} SECONDS")


def bucket_to_slot(bucket: str) -> Column:
    """Convert a bucket start time to its slot within the day."""
    return pmod(bucket_to_step(bucket), lit(SLOTS_PER_DAY)).cast("int")


def epoch_days(time_col: str) -> Column:
    """Convert the date of `time_col` to days since the Unix epoch."""
    return expr(f"unix_date(CAST({time_col} AS DATE))")
