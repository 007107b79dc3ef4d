"""Point-in-time evaluation with versioned settings and daily baselines."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    ifnull,
    lead,
    least,
    lit,
    sequence,
)

from pulseband.functions.clock import (
    BUCKET,
    CHECK_DELAY,
    DAY,
    epoch_days,
    timestamp_to_step,
)
from pulseband.operators import rolling, seasonal
from pulseband.operators.revisions import build_series_revisions
from pulseband.operators.series import aggregate_by_user
from pulseband.runtime import materialize

# Sentinel for open-ended validity ranges: more steps from the Unix epoch than any real bucket.
_MAX_STEP = 1 << 40


def _first_step_checked_from(timestamp_col: str) -> Column:
    """Return the step of the first bucket checked at or after `timestamp_col`. Checks run seven minutes after bucket end."""
    return (
        timestamp_to_step(
            f"({timestamp_col} - INTERVAL {(BUCKET + CHECK_DELAY).seconds} SECONDS - INTERVAL 1 MICROSECOND)"
        )
        + 1
    )


def replay_settings(series: DataFrame, settings_history: DataFrame) -> DataFrame:
    """Run the seasonal and rolling backtests, evaluating each bucket with only the settings in effect at its check time.

    `settings_history` holds catalog rows valid from `valid_from` (returned as `settings_from`) until `valid_to`.
    Quartiles do not depend on settings and are computed once. Each version is then joined only to the days it covers.
    """
    step_bounds = {
        "first_step": ifnull(_first_step_checked_from("valid_from"), lit(-_MAX_STEP)),
        "last_step": ifnull(_first_step_checked_from("valid_to") - 1, lit(_MAX_STEP)),
    }
    settings = settings_history.withColumns(step_bounds).withColumnRenamed(
        "valid_from", "settings_from"
    )
    series = materialize(series)
    verdicts = {
        "seasonal": seasonal.backtest(
            series, settings, variants=["settings_from"], uplifted=True
        ),
        "rolling": rolling.backtest(series, settings, variants=["settings_from"]),
    }
    columns = (
        "metric",
        "bucket",
        "settings_from",
        "value",
        "lower_bound",
        "upper_bound",
        "is_anomaly",
    )
    seasonal_df, rolling_df = (
        df.select(lit(name).alias("detector"), *columns)
        for name, df in verdicts.items()
    )
    return seasonal_df.union(rolling_df)


def build_daily_baselines(
    actions: DataFrame,
    settings: DataFrame,
    first_date: date,
    last_date: date,
    publish_delay: timedelta = CHECK_DELAY,
) -> DataFrame:
    """Build the seasonal baseline for each date from `first_date` to `last_date`, with `valid_from` at the start of the date.

    Each baseline uses the previous nine days, limited to rows received before it was published. The actions are
    scanned once for all dates: a bucket gets one revision per date on which rows for it arrived.
    """
    first_day, last_day = (
        (day - date(1970, 1, 1)).days for day in (first_date, last_date)
    )
    first_visible_day = (
        epoch_days(f"received_at - INTERVAL {publish_delay.total_seconds()} SECONDS")
        + 1
    )
    arrivals = actions.withColumn(
        "arrival", greatest(first_visible_day, epoch_days("time") + 1, lit(first_day))
    )

    def last_baseline_day(time_col: str) -> Column:
        return least(epoch_days(time_col) + seasonal.HISTORY_DAYS, lit(last_day))

    user_counts = aggregate_by_user(
        arrivals.filter(col("arrival") <= last_baseline_day("time")), ["arrival"]
    )
    revisions = build_series_revisions(user_counts, summed=True)
    next_arrival = lead("arrival").over(
        Window.partitionBy("source", "bucket", "metric").orderBy("arrival")
    )
    validity_ranges = revisions.withColumn(
        "until", least(next_arrival - 1, last_baseline_day("bucket"))
    )
    snapshots = validity_ranges.withColumn(
        "version", explode(sequence("arrival", "until"))
    )
    # A check's history window ends one day before `as_of`, so set `as_of` to the end of each date.
    check_inputs = snapshots.withColumn(
        "as_of", date_from_unix_date("version").cast("timestamp_ntz") + DAY
    )
    return (
        seasonal.baselines(check_inputs, settings)
        .withColumn("valid_from", col("as_of") - DAY)
        .drop("as_of")
    )
