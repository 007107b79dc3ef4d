"""Default dates, timestamps and schedules for the named queries."""

from datetime import date, datetime

# Run time of a single check.
AS_OF = datetime(2024, 1, 29, 18, 7)

# Time of the initial load; rows received from then on arrive in incremental loads.
FIRST_LOAD_AT = datetime(2024, 1, 22, 12, 7)

# Arrival-time cutoff of each load; the last load takes all remaining rows.
LOAD_CUTOFFS = (FIRST_LOAD_AT, AS_OF)
LAST_LOAD_AT = datetime(2024, 1, 31, 0, 7)

# Train/test split: models are trained on data before this time and applied to the rest.
TRAIN_UNTIL = datetime(2024, 1, 22)

# Out-of-order daily deliveries, each mapped to the date of the delivery it lands after.
HELD_UP_DELIVERIES = {"2024-01-10": "2024-01-11", "2024-01-22": "9999-12-31"}

# Run times of the job that ingests newly landed files, and the landing time of each late daily delivery.
LANDING_RUNS = (
    datetime(2024, 1, 28, 0, 7),
    datetime(2024, 1, 29, 0, 7),
    datetime(2024, 1, 29, 0, 22),
    datetime(2024, 1, 29, 0, 37),
    LAST_LOAD_AT,
)
LATE_LANDINGS = {"2024-01-22": datetime(2024, 1, 29, 0, 15)}

# Start and end of monitoring for total outages.
FIRST_OUTAGE_CHECK = datetime(2024, 1, 1, 0, 22)
LAST_OUTAGE_CHECK = datetime(2024, 1, 31, 6, 7)

# Publication dates of the first and last daily baselines.
FIRST_BASELINE = date(2024, 1, 2)
LAST_BASELINE = date(2024, 1, 30)

# Cutoffs at which history is evaluated for the change feed; the final None includes all rows.
FEED_CUTOFFS = (FIRST_LOAD_AT, datetime(2024, 1, 22, 13, 22), AS_OF, None)

# Detector settings updates in submission order, as (metric, effective time, new values). The last one is backdated.
SETTINGS_EDITS = (
    ("views", datetime(2024, 1, 15), {"seasonal_k": 1.5, "uplift": 0}),
    ("ctr", datetime(2024, 1, 20, 12, 7), {"smooth_slots": 3, "rolling_n": 8}),
    ("views", datetime(2024, 1, 24, 9, 30), {"seasonal_k": 2}),
    ("views", datetime(2024, 1, 18, 6), {"seasonal_k": 1, "rolling_k": 3}),
)
