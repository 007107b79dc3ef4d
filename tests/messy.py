"""Synthetic test dataset with skewed keys, nulls, duplicates, outlier timestamps and boundary values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pulseband.functions.clock import HOUR
from tests.rows import act, make_catalog_row, t, write_tables

_DELAYS = [
    0,
    1,
    1,
    1,
    1,
    2,
    2,
    2,
    0.000001,
    60,
    300,
    420,
    900,
    1320,
    3600,
    86400,
    86401,
    7 * 86400,
    -1,
    -7200,
]
_DIMENSION_VALUES = {
    "os": ["ios", "ios", "ios", "web", "iOS", "", "*", "unknown", None],
    "country": ["A", "A", "A", "A", "B", "É", "unknown", None],
    "city": ["x", "x", "x", "y", "x ", None],
}


def _generate_actions(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        # Use only a few hours so that time slots have history. They cluster around midnight and the check time.
        event_time = t(
            day=rng.choice([day for day in range(11, 30) if day != 24]),
            hour=rng.choice([0, 0, 6, 11, 17, 17, 18, 23]),
            minute=rng.choice([0, 0, 15, 30, 45, rng.randrange(60)]),
            second=rng.choice([0, 0, 0, 59.999999, rng.randrange(60)]),
        )
        user_id = rng.choice(
            [1, 1, None, -5, 2**62, rng.randrange(9), rng.randrange(40)]
        )
        action = rng.choice(["view", "view", "view", "like", "like", "View", None])
        post_id = rng.choice([7, 7, 7, None, rng.randrange(9)])
        dimensions = {
            name: rng.choice(values) for name, values in _DIMENSION_VALUES.items()
        }
        rows.append(
            act(event_time, user_id, action, post_id, rng.choice(_DELAYS), **dimensions)
        )
    redelivered_rows = [
        {**row, "received_at": row["received_at"] + rng.choice([0, 1, 20]) * HOUR}
        for row in rows[::15]
    ]
    outlier_times = [
        None,
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2200, 3, 9, 2, 30),
    ]
    return (
        rows
        + redelivered_rows
        + [rows[0]] * (count // 10)
        + [act(event_time, received=t(12)) for event_time in outlier_times]
    )


def write_messy_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    catalog = [
        make_catalog_row(
            "feed_users",
            rolling_n=1,
            rolling_k=0.0,
            seasonal_k=0.0,
            smooth_slots=200,
            uplift=-2,
        ),
        make_catalog_row(
            "views",
            rolling_n=200,
            rolling_k=0.7,
            seasonal_k=0.7,
            smooth_slots=2,
            uplift=1,
        ),
        make_catalog_row(
            "ctr",
            rolling_n=4,
            rolling_k=0.333,
            seasonal_k=1.125,
            smooth_slots=7,
            title="Rate, pct. - ♥",
        ),
        make_catalog_row("message_users", rolling_n=3, seasonal_k=3.5, smooth_slots=1),
        make_catalog_row(
            "messages", rolling_n=16, rolling_k=2.0, seasonal_k=0.1, smooth_slots=3
        ),
        make_catalog_row("shares"),
    ]
    metrics = [
        "feed_users",
        "views",
        "likes",
        "ctr",
        "message_users",
        "messages",
        "shares",
        "Views",
    ]
    monitors = [
        {
            "monitor_id": i,
            "metric": rng.choice(metrics),
            "k": rng.choice([0.0, 0.7, 2.0]),
            **{
                name: rng.choice([*values, None, None, None, None, None])
                for name, values in _DIMENSION_VALUES.items()
            },
        }
        for i in range(60)
    ]

    def random_timestamp():
        return t(
            rng.randrange(11, 30),
            rng.choice([0, 1, 5, 12, 17, 18, 23]),
            rng.choice([0, 7, 15, 22, 30]),
        )

    start_times = [random_timestamp() for _ in range(150)]
    runs = [
        {"run_id": i, "started_at": start}
        for i, start in enumerate([*start_times, *start_times[:5], None])
    ]
    tickets = [
        {
            "ticket_id": -1,
            "metric": "ctr",
            "started_at": t(27),
            "ended_at": datetime(9999, 1, 1),
        }
    ]
    for i in range(60):
        start, duration_minutes = random_timestamp() + timedelta(
            seconds=rng.choice([0, 0.5])
        ), rng.choice([-30, 0, 15, 45, 600, None])
        end = (
            None
            if duration_minutes is None
            else start + timedelta(minutes=duration_minutes)
        )
        metric = rng.choice([*metrics, None])
        tickets.append(
            {"ticket_id": i, "metric": metric, "started_at": start, "ended_at": end}
        )
    feed_rows = _generate_actions(rng, 5000)
    return write_tables(
        data_dir,
        feed_actions=feed_rows,
        message_actions=_generate_actions(rng, 1500),
        metric_catalog=catalog,
        monitors=monitors,
        check_runs=runs,
        incident_tickets=tickets,
        events=[
            {"ts": row["time"], "user_id": row["user_id"], "event_type": row["action"]}
            for row in feed_rows
        ],
    )
