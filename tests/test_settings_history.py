from datetime import timedelta

import pytest

from pulseband.jobs.catch_up import ScheduledChecks
from pulseband.jobs.settings_history import SettingsHistory
from pulseband.operators.versions import replay_settings
from tests.rows import catalog, collect_sorted, series, t

# Scheduled check time for the bucket that starts at 00:30 on the last day.
DUE_TIME = t(3, 0, 52)


@pytest.fixture
def history(spark, tmp_path):
    history = SettingsHistory(spark, str(tmp_path / "settings"))
    history.begin(catalog(spark, "views", "likes"))
    return history


@pytest.fixture(scope="module")
def readings(spark):
    values = {
        t(day, minute=15 * slot): 10 + (slot + 1) * (day % 3)
        for day in range(4)
        for slot in range(5)
    }
    return series(spark, values)


def test_backdated_edit_applies_until_later_edit_overrides_same_setting(spark, history):
    history.edit("views", t(9), seasonal_k=2)
    history.edit("views", t(5), seasonal_k=3, uplift=7)
    history.edit("views", t(9), rolling_n=4)
    last_entry = history._log.last()
    history.edit("views", t(9), seasonal_k=2)
    history.begin(catalog(spark, "views", uplift=99))
    assert history._log.last() == last_entry
    assert collect_sorted(
        history.periods(),
        "metric",
        "valid_from",
        "valid_to",
        "seasonal_k",
        "uplift",
        "rolling_n",
    ) == [
        ("likes", None, None, 1, 0, 10),
        ("views", None, t(5), 1, 0, 10),
        ("views", t(5), t(9), 3, 7, 10),
        ("views", t(9), None, 2, 7, 4),
    ]
    assert collect_sorted(history.catalog_at(t(5)), "metric", "seasonal_k") == [
        ("likes", 1),
        ("views", 3),
    ]


def test_invalid_edit_is_rejected(history):
    for changes in (
        {},
        {"title": 1},
        {"rolling_n": 0},
        {"smooth_slots": 1.5},
        {"rolling_k": float("nan")},
    ):
        with pytest.raises(ValueError, match="cannot be|nothing else"):
            history.edit("views", t(), **changes)
    with pytest.raises(ValueError, match="no metric 'veiws'"):
        history.edit("veiws", t(), uplift=1)


def test_edit_affects_only_checks_at_or_after_its_effective_time(
    spark, tmp_path, history, readings
):
    before = collect_sorted(replay_settings(readings, history.periods()))
    history.edit("views", DUE_TIME, seasonal_k=9, smooth_slots=3, rolling_k=9)
    history.edit("views", t(3, 1, 7) + timedelta.resolution, uplift=100)
    replayed_df = replay_settings(readings, history.periods())
    after = collect_sorted(replayed_df)
    assert [row[:3] for row in after] == [row[:3] for row in before]
    changed = {(new[2], new[3]) for old, new in zip(before, after) if old != new}
    assert changed == {
        (t(3, 0, 30), DUE_TIME),
        (t(3, 0, 45), DUE_TIME),
        (t(3, 1), t(3, 1, 7) + timedelta.resolution),
    }

    checks = ScheduledChecks(spark, str(tmp_path), t(3, 0, 37))
    assert (
        checks.catch_up_by_history(lambda start, end: readings, history, t(3, 1, 7))
        == 3
    )
    verdict_columns = "bucket", "lower_bound", "upper_bound", "is_anomaly"
    expected = collect_sorted(
        replayed_df.filter("detector = 'seasonal'"), *verdict_columns
    )
    assert collect_sorted(checks.verdicts.read(), *verdict_columns) == expected[-4:-1]
