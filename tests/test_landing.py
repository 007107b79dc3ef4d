import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pulseband.jobs.checks import open_alert_table
from pulseband.jobs.landing_checks import IncrementalChecks
from pulseband.operators.series import metric_series
from pulseband.sources import landing
from pulseband.sources.landing import LandingZone
from pulseband.sources.schemas import ACTION_TABLES
from tests.metering import get_bytes_read
from tests.rows import act, actions, make_arrow_table, catalog, collect_sorted, t, table


@pytest.fixture
def sources(tmp_path):
    for name in ACTION_TABLES:
        (tmp_path / name).mkdir()
    return [str(tmp_path / name) for name in ACTION_TABLES]


@pytest.fixture
def land(tmp_path, sources):
    def write_file(name, rows, mtime):
        (path := tmp_path / "feed_actions" / name).parent.mkdir(
            exist_ok=True, parents=True
        )
        pq.write_table(make_arrow_table("feed_actions", rows), path)
        os.utime(path, (mtime, mtime))
        return path

    return write_file


def test_ingests_each_file_once_regardless_of_name_directory_or_mtime(
    spark, tmp_path, sources, land
):
    landing_zone = LandingZone(spark, sources, str(tmp_path / "record"))

    def read_next_load_user_ids():
        return [
            user_id
            for (user_id,) in collect_sorted(
                landing_zone.actions(landing_zone.claim()), "user_id"
            )
        ]

    assert landing_zone.claim() == 0
    first_file = land("2024-01-02/part 100%.parquet", [act(t(), 1)], mtime=2_000)
    land("2024-01-03/_temporary/half-written.parquet", [act(t(), 9)], mtime=2_000)
    assert read_next_load_user_ids() == [1]
    land("2024-01-01/held-up.parquet", [act(t(), 2)], mtime=1_000)
    land("2024-01-02/added.parquet", [act(t(), 3)], mtime=2_000)
    assert read_next_load_user_ids() == [2, 3]
    first_file.unlink()
    land("in-its-place.parquet", [act(t(), 4)], mtime=2_000)
    assert read_next_load_user_ids() == [4]
    assert landing_zone.claim() == 3


def test_splits_backlog_into_multiple_loads_after_interrupted_claim(
    spark, tmp_path, sources, land, monkeypatch
):
    monkeypatch.setattr(landing, "FILES_PER_LOAD", 3)
    landing_zone = LandingZone(spark, sources, str(tmp_path / "record"))
    landed_uris = [
        f"file:{land(f'{index}.parquet', [], mtime=index)}" for index in range(7)
    ]
    original_draft = landing_zone._record.draft

    def fail_after_first_commit(df):
        if landing_zone._record.last():
            raise KeyboardInterrupt
        return original_draft(df)

    with patch.object(
        landing_zone._record, "draft", fail_after_first_commit
    ), pytest.raises(KeyboardInterrupt):
        landing_zone.claim()
    load_ids = range(1, landing_zone.claim() + 1)
    assert (
        len(load_ids) > 1
        and sorted(
            uri
            for load_id in load_ids
            for uri in landing_zone.files(load_id)["feed_actions"]
        )
        == landed_uris
    )


def test_discovers_rows_inserted_into_named_tables(spark, tmp_path):
    table_names = [f"landing_{name}" for name in ACTION_TABLES]
    for name, source in zip(ACTION_TABLES, table_names):
        table(spark, name, [act(t(), 1)]).write.saveAsTable(
            source, path=str(tmp_path / source)
        )
    landing_zone = LandingZone(spark, table_names, str(tmp_path / "record"))
    assert collect_sorted(landing_zone.actions(landing_zone.claim()), "source") == [
        ("feed",),
        ("message",),
    ]
    table(spark, "message_actions", [act(t(), 2)]).write.insertInto(table_names[1])
    assert collect_sorted(
        landing_zone.actions(landing_zone.claim()), "source", "user_id"
    ) == [("message", 2)]


def test_bytes_read_per_run_do_not_grow_with_history(spark, tmp_path, sources, land):
    job = IncrementalChecks(spark, sources, str(tmp_path / "out"))
    catalog_df = catalog(spark)
    bytes_per_run = []

    def write_daily_file(day):
        rows = [
            act(t(day, hour), user * 7_919**2)
            for hour in range(24)
            for user in range(40)
        ]
        land(f"{day}/part.parquet", rows, mtime=1_000 + day)

    for history_days, day in ((range(11), 11), (range(12, 120), 120)):
        for history_day in history_days:
            write_daily_file(history_day)
        job.run(catalog_df, t(day, 0, 7))
        write_daily_file(day)
        bytes_before = get_bytes_read(spark)
        job.run(catalog_df, t(day + 1, 0, 7))
        bytes_per_run.append(get_bytes_read(spark) - bytes_before)
    assert bytes_per_run[1] == pytest.approx(bytes_per_run[0], rel=0.03)


def test_interrupted_or_repeated_runs_count_rows_exactly_once(
    spark, tmp_path, sources, land
):
    job = IncrementalChecks(spark, sources, str(tmp_path / "out"))
    catalog_df = catalog(spark)
    as_of = t(1, 0, 22)
    batches = [[act(t(0)), act(None)], [act(t(1))] * 3]
    for index, (batch, failure_point) in enumerate(
        zip(batches, [(job._loaded, "write"), (job._runs, "commit")])
    ):
        land(f"{index}.parquet", batch, mtime=index)
        with patch.object(*failure_point, side_effect=KeyboardInterrupt), pytest.raises(
            KeyboardInterrupt
        ):
            job.run(catalog_df, as_of)
    assert collect_sorted(
        job.run(catalog_df, as_of).filter("metric = 'views'"), "rows_taken"
    ) == [(5,)]
    job.run(catalog_df, as_of)

    assert collect_sorted(job.store.series(t(0), t(2))) == collect_sorted(
        metric_series(actions(spark, sum(batches, [])))
    )
    reports = {
        metric: tuple(fields) for _, metric, *fields in collect_sorted(job.reports())
    }
    assert reports["views"] == (5, 2, t(1), 3, 1, 1, True)
    assert (
        reports["messages"] == (0, 0, None, None, None, None, None)
        and len(reports) == 6
    )
    assert collect_sorted(
        open_alert_table(spark, job.out_dir).read(), "metric", "value_text"
    ) == [("views", "3")]
