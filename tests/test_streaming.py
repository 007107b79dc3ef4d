"""Streaming tests. Input arrives one delivery at a time, and a newly started job processes each delivery."""

import json
import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from pulseband.functions.clock import HOUR, datetime_to_epoch_seconds
from pulseband.jobs.baselines import BaselineVersions
from pulseband.operators import rolling
from pulseband.operators.series import metric_series
from pulseband.sources.folders import Folder
from pulseband.sources.tables import DatePartitionedTable
from pulseband.streaming.alerts import RenewingAlerts, RollingAlerts
from pulseband.streaming.health import DeduplicatedFeed, Silences, UnmatchedLikes
from pulseband.streaming.inbox import Inbox
from pulseband.streaming.metrics import (
    ClosedBuckets,
    CountryMetrics,
    DailyUsers,
    DeliveryAudit,
    LineMetrics,
    SlidingHour,
    RowReconciliationError,
)
from pulseband.streaming.replay import replay
from tests.metering import (
    measure_max_stage_tasks,
    rows_read,
    count_scanned_rows,
    tiny_tasks,
)
from tests.rows import (
    act,
    actions,
    make_arrow_table,
    catalog,
    make_df,
    collect_sorted,
    t,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(inbox, tmp_path):
    def write_and_run(job_class, *job_args, **tables):
        for name, rows in tables.items():
            folder = Path(inbox.path, name)
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), folder / f"{uuid.uuid4()}.parquet"
            )
        job = job_class(inbox, str(tmp_path / "out"), *job_args)
        job.run()
        return job.result()

    return write_and_run


def crash_after_writing():
    """Fail a micro-batch after it writes to a table, so that Spark replays it."""
    original_replace = DatePartitionedTable.replace

    def write_and_crash(table, df):
        original_replace(table, df)
        raise OSError("lost the machine")

    return patch.object(DatePartitionedTable, "replace", write_and_crash)


def test_buckets_close_by_arrival_time_regardless_of_clock_skew(
    spark, inbox, deliver, tmp_path
):
    def collect_views(series_df):
        return collect_sorted(series_df.filter("metric = 'views'"), "bucket", "value")

    conf_before = spark.conf.getAll
    first = [act(t()), act(t(5), received=t(minute=1))]
    assert (
        collect_views(deliver(ClosedBuckets, feed_actions=first, message_actions=first))
        == []
    )
    second = [
        act(t(), delay=22 * 60 - 0.001),
        act(t(), delay=22 * 60),
        act(None, received=t(minute=22)),
    ]
    assert (
        collect_views(deliver(ClosedBuckets, feed_actions=second)) == []
    ), "the messenger's files may still be under way"
    inbox.advance_clock(t(minute=22))
    assert collect_views(deliver(ClosedBuckets)) == [(t(), 2)]
    inbox.close()
    assert collect_views(deliver(ClosedBuckets)) == [(t(), 2), (t(5), 1)]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "late_actions")), "time"
    ) == [(None,), (t(),)]
    assert spark.conf.getAll == conf_before


def test_accepts_out_of_order_files_within_tolerance(inbox, deliver):
    inbox.disorder = HOUR
    early_rows = [act(t()), act(t(minute=80))]
    deliver(ClosedBuckets, feed_actions=early_rows, message_actions=early_rows)
    inbox.close()
    series_df = deliver(ClosedBuckets, feed_actions=[act(t())])
    assert collect_sorted(series_df.filter("metric = 'views'"), "bucket", "value") == [
        (t(), 2),
        (t(minute=75), 1),
    ]


def write_backlog_files(inbox, deliveries):
    """Write one feed file per delivery, in order, with modification times 30 days apart."""
    folder = Path(inbox.path, "feed_actions")
    folder.mkdir(parents=True)
    for index, rows in enumerate(deliveries, start=1):
        pq.write_table(
            make_arrow_table("feed_actions", rows),
            file := folder / f"{uuid.uuid4()}.parquet",
        )
        os.utime(file, (0, index * 30 * 86_400))


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1, 3), (10**9, 1)])
def test_every_row_of_out_of_order_file_is_counted_or_quarantined(
    inbox, tmp_path, batch_bytes, batches
):
    inbox.disorder, inbox.batch_bytes = HOUR, batch_bytes
    delayed_rows = [
        act(t()),
        act(t(minute=15), 2),
        act(t(minute=15), 3),
        act(t(minute=15), delay=22 * 60),
        act(None),
    ]
    write_backlog_files(inbox, [[act(t())], [act(t(minute=82), delay=0)], delayed_rows])
    audit = DeliveryAudit(inbox, str(tmp_path / "out"))
    inbox.close()
    audit.run()
    expected = [
        (t(), 1, 0, 1, 1),
        (t(minute=15), 2, 1, 0, 2),
        (t(minute=75), 1, 0, 0, 1),
    ]
    assert collect_sorted(audit.result().drop("source")) == expected
    assert collect_sorted(audit.intake.set_aside(), "reason") == [
        ("late",),
        ("no_time",),
        ("overtaken",),
    ]
    assert len(list(tmp_path.glob("out/checkpoints/intake/*/commits/[0-9]"))) == batches
    with patch.object(audit.intake, "rows_read", return_value=8), pytest.raises(
        RowReconciliationError, match="Of 8"
    ):
        audit.result()


def test_clock_filter_pushdown_skips_admitted_actions(spark, inbox, tmp_path):
    write_backlog_files(inbox, [[act(t(), user) for user in range(50)]])
    inbox.close()
    DeduplicatedFeed(inbox, str(tmp_path / "out")).run()
    reader = spark.read.schema("user_id bigint, clock bigint").option(
        "recursiveFileLookup", True
    )
    admitted_df = reader.parquet(str(tmp_path / "out/intake/set_aside/admitted"))
    assert (
        count_scanned_rows(admitted_df),
        count_scanned_rows(admitted_df.filter("clock > 0")),
    ) == (51, 1)


def land(inbox, relative_path, rows, landed):
    """Write a file with modification time `landed` to both action tables; `relative_path` may include a folder."""
    for table in ("feed_actions", "message_actions"):
        (file := Path(inbox.path, table, relative_path)).parent.mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(make_arrow_table(table, rows), file)
        os.utime(file, (0, landed))


def test_delivery_split_across_batches_is_not_treated_as_out_of_order(inbox, tmp_path):
    inbox.batch_bytes, inbox.archive = 1, True
    land(inbox, "one day/evening.parquet", [act(t(hour=20))], landed=1)
    land(inbox, "one day/morning.parquet", [act(t(hour=8))], landed=2)
    audit = DeliveryAudit(inbox, str(tmp_path / "out"))
    audit.run()
    assert collect_sorted(audit.result().filter("source = 'feed'")) == [
        ("feed", t(hour=8), 1, 0, 0, 1)
    ]
    assert list(Path(inbox.path, "feed_actions").iterdir()) == []


def test_intake_scans_multi_delivery_batch_once(spark, inbox, tmp_path):
    write_backlog_files(
        inbox,
        [
            [act(t(day), user) for user in (1, 1, None)] + [act(None)]
            for day in range(3)
        ],
    )
    intake = DeduplicatedFeed(inbox, str(tmp_path / "out")).intake
    assert rows_read(spark, intake.drain) == intake.rows_read() == 12
    assert intake.set_aside().select("file").dropna().distinct().count() == 3


@pytest.mark.parametrize("job_class", [ClosedBuckets, UnmatchedLikes])
def test_row_counts_reconcile_for_empty_batches_and_null_timestamps(
    inbox, tmp_path, job_class
):
    inbox.batch_bytes = 1
    write_backlog_files(
        inbox,
        [[], [act(None) | {"received_at": None}, act(t()) | {"received_at": None}]],
    )
    job = job_class(inbox, str(tmp_path / "out"))
    job.run()
    assert (
        job.intake.rows_read(),
        collect_sorted(job.intake.set_aside(), "reason"),
    ) == (2, [("late",), ("no_time",)])


def test_future_dated_row_in_out_of_order_delivery_is_counted(inbox, deliver):
    delayed_rows = [act(t(), action="like"), act(t(9), action="like", received=t())]
    write_backlog_files(inbox, [[act(t(2), action="like")], delayed_rows])
    inbox.close()
    assert collect_sorted(deliver(UnmatchedLikes)) == [(t(2), 1, 1), (t(9), 1, 1)]


def test_file_listing_and_state_size_stay_bounded_over_200_deliveries(
    spark, inbox, tmp_path
):
    inbox.archive, state_sizes = True, []
    audit = DeliveryAudit(inbox, str(tmp_path / "out"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for start in range(0, 200, 40):
        for index in range(start, start + 40):
            rows = [act(t(minute=15 * index), user) for user in range(300)] + [
                act(None)
            ]
            land(
                inbox, f"{index}/part.parquet", rows if index % 40 else [], landed=index
            )
        audit.run()
        assert [
            *Path(inbox.path).glob("*_actions/*"),
            *checkpoint_dir.glob("intake-*"),
        ] == []
        state_files = [
            file
            for name in ("intake", "checkpoints", "drafts")
            for file in (tmp_path / "out" / name).rglob("*")
        ]
        state_sizes.append(
            (
                len(state_files),
                sum(file.stat().st_size for file in state_files if file.is_file()),
            )
        )
    assert state_sizes[2:] == [pytest.approx(state_sizes[2], rel=0.02)] * 3
    retained_row_count = sum(
        pq.read_metadata(file).num_rows
        for file in state_files
        if file.suffix == ".parquet"
    )
    assert retained_row_count < audit.intake.rows_read() / 100
    inbox.close()
    audit.run()
    assert collect_sorted(
        audit.result().selectExpr("count(*)", "sum(counted_rows)", "min(users)")
    ) == [(390, 117_000, 300)]
    assert len(list(Path(inbox.path, "archive").rglob("*.parquet"))) == 400
    inbox.archive = False
    with pytest.raises(ValueError, match="cannot start or stop archiving"):
        audit.run()


@pytest.mark.parametrize("archive", [False, True])
def test_rows_are_processed_exactly_once_after_crash_at_any_rename(
    inbox, tmp_path, archive
):
    inbox.archive, original_rename, failed_targets = archive, Folder.rename, set()

    def fail_first_rename_attempt(folder, name, new_name):
        if new_name not in failed_targets:
            failed_targets.add(new_name)
            raise OSError("lost the machine")
        original_rename(folder, name, new_name)

    land(
        inbox,
        "only.parquet",
        [act(t()), act(t(), 2), *[act(t(), delay=3_600)] * 3],
        landed=1,
    )
    while True:
        audit = DeliveryAudit(inbox, str(tmp_path / "out"))
        failures_before = len(failed_targets)
        try:
            with patch.object(Folder, "rename", fail_first_rename_attempt):
                audit.run()
            break
        except (OSError, StreamingQueryException):
            assert len(failed_targets) == failures_before + 1
    assert len(failed_targets) >= 5
    assert collect_sorted(audit.result()) == [
        (source, t(), 2, 3, 0, 2) for source in ("feed", "message")
    ]


def test_running_alert_job_picks_up_new_baselines_and_matches_rerun(
    spark, inbox, tmp_path
):
    baselines = BaselineVersions(spark, str(tmp_path / "baselines"))
    catalog_df = catalog(spark)
    schema = "valid_from timestamp_ntz, metric string, slot int, lower_bound double, upper_bound double"
    bands = [
        (t(1), "views", 0, 0, 5),
        (t(1), "views", 4, 0, 5),
        (t(2), "views", 0, 1, 9),
        (t(4), "views", 0, 7, 8),
    ]
    draft = baselines.prepare(make_df(spark, schema, bands))
    job = RenewingAlerts(inbox, str(tmp_path / "out"), catalog_df, baselines)

    def deliver_and_wait(day):
        staging = Inbox(spark, str(tmp_path / "staging"))
        land(
            staging,
            f"{day}.parquet",
            [act(t(day)), act(t(day, 1)), act(t(day, 2))],
            landed=day,
        )
        for file in Path(staging.path).glob("*_actions/*"):
            Path(inbox.path, file.parent.name).mkdir(exist_ok=True)
            file.rename(Path(inbox.path, file.parent.name, file.name))
        while (
            job.intake._state().closed_until < datetime_to_epoch_seconds(t(day, 1, 22))
            and not future.done()
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, timedelta(seconds=0.2))
        try:
            for day in (1, 2, 3):
                assert baselines.publish(draft, t(day))
                deliver_and_wait(day)
        finally:
            job.stop()
        future.result()
    assert not baselines.publish(
        baselines.prepare(make_df(spark, schema, [(t(1), "views", 0, 3, 4)])), t(1)
    )
    expected = [
        (t(1), t(1), 0, False),
        (t(1, 1), t(1), 0, False),
        (t(2), t(2), 1, True),
    ]
    assert (
        collect_sorted(
            job.result(), "bucket", "valid_from", "lower_bound", "is_anomaly"
        )
        == expected
    )
    assert collect_sorted(job.alerts().filter("message IS NOT NULL"), "bucket") == [
        (t(2),)
    ]

    rerun_job = RenewingAlerts(
        inbox, str(tmp_path / "afterwards"), catalog_df, baselines
    )
    rerun_job.run()
    assert collect_sorted(rerun_job.result()) == collect_sorted(job.result())


def test_replay_error_names_file_missing_received_at(spark, tmp_path):
    arrow_table = make_arrow_table("feed_actions", [act(t())])
    pq.write_table(
        arrow_table.drop_columns("received_at"), tmp_path / "feed_actions.parquet"
    )
    with pytest.raises(
        PySparkException,
        match=r"feed_actions.parquet .* lacks the column\(s\): received_at",
    ):
        replay(spark, str(tmp_path), DeduplicatedFeed)


@pytest.mark.parametrize(
    ("job_class", "total", "counted"),
    [
        (SlidingHour, "sum(views)", 12),
        (DailyUsers, "sum(users)", 3),
        (DeduplicatedFeed, "count(*)", 3),
    ],
)
def test_watermark_does_not_drop_admitted_rows(
    inbox, tmp_path, job_class, total, counted
):
    inbox.batch_bytes = 1
    write_backlog_files(
        inbox,
        [
            [act(t(3), 1, delay=0)],
            [act(t(3), 2, delay=0)],
            [act(t(2), 3), act(t(2, 0, -1), 4)],
        ],
    )
    job = job_class(inbox, str(tmp_path / "out"))
    job.run()
    assert collect_sorted(job.result().selectExpr(total)) == [(counted,)]
    assert collect_sorted(job.intake.set_aside(), "user_id", "reason") == [
        (4, "overtaken")
    ]


def test_file_with_missing_column_fails_stream(inbox, deliver):
    Path(inbox.path, "feed_actions").mkdir()
    pq.write_table(
        make_arrow_table("feed_actions", [act(t())]).drop(["action"]),
        f"{inbox.path}/feed_actions/thin.parquet",
    )
    with pytest.raises(
        StreamingQueryException,
        match=r"thin\.parquet of table feed_actions lacks .*: action",
    ):
        deliver(ClosedBuckets)


def test_replayed_batch_is_not_double_counted(deliver):
    deliver(CountryMetrics, feed_actions=[act(t())])
    with crash_after_writing(), pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        deliver(CountryMetrics, feed_actions=[act(t(), received=t(90))])
    values = dict(collect_sorted(deliver(CountryMetrics), "metric", "value"))
    assert values == {"feed_users": 1, "views": 2, "likes": 0, "ctr": 0}


def test_rolling_alerts_recover_from_crash_between_write_and_commit(
    spark, inbox, deliver
):
    feed = [
        act(t(day, hour))
        for day in range(3)
        for hour in range(0, 24, 3)
        for _ in range(1 + (hour * day) % 7)
    ]
    catalog_df = catalog(spark, rolling_n=4, rolling_k=0.5)
    inbox.advance_clock(t(2, 8))
    deliver(
        RollingAlerts,
        catalog_df,
        feed_actions=[row for row in feed if row["time"] < t(2, 8)],
    )
    inbox.close()
    with crash_after_writing(), pytest.raises(OSError, match="lost the machine"):
        deliver(
            RollingAlerts,
            catalog_df,
            feed_actions=[row for row in feed if row["time"] >= t(2, 8)],
        )
    alerts_df = deliver(RollingAlerts, catalog_df)
    expected_df = rolling.backtest(
        metric_series(actions(spark, feed)), catalog_df
    ).filter("is_anomaly")
    assert (
        collect_sorted(alerts_df)
        == collect_sorted(expected_df, *alerts_df.columns)
        != []
    )


def test_ongoing_silence_is_recorded_and_updated_when_traffic_resumes(inbox, deliver):
    inbox.advance_clock(t(minute=50))
    steady_rows = [act(t(minute=minute), os="web") for minute in (0, 29, 40)]
    ongoing_df = deliver(
        Silences,
        feed_actions=[*steady_rows, act(t(minute=10)), act(t(minute=20), delay=301)],
    )
    assert collect_sorted(ongoing_df, "os", "silent_from", "resumed_at") == [
        ("ios", t(minute=10), None)
    ]
    inbox.close()
    ended_df = deliver(
        Silences, feed_actions=[act(t(minute=52)), act(t(minute=49), delay=300)]
    )
    assert collect_sorted(ended_df, "os", "silent_from", "resumed_at") == [
        ("ios", t(minute=10), t(minute=49))
    ]


def test_emits_first_occurrence_immediately_and_drops_later_duplicates(deliver):
    first = [act(t(), delay=9), act(t(), delay=2), act(t(9), received=t(1))]
    expected = [(t(), 1, t(second=2)), (t(9), 1, t(1))]
    assert (
        collect_sorted(
            deliver(DeduplicatedFeed, feed_actions=first),
            "time",
            "user_id",
            "received_at",
        )
        == expected
    )
    second = [
        act(t(), received=t(1)),
        act(t(), user=None, received=t(1)),
        act(t(), user=2, received=t(1, second=1)),
    ]
    deduplicated_df = deliver(
        DeduplicatedFeed, feed_actions=[*second, act(t(9), received=t(8))]
    )
    assert collect_sorted(deduplicated_df, "time", "user_id", "received_at") == [
        (t(), None, t(1)),
        *expected,
    ]


def test_single_date_backlog_is_deduplicated_with_bounded_task_size(
    spark, inbox, deliver, tmp_path
):
    write_backlog_files(
        inbox,
        [
            [act(t(), 100 * file_index + user) for user in range(101)]
            for file_index in range(16)
        ],
    )
    with tiny_tasks(spark):
        assert collect_sorted(deliver(DeduplicatedFeed), "user_id") == [
            (user,) for user in range(1_601)
        ]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/clean_feed/*/*/*.parquet")
        )
        <= 101
    )


def test_deduplication_scans_batch_once_and_unpersists_even_after_crash(
    spark, inbox, deliver
):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    null_row = act(t(), None, None, None, os=None, city=None)
    cached_before = set(get_cached_rdds())
    write_backlog_files(
        inbox,
        [
            [
                *(act(t(), user) for user in range(996)),
                act(t(), 0, delay=9),
                null_row,
                null_row,
                act(None),
            ]
        ],
    )
    # One scan for the intake and one for the job. Cache reads count each block of rows as one record.
    assert 2 * 999 < rows_read(spark, partial(deliver, DeduplicatedFeed)) < 2 * 1_010
    with crash_after_writing(), pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        deliver(DeduplicatedFeed, feed_actions=[null_row])
    assert set(get_cached_rdds()) <= cached_before
    inbox.close()
    expected = [(user, t(second=1)) for user in (None, *range(996))]
    assert (
        collect_sorted(deliver(DeduplicatedFeed), "user_id", "received_at") == expected
    )


def test_replayed_batch_keeps_first_occurrences_despite_hash_collisions(deliver):
    # The hash skips nulls, so (user 5, null post) collides with (null user, post 5).
    deliver(DeduplicatedFeed, feed_actions=[act(t(), 5, post=None)])
    second = [
        act(t(), 5, post=None, delay=2),
        act(t(), None, post=5, delay=4),
        act(t(), None, post=5, delay=3),
    ]
    with crash_after_writing(), pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        deliver(DeduplicatedFeed, feed_actions=[*second, act(t(), 6, delay=5)])
    expected = [(None, 5, t(second=3)), (5, None, t(second=1)), (6, 7, t(second=5))]
    assert (
        collect_sorted(deliver(DeduplicatedFeed), "user_id", "post_id", "received_at")
        == expected
    )


def test_view_matches_likes_across_batches_within_30_minutes(inbox, deliver):
    first = [
        act(t(minute=29)),
        act(t(minute=40), user=2, action="like"),
        act(t(minute=91), user=9),
    ]
    deliver(UnmatchedLikes, feed_actions=first)
    inbox.close()
    late_likes = [
        act(t(minute=59, second=second), action="like", delay=3000)
        for second in (0, 0, 1)
    ]
    counts_df = deliver(
        UnmatchedLikes,
        feed_actions=[*late_likes, act(t(minute=40), user=2, delay=3600)],
    )
    assert collect_sorted(counts_df) == [(t(minute=30), 1, 0), (t(minute=45), 3, 1)]


def test_like_backlog_is_matched_across_midnight_with_scaled_parallelism(
    spark, inbox, tmp_path
):
    views = [act(t(1, minute=-10), user) for user in range(0, 6_000, 2)]
    likes = [
        act(t(1, minute=20, second=offset), user, "like")
        for user in range(6_000)
        for offset in (0, 1)
    ]
    write_backlog_files(inbox, [views + likes])
    inbox.close()
    job = UnmatchedLikes(inbox, str(tmp_path / "out"))
    assert measure_max_stage_tasks(spark, job.run) > 12
    assert collect_sorted(job.result()) == [(t(1, minute=15), 12_000, 9_000)]


def test_views_and_likes_are_scanned_once_for_intake_and_once_for_matching(
    spark, inbox, deliver
):
    def make_daily_actions(day):
        invalid_rows = [
            act(t(day), None, "like"),
            act(t(day), 1, "like", post=None),
            act(t(day), 1, None),
        ]
        likes = [act(t(day, minute=1), user, "like") for user in (1, 1, -1)]
        return [*(act(t(day), user) for user in range(94)), *likes, *invalid_rows]

    for day in range(2):
        inbox.advance_clock(t(day, 12))
        assert (
            rows_read(
                spark,
                partial(deliver, UnmatchedLikes, feed_actions=make_daily_actions(day)),
            )
            == 2 * 100
        )
    assert collect_sorted(deliver(UnmatchedLikes)) == [(t(0), 3, 1), (t(1), 3, 1)]


def test_open_windows_resume_from_files_missing_opens_column(inbox, deliver, tmp_path):
    deliver(
        UnmatchedLikes,
        feed_actions=[act(t(minute=29)), act(t(minute=31), action="like")],
    )
    (file,) = tmp_path.glob("out/intake/*/odd/admitted=true/*.parquet")
    pq.write_table(pq.ParquetFile(file).read().drop_columns("opens"), file)
    file.with_name(f".{file.name}.crc").unlink()
    inbox.advance_clock(t(minute=90))
    assert collect_sorted(deliver(UnmatchedLikes)) == []
    inbox.close()
    assert collect_sorted(deliver(UnmatchedLikes)) == [(t(minute=30), 1, 0)]


def test_lines_are_deduplicated_across_batches(deliver):
    # Synthetic payloads, one of which is deliberately truncated.
    payload = json.dumps(
        {"source": "message", "time": "2024-01-01 00:00:00", "user_id": 1}
    )

    def make_lines(*id_payload_pairs):
        return [
            {"line_id": line_id, "received_at": t(), "payload": text}
            for line_id, text in id_payload_pairs
        ]

    deliver(LineMetrics, action_lines=make_lines((1, payload), (2, payload[:20])))
    series_df = deliver(
        LineMetrics, action_lines=make_lines((1, payload), (3, payload))
    )
    assert collect_sorted(series_df) == [
        ("message_users", t(), 1),
        ("messages", t(), 2),
    ]
