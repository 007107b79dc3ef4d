import threading
from concurrent.futures import ThreadPoolExecutor
from itertools import permutations
from unittest.mock import patch

import pytest

from pulseband.sources import commits
from pulseband.sources.commits import CommitConflictError, CommitLog, ConcurrentTable
from pulseband.sources.folders import Folder, JsonStateFile
from tests.rows import make_df, collect_sorted

SCHEMA = "key int, value string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: ConcurrentTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_concurrent_claims_have_one_winner_and_preserve_other_drafts(spark, tmp_path):
    writers, barrier = range(6), threading.Barrier(6)

    def claim(writer):
        folder = Folder(spark, str(tmp_path))
        exists_results = []
        folder.write(f"drafts/{writer}/owner", bytes([writer]))

        def has_with_barrier(name):
            exists_results.append(Folder.has(folder, name))
            if len(exists_results) == 1:
                barrier.wait()
            return exists_results[-1]

        with patch.object(folder, "has", has_with_barrier):
            return folder.claim(f"drafts/{writer}", "prize")

    with ThreadPoolExecutor(len(writers)) as pool:
        (winner,) = [
            writer
            for writer, claimed in zip(writers, pool.map(claim, writers))
            if claimed
        ]
    owners = {
        path.parent.relative_to(tmp_path).as_posix(): path.read_bytes()[0]
        for path in tmp_path.rglob("owner")
    }
    assert owners == {"prize": winner} | {
        f"drafts/{writer}": writer for writer in writers if writer != winner
    }


def test_concurrent_commits_have_no_lost_updates(spark, open_table):
    barrier = threading.Barrier(5)

    def commit_revision(revision):
        table = open_table()
        draft = table.prepare(
            make_df(spark, SCHEMA, [(0, f"by {revision}"), (revision, "own")]), revision
        )
        barrier.wait()
        return table.log.commit(draft)

    with ThreadPoolExecutor(5) as pool:
        assert sorted(pool.map(commit_revision, range(1, 6))) == [1, 2, 3, 4, 5]
    assert collect_sorted(open_table().with_revisions()) == [
        (0, "by 5", 1, 5),
        *((n, "own", n, n) for n in range(1, 6)),
    ]


def test_upserts_are_order_independent_and_idempotent(spark, open_table):
    """Apply the same three revisions to every key, in a different order for each key."""
    table = open_table()
    orders = list(permutations([1, 2, 3]))
    for position in (0, 1, 2, 0):
        for revision in (1, 2, 3):
            keys = [
                key for key, order in enumerate(orders) if order[position] == revision
            ]
            live_rows = [(key, str(revision)) for key in keys]
            retracted_rows = [(-1 - key, "dropped by 2") for key in keys]
            updates_df = make_df(
                spark, SCHEMA, live_rows + retracted_rows * (revision == 1)
            )
            table.upsert(
                updates_df,
                revision,
                retract=(
                    make_df(spark, SCHEMA, retracted_rows) if revision == 2 else None
                ),
            )
    assert collect_sorted(table.with_revisions()) == [
        (key, "3", 1, 3) for key in range(6)
    ]


def test_uncommitted_write_is_invisible_and_does_not_block_other_writers(
    spark, open_table
):
    table = open_table()
    assert table.read().isEmpty()
    table.prepare(make_df(spark, SCHEMA, [(1, "lost")]), 9)
    table.upsert(make_df(spark, SCHEMA, [(1, "first"), (2, "first")]), 1)
    snapshot_df = table.read()
    table.upsert(make_df(spark, SCHEMA, [(1, "rerun")]), 1, retract=snapshot_df)
    assert collect_sorted(table.read()) == [(1, "rerun")]
    assert (
        collect_sorted(snapshot_df)
        == collect_sorted(table.read(version=1))
        == [(1, "first"), (2, "first")]
    )


def test_log_read_uses_compacted_entries_and_tolerates_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "BUNDLE", 2)
    log = CommitLog(spark, str(tmp_path), "id long")
    for version in range(1, 8):
        draft = log.draft(spark.range(version, version + 1))
        if version == 6:
            with patch.object(
                log, "_write", side_effect=KeyboardInterrupt
            ), pytest.raises(KeyboardInterrupt):
                log.commit(draft)
        else:
            log.commit(draft, {"number": version})
    assert (log.last(), log.note(7)) == (7, {"number": 7})
    assert collect_sorted(log.read()) == [(version, version) for version in range(1, 8)]
    assert sorted(file.split("/")[-3] for file in log.read().inputFiles()) == [
        "1-4",
        "5",
        "6",
        "7",
    ]
    assert collect_sorted(log.read(1, 5), "entry") == [(2,), (3,), (4,), (5,)]
    with pytest.raises(CommitConflictError):
        log.append(spark.range(1), after=6)


def test_state_file_survives_interrupted_write_and_prunes_old_versions(spark, tmp_path):
    state_file = JsonStateFile(spark, str(tmp_path))
    for number in range(5):
        state_file.write({"number": number})
    with patch.object(Folder, "rename", side_effect=KeyboardInterrupt), pytest.raises(
        KeyboardInterrupt
    ):
        state_file.write({"number": 5})
    assert state_file.read() == {"number": 4} and len(list(tmp_path.glob("[!.]*"))) == 3
