import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from pulseband.cli import QUERIES
from pulseband.jobs.action_tables import ActionTables, run_check_on_tables
from pulseband.plans import checks
from pulseband.runtime import configured
from pulseband.sources.readers import (
    MissingColumnError,
    missing_column_check_sql,
    schema_with_sentinels,
    read_actions,
    read_named_actions,
)
from tests.metering import count_scanned_rows
from tests.rows import (
    act,
    actions,
    make_arrow_table,
    catalog,
    collect_sorted,
    make_catalog_row,
    t,
    write_tables,
)


def write_parquet_file(path, rows, table="feed_actions", without=()):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows).drop(list(without)), path)


def get_executed_plan(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def by_date(tmp_path):
    for table in ("feed_actions", "message_actions"):
        for day in (0, 19, 20):
            write_parquet_file(
                tmp_path / f"{table}.parquet/dt={t(day).date()}/a.parquet",
                [act(t(day))],
                table,
            )
    write_parquet_file(
        tmp_path / "metric_catalog.parquet", [make_catalog_row()], "metric_catalog"
    )
    return tmp_path


@pytest.mark.parametrize("check", [checks.seasonal_check, checks.rolling_check])
@pytest.mark.parametrize("column", ["action", "time"])
def test_check_reports_file_with_missing_column(spark, by_date, check, column):
    write_parquet_file(
        by_date / "feed_actions.parquet/dt=2024-01-21/newer.parquet",
        [act(t(20))],
        without=[column],
    )
    with pytest.raises(
        (MissingColumnError, SparkRuntimeException),
        match=rf"newer\.parquet .*: {column}",
    ):
        check(spark, str(by_date), t(20, 1))


def test_time_range_prunes_date_partitions(spark, by_date):
    # Deliberately corrupt a file outside the range so that reading it would fail.
    (by_date / "feed_actions.parquet/dt=2024-01-01/a.parquet").write_text("not Parquet")
    recent_df = read_actions(spark, str(by_date), t(19), t(20))
    assert collect_sorted(recent_df, "source", "time") == [
        ("feed", t(19)),
        ("message", t(19)),
    ]
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^\]]*>= 2024-01-20[^\]]*<= 2024-01-20",
                get_executed_plan(recent_df),
            )
        )
        == 2
    )


def test_missing_column_check_scans_no_rows_when_schema_is_complete(spark, small_dir):
    feed_df = spark.read.schema(schema_with_sentinels("feed_actions")).parquet(
        f"{small_dir}/feed_actions.parquet"
    )
    has_missing_column, _ = missing_column_check_sql(
        "feed_actions", ["user_id", "post_id", "action", "os", "city"]
    )
    assert count_scanned_rows(feed_df.filter(has_missing_column)) == 0


@pytest.mark.parametrize(
    "name", ["seasonal_smoothing_forecast", "missing_reading_alerts"]
)
def test_history_end_filter_is_pushed_down_to_scan(spark, tmp_path, name):
    assert (
        get_executed_plan(QUERIES[name](spark, write_tables(tmp_path))).count(
            "LessThan(time,2024-01-29T18:00)"
        )
        == 2
    )


def test_named_tables_load_idempotently_and_prune_by_date(spark, tmp_path):
    table_names = [f"{source}_{uuid.uuid4().hex}" for source in ("feed", "messages")]
    tables = ActionTables(spark, table_names, str(tmp_path))
    tables.apply_load(1, actions(spark, [act(t(5)), act(t(20))]))
    for _ in range(2):
        tables.apply_load(
            1, actions(spark, [act(t(0)), act(t(20)), act(t(20)), act(None)])
        )
    assert collect_sorted(tables.sizes()) == [("feed", 3, 2), ("message", 0, 0)]
    assert collect_sorted(tables.untimed.read(), "source", "time") == [("feed", None)]

    write_parquet_file(
        tmp_path / "feed_actions/dt=2024-01-01/load=1/old.parquet",
        [act(t(0))],
        without=["user_id"],
    )
    assert count_scanned_rows(read_named_actions(spark, table_names, t(19), t(21))) == 2
    with pytest.raises(MissingColumnError, match=r"old\.parquet .*: user_id$"):
        run_check_on_tables(table_names, "rolling", catalog(spark), t(1), str(tmp_path))
