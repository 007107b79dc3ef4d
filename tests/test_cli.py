import shutil

import pytest

from pulseband import cli
from pulseband.jobs.checks import open_alert_table
from pulseband.plans import sql
from pulseband.sources.readers import read_catalog
from tests.duck import assert_equals_sql
from tests.rows import collect_sorted


@pytest.fixture
def run(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        command.format(data=messy_dir, tmp=tmp_path).split()
    )


def test_default_catalog_matches_dataset_settings(spark, run, small_dir, tmp_path):
    run(
        "catalog --data {tmp} --chart-url https://charts.invalid/{{metric}} --dashboard-url https://boards.invalid"
    )
    created_df = read_catalog(spark, str(tmp_path))
    expected_df = read_catalog(spark, small_dir)
    display_columns = ["title", "chart_url", "dashboard_url"]
    assert collect_sorted(created_df.drop(*display_columns)) == collect_sorted(
        expected_df.drop(*display_columns)
    )
    assert collect_sorted(created_df, "chart_url")[0] == ("https://charts.invalid/ctr",)


def test_check_from_store_raises_alerts_that_reevaluation_confirms(
    spark, run, messy_dir, tmp_path
):
    run("load --data {data} --store {tmp}/store --number 1")
    run(
        "check seasonal --data {data} --store {tmp}/store --out {tmp} --as-of 2024-01-29T21:07+03:00"
    )
    run("alerts --out {tmp} --save {tmp}/listed")
    alerts_df = spark.read.parquet(f"{tmp_path}/listed").select(
        "metric", "bucket", "value", "lower_bound", "upper_bound"
    )
    expected_sql = sql.expand_references(
        "SELECT * EXCLUDE (is_anomaly, deviation_pct) FROM (${seasonal_check}) WHERE is_anomaly"
    )
    assert_equals_sql(alerts_df.toArrow(), expected_sql, messy_dir)

    run("rejudge --data {data} --out {tmp} --since 2024-01-29 --as-of 2024-01-30")
    confirmed_df = spark.read.parquet(f"{tmp_path}/alert_history").filter(
        "status = 'confirmed'"
    )
    assert (
        collect_sorted(confirmed_df, *alerts_df.columns)
        == collect_sorted(alerts_df)
        != []
    )

    for poll in ("first", "second"):
        run(f"changes --out {{tmp}} --reader bot --save {{tmp}}/{poll}")
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/first"), *alerts_df.columns
    ) == collect_sorted(alerts_df)
    assert spark.read.parquet(f"{tmp_path}/second").isEmpty()


def test_check_fails_on_nonexistent_store_path(run):
    with pytest.raises(SystemExit, match="holds no metrics"):
        run("check rolling --data {data} --store {tmp}/typo --out {tmp}")


def test_watch_checks_inbox_against_stored_baseline(spark, run, messy_dir, tmp_path):
    for table in ("feed_actions", "message_actions"):
        (tmp_path / "in" / table).mkdir(parents=True)
        shutil.copy(f"{messy_dir}/{table}.parquet", tmp_path / "in" / table)
    run("baseline --data {data} --out {tmp} --as-of 2024-01-29T18:07")
    run("tick --inbox {tmp}/in --received-before 2024-01-20T00:07")
    run("watch seasonal --inbox {tmp}/in --data {data} --out {tmp}")
    alerts_df = spark.read.parquet(f"{tmp_path}/seasonal_alerts").filter(
        "message IS NOT NULL"
    )
    expected_sql = sql.expand_references(
        "SELECT metric, bucket FROM (${stream_seasonal_alerts}) WHERE bucket < DATE '2024-02-01'"
    )
    assert_equals_sql(
        alerts_df.select("metric", "bucket").toArrow(), expected_sql, messy_dir
    )


def test_only_point_in_time_queries_accept_at_option(run, capsys):
    run("query rolling_check --data {data} --at 2024-01-20T18:07")
    assert "2024-01-20 17:45:00" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --at"):
        run("query metric_series --data {data} --at now")


def test_query_save_does_not_overwrite_existing_directory(spark, run, tmp_path):
    run("query message_buckets --data {data} --save {tmp}/result")
    assert spark.read.parquet(f"{tmp_path}/result").columns == [
        "bucket",
        "users",
        "messages",
    ]
    with pytest.raises(SystemExit, match="already exists"):
        run("query message_buckets --data {data} --save {tmp}/result")


def test_catch_up_with_rolling_detector_writes_alerts_charts_and_outages(
    spark, run, tmp_path, capsys
):
    run(
        "catch-up --data {data} --out {tmp} --detector rolling --first-due 2024-01-24T23:07 --as-of 2024-01-25T01:07"
    )
    assert "Performed 9 check(s)." in capsys.readouterr().out
    alerts_df = open_alert_table(spark, str(tmp_path)).read()
    charts_df = spark.read.parquet(f"{tmp_path}/alert_charts/rolling")
    assert collect_sorted(alerts_df.filter("detector = 'outage'"), "metric") == [
        ("feed",),
        ("message",),
    ]
    assert (
        set(collect_sorted(alerts_df.filter("detector = 'rolling'"), "metric"))
        == set(collect_sorted(charts_df, "metric"))
        != set()
    )


def test_check_landed_uses_retuned_settings(spark, run, tmp_path):
    run(
        "retune --data {data} --settings {tmp}/history --metric views --start 2024-01-29 --set uplift=5000"
    )
    sources = "{data}/feed_actions.parquet {data}/message_actions.parquet"
    run(
        f"check-landed --sources {sources} --settings {{tmp}}/history --out {{tmp}} --as-of 2024-01-29T18:07"
    )
    assert collect_sorted(
        open_alert_table(spark, str(tmp_path)).read().filter("lower_bound > 4000"),
        "metric",
    ) == [("views",)]


def test_builds_store_and_baseline_from_named_tables(
    spark, run, messy_dir, tmp_path, capsys
):
    tables_option = "--tables cli_feed cli_messages"
    run(f"load-tables --data {{data}} --out {{tmp}}/tables {tables_option} --number 1")
    run(
        f"load {tables_option} --store {{tmp}}/store --number 1 --received-before 2024-01-25"
    )
    run(
        f"backfill {tables_option} --store {{tmp}}/store --first-date 2024-01-19 --last-date 2024-01-29"
    )
    run(
        "baseline --data {data} --store {tmp}/store --out {tmp} --as-of 2024-01-29T18:07"
    )
    stored_baseline = spark.read.parquet(f"{tmp_path}/seasonal_baseline").toArrow()
    assert_equals_sql(
        stored_baseline, sql.get_statement("seasonal_baseline"), messy_dir
    )
    run(
        f"publish --data {{data}} {tables_option} --out {{tmp}} --as-of 2024-01-29T00:07"
    )
    assert (
        "Published the baseline valid from 2024-01-29 00:00:00"
        in capsys.readouterr().out
    )
