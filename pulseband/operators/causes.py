"""Attribute anomalies to the slices, posts and senders that contribute most."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from pulseband.operators import seasonal
from pulseband.operators.series import count_series, count_metric_name, with_bucket
from pulseband.runtime import materialize
from pulseband.skew import lookup


def with_comparison_buckets(alerts: DataFrame) -> DataFrame:
    """Explode each alert into rows for its own `bucket` and the same time on each history day, `back` days earlier."""
    return (
        alerts.withColumnRenamed("bucket", "alert_bucket")
        .withColumn("back", expr(f"explode(sequence(0, {seasonal.HISTORY_DAYS}))"))
        .withColumn("bucket", expr("alert_bucket - make_dt_interval(back)"))
    )


def attribute_to_slices(
    actions: DataFrame, settings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the platform and country slices furthest from baseline for each seasonal anomaly in a count metric.

    A slice's `expected` count is its mean over the alert's history buckets, treating missing counts as 0.
    """
    slice_series = materialize(count_series(actions, ["os", "country"]))
    overall_series = slice_series.groupBy("metric", "bucket").agg(
        expr("sum(value) AS value")
    )
    alerts = (
        seasonal.backtest(overall_series, settings)
        .filter("is_anomaly")
        .select("metric", "bucket", "history_values")
    )
    deviations = (
        slice_series.join(with_comparison_buckets(alerts), ["metric", "bucket"])
        .groupBy("metric", "alert_bucket", "history_values", "os", "country")
        .agg(
            expr("sum(if(back = 0, value, 0)) AS value"),
            expr("sum(if(back > 0, value, 0)) AS earlier"),
        )
        # Scaling the excess by the number of history buckets keeps it an integer, so ties compare exactly.
        .withColumn("whole_excess", expr("value * history_values - earlier"))
        .filter("whole_excess != 0")
    )
    rank_window = Window.partitionBy("metric", "alert_bucket").orderBy(
        F.abs("whole_excess").desc(), "os", "country"
    )
    ranked = deviations.withColumn("position", row_number().over(rank_window)).filter(
        f"position <= {top_n}"
    )
    return ranked.selectExpr(
        "metric",
        "alert_bucket AS bucket",
        "position",
        "os",
        "country",
        "CAST(value AS BIGINT) AS value",
        "earlier / history_values AS expected",
        "whole_excess / history_values AS excess",
    )


def find_top_contributors(
    actions: DataFrame, settings: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top posts (senders, for messages) by row count for each upward seasonal anomaly in a count metric."""
    verdicts = seasonal.backtest(count_series(actions), settings)
    spikes = verdicts.filter("value >= upper_bound").select("metric", "bucket", "value")
    metric_actions = with_bucket(actions).withColumn("metric", count_metric_name())
    contributors = (
        lookup(
            metric_actions, spikes, ["metric", "bucket"], ["time", "user_id", "post_id"]
        )
        .withColumn("user_id", expr("if(source = 'message', user_id, NULL)"))
        .groupBy("metric", "bucket", "value", "post_id", "user_id")
        .agg(expr("count(*) AS actions"))
    )
    # Spark keeps only each task's top N rows per alert before this shuffle, so a very large bucket causes no skew.
    rank_window = Window.partitionBy("metric", "bucket").orderBy(
        desc("actions"), "post_id", "user_id"
    )
    ranked = contributors.withColumn("position", row_number().over(rank_window)).filter(
        f"position <= {top_n}"
    )
    share_sql = "actions / value AS share"
    return ranked.selectExpr(
        "metric", "bucket", "position", "post_id", "user_id", "actions", share_sql
    )
