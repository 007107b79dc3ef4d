"""Turn anomalies into alerts: messages, episodes, cooldowns, state transitions and alert storms."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, last, lit, struct, when

from pulseband.functions.bands import ALERT_COLUMNS
from pulseband.functions.clock import BUCKET, step_to_bucket, bucket_to_step
from pulseband.functions.text import (
    MESSAGE_TEMPLATE,
    format_alert_message,
    format_alert_fields,
)
from pulseband.operators.timeline import scan_in_order
from pulseband.runtime import materialize


def compose_alerts(
    detections: DataFrame, catalog: DataFrame, template: str = MESSAGE_TEMPLATE
) -> DataFrame:
    """Return the anomalies in a `detector`'s results, each with a `message` formatted for chat."""
    text_columns = format_alert_fields()
    metric_metadata = catalog.select("metric", "title", "chart_url", "dashboard_url")
    anomalies = (
        detections.filter("is_anomaly")
        .join(metric_metadata, "metric")
        .withColumns(text_columns)
    )
    return anomalies.select(
        "detector",
        *ALERT_COLUMNS,
        *text_columns,
        format_alert_message(template).alias("message"),
    )


def merge_into_episodes(detections: DataFrame) -> DataFrame:
    """Merge a metric's anomalies in consecutive buckets; the peak is the largest deviation, earliest on ties."""
    row_number = F.row_number().over(Window.partitionBy("metric").orderBy("bucket"))
    return (
        detections.filter("is_anomaly")
        .withColumn("episode", bucket_to_step("bucket") - row_number)
        .groupBy("metric", "episode")
        .agg(
            expr("min(bucket) AS first_bucket"),
            expr("max(bucket) AS last_bucket"),
            expr("count(*) AS anomalies"),
            expr("max(deviation_pct) AS peak_deviation_pct"),
            expr(
                "min_by(bucket, struct(deviation_pct IS NULL, -deviation_pct, bucket)) AS peak_bucket"
            ),
        )
        .drop("episode")
    )


def apply_cooldown(
    detections: DataFrame, cooldown: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return the anomalies to send, suppressing a metric's further anomalies for `cooldown` after each one sent.

    `held_back` counts the suppressed anomalies; they do not extend the cooldown.
    """
    cooldown_steps = cooldown / BUCKET

    def throttle(anomalies):
        last_sent, suppressed_count = next(anomalies), 0
        for anomaly in anomalies:
            if anomaly[0] - last_sent[0] < cooldown_steps:
                suppressed_count += 1
            else:
                yield *last_sent, suppressed_count
                last_sent, suppressed_count = anomaly, 0
        yield *last_sent, suppressed_count

    anomalies = detections.filter("is_anomaly").withColumn(
        "step", bucket_to_step("bucket")
    )
    output_schema = "step bigint, value double, deviation_pct bigint, held_back bigint"
    throttled = scan_in_order(
        anomalies,
        ["metric"],
        ["step", "value", "deviation_pct"],
        throttle,
        output_schema,
    )
    return throttled.select(
        "metric",
        step_to_bucket("step").alias("bucket"),
        "value",
        "deviation_pct",
        "held_back",
    )


def with_firing_state(detections: DataFrame) -> DataFrame:
    """Fill in the `firing` state after each reading, and add `transition` where it changes.

    Two consecutive anomalies make a metric fire and two consecutive normal readings resolve it. A metric starts
    as not firing, unless its first row already has `firing` set, such as the last row of a previous call.
    """
    metric_window = Window.partitionBy("metric").orderBy("bucket")
    confirmed_state = when(
        col("is_anomaly") == lag("is_anomaly").over(metric_window), col("is_anomaly")
    )
    state_changed = col("firing") != lag("firing").over(metric_window)
    return (
        detections.withColumn("firing", coalesce("firing", confirmed_state))
        .withColumn(
            "firing",
            coalesce(last("firing", ignorenulls=True).over(metric_window), lit(False)),
        )
        .withColumn(
            "transition", when(state_changed, expr("if(firing, 'firing', 'resolved')"))
        )
    )


def group_alert_storms(city_alerts: DataFrame) -> DataFrame:
    """Group each country's city alerts into connected components, returning one row per storm.

    Alerts are connected if they share a metric and bucket, or share a city and are at most one bucket
    apart. The first rule makes (bucket, metric) pairs the nodes of the graph, and the second only needs an
    edge from each alert to the previous one in its city. This bounds the graph to six nodes and a few
    dozen distinct edges per country and bucket, regardless of the number of cities.
    """

    def find_components(edges):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for step, metric, linked_step, linked_metric in edges:
            min_root, max_root = sorted(
                [find_root((step, metric)), find_root((linked_step, linked_metric))]
            )
            parents[max_root] = min_root
        for node in parents:
            yield *node, *find_root(node)

    alerts = materialize(
        city_alerts.select(
            "country", "city", "metric", bucket_to_step("bucket").alias("step")
        )
    )
    previous = lag(struct("step", "metric")).over(
        Window.partitionBy("country", "city").orderBy("step", "metric")
    )
    edges = (
        alerts.withColumn("previous", previous)
        .withColumn(
            "linked",
            expr("if(step - previous.step <= 1, previous, struct(step, metric))"),
        )
        .selectExpr(
            "country",
            "step",
            "metric",
            "linked.step AS linked_step",
            "linked.metric AS linked_metric",
        )
        .distinct()
    )
    output_schema = "step bigint, metric string, first_step bigint, first_metric string"
    components = scan_in_order(
        edges, ["country"], edges.columns[1:], find_components, output_schema
    )
    per_city = (
        alerts.join(components, ["country", "step", "metric"])
        .groupBy("country", "first_step", "first_metric", "city", "metric")
        .agg(
            expr("min(step) AS since"),
            expr("max(step) AS last_step"),
            expr("count(*) AS alerts"),
        )
    )
    per_storm = per_city.groupBy("country", "first_step", "first_metric").agg(
        expr(
            "min(city) FILTER (WHERE since = first_step AND metric = first_metric) AS first_city"
        ),
        expr("max(last_step) AS last_step"),
        expr("sum(alerts) AS alerts"),
        expr("count(DISTINCT city) AS cities"),
        expr("CAST(size(collect_set(metric)) AS BIGINT) AS metrics"),
    )
    bucket_bounds = {
        "first_bucket": step_to_bucket("first_step"),
        "last_bucket": step_to_bucket("last_step"),
    }
    return per_storm.withColumns(bucket_bounds).select(
        "country",
        "first_bucket",
        "first_metric",
        "first_city",
        "last_bucket",
        "alerts",
        "cities",
        "metrics",
    )
