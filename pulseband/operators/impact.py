"""Estimate incident impact by comparing actual counts with a baseline from incident-free days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit, nullif, size

from pulseband.functions.bands import quartile
from pulseband.functions.clock import BUCKET
from pulseband.operators.evaluation import get_ticket_spans, with_ticket_flag
from pulseband.operators.seasonal import HISTORY_DAYS
from pulseband.operators.series import count_series
from pulseband.operators.timeline import as_of_join


def _merge_tickets_into_incidents(tickets: DataFrame) -> DataFrame:
    """Merge each metric's overlapping or adjacent tickets into incidents with a `first_bucket` and `last_bucket`."""
    metric_window = Window.partitionBy("metric").orderBy("first_bucket")
    previous_max_end = F.max("last_bucket").over(
        metric_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = get_ticket_spans(tickets).withColumn(
        "opens", col("first_bucket") - BUCKET > previous_max_end
    )
    spans_by_incident = spans.withColumn(
        "incident", count_if("opens").over(metric_window)
    ).groupBy("metric", "incident")
    return spans_by_incident.agg(
        F.min("first_bucket").alias("first_bucket"),
        F.max("last_bucket").alias("last_bucket"),
    )


def incident_impact(actions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the `actual` and `expected` counts and their difference per count-metric incident and country.

    A bucket's expected count is the median for the same time on the previous nine days, excluding ticketed and empty
    buckets. A country missing from one of the remaining buckets counts as 0. Buckets with no such history are skipped.
    """
    counts = with_ticket_flag(count_series(actions, ["country"]), tickets)
    lagged_counts = counts.withColumn(
        "back", expr(f"explode(sequence(0, if(ticketed, 0, {HISTORY_DAYS})))")
    )
    lagged_counts = lagged_counts.withColumn(
        "bucket", expr("bucket + make_dt_interval(back)")
    )
    incidents = _merge_tickets_into_incidents(tickets).withColumn(
        "bucket", col("first_bucket")
    )
    incident_counts = as_of_join(lagged_counts, incidents, ["metric"], "bucket").filter(
        "bucket <= last_bucket"
    )

    incident_keys = ["metric", "first_bucket", "last_bucket", "country"]
    baseline_days = size(
        collect_set(nullif("back", lit(0))).over(Window.partitionBy("metric", "bucket"))
    )
    buckets = (
        incident_counts.withColumn("days", baseline_days)
        .filter("days > 0")
        .groupBy(*incident_keys, "bucket", "days")
    )
    buckets = buckets.agg(
        expr("sum(if(back = 0, bigint(value), 0)) AS actual"),
        expr("collect_list(if(back > 0, value, NULL)) AS seen"),
    )
    padded_history = expr(
        "sort_array(concat(seen, array_repeat(0D, days - size(seen))))"
    )
    sums = F.sum("actual").alias("actual"), F.sum(quartile("history", 2)).alias(
        "expected"
    )
    totals = (
        buckets.withColumn("history", padded_history).groupBy(incident_keys).agg(*sums)
    )
    return totals.filter("actual > 0 OR expected > 0").withColumn(
        "impact", expr("actual - expected")
    )
