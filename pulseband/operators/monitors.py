"""Backtest monitors: team-defined alert rules on a single metric, each with its own filter and band factor.

A filter, or *scope*, constrains a subset of platform, country and city and treats the rest as wildcards.
A row can match only eight scopes, one per combination of wildcard columns, so matching is an equi-join
whose output does not grow with the number of monitors.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from pulseband.operators import seasonal
from pulseband.operators.series import (
    USER_METRICS,
    aggregate_by_bucket,
    source_of_metric,
    unpivot_to_series,
)
from pulseband.runtime import materialize
from pulseband.skew import lookup

FILTER_COLUMNS = ("os", "country", "city")


def _scope_key_sql(conditions: Sequence[str]) -> str:
    """Return SQL for a scope's join key, given one condition per filter column that is true if it is constrained."""
    fields = [
        f"{condition} AS by_{name}, if({condition}, {name}, NULL) AS {name}"
        for name, condition in zip(FILTER_COLUMNS, conditions)
    ]
    return f"struct({', '.join(fields)})"


def _build_monitored_series(
    actions: DataFrame, monitor_configs: DataFrame
) -> DataFrame:
    """Build the series for each monitored scope_id and metric.

    Scopes are matched once per distinct `origin` (source and filter columns) rather than once per row.
    """
    needs_users = expr(f"bool_or(metric IN {USER_METRICS}) AS needs_users")
    scope_keys_sql = ", ".join(
        _scope_key_sql(conditions)
        for conditions in product(["true", "false"], repeat=len(FILTER_COLUMNS))
    )
    scopes_by_origin = (
        actions.select("source", *FILTER_COLUMNS)
        .distinct()
        .selectExpr(
            "source",
            "struct(*) AS origin",
            f"explode(array({scope_keys_sql})) AS scope",
        )
        .join(
            monitor_configs.groupBy("source", "scope", "scope_id").agg(needs_users),
            ["source", "scope"],
        )
        .select("origin", "scope_id", "needs_users")
    )
    with_origin = actions.withColumn("origin", struct("source", *FILTER_COLUMNS))
    scoped_actions = lookup(
        with_origin, scopes_by_origin, ["origin"], spread_by=["time", "user_id"]
    )
    # Use a constant user_id in scopes with no user metric, so partial aggregation collapses rows before the shuffle.
    scoped_actions = scoped_actions.withColumn(
        "user_id", expr("if(needs_users OR user_id IS NULL, user_id, 0)")
    )
    series = unpivot_to_series(
        aggregate_by_bucket(scoped_actions, ["scope_id"]), ["scope_id"]
    )
    return series.join(monitor_configs, ["scope_id", "metric"], "left_semi")


def backtest(actions: DataFrame, monitors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the readings the seasonal detector would have evaluated and flagged for each monitor.

    Monitors with the same scope share their series, and identical monitors are evaluated only once.
    """
    scope_key = expr(_scope_key_sql([f"{name} IS NOT NULL" for name in FILTER_COLUMNS]))
    monitor_configs = materialize(
        monitors.join(catalog, "metric")
        .withColumns(
            {"seasonal_k": col("k"), "source": source_of_metric(), "scope": scope_key}
        )
        .withColumn("scope_id", F.min("monitor_id").over(Window.partitionBy("scope")))
    )
    config_keys = ["scope_id", "metric", "seasonal_k"]
    settings = monitor_configs.select(*config_keys, "smooth_slots", "uplift").distinct()
    outcomes = (
        seasonal.backtest(
            _build_monitored_series(actions, monitor_configs),
            settings,
            keys=["scope_id"],
            variants=["seasonal_k"],
        )
        .groupBy(config_keys)
        .agg(
            expr("count(*) AS judged"),
            expr("count_if(is_anomaly) AS anomalies"),
            expr("max(bucket) FILTER (WHERE is_anomaly) AS last_anomaly"),
        )
        .join(monitor_configs.select("monitor_id", *config_keys), config_keys)
        .drop(*config_keys)
    )
    return (
        monitors.select("monitor_id")
        .join(outcomes, "monitor_id", "left")
        .fillna(0, ["judged", "anomalies"])
    )
