"""Alert history that is re-evaluated after late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pulseband.sources.tables import KeyedTable

_KEY_COLUMNS = ["metric", "bucket"]
_SCHEMA = (
    "metric string, bucket timestamp_ntz, status string, first_value double, "
    "value double, lower_bound double, upper_bound double"
)


class AlertHistory:
    """All historical alerts, keyed by metric and bucket. Alerts change `status` but are never deleted.

    An alert starts as 'raised'. Re-evaluation marks it 'confirmed' or 'withdrawn', and inserts newly
    detected anomalies as 'new'. `first_value` is the value that originally triggered the alert.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = KeyedTable(
            spark, f"{out_dir}/alert_history", _SCHEMA, "bucket", _KEY_COLUMNS
        )

    def record(self, verdicts: DataFrame) -> None:
        """Insert the anomalies in `verdicts` that are not already in the history."""
        new_alerts = verdicts.filter("is_anomaly").join(
            self.table.read(), _KEY_COLUMNS, "left_anti"
        )
        self.table.upsert(
            new_alerts.selectExpr("*", "'raised' AS status", "value AS first_value")
        )

    def rejudge(self, verdicts: DataFrame) -> None:
        """Upsert re-evaluated verdicts. Alerts that are unchanged or absent from `verdicts` are not rewritten."""
        outcome_expr = "struct(status, value, lower_bound, upper_bound)"
        status_expr = "CASE WHEN NOT is_anomaly THEN 'withdrawn' WHEN first_value IS NULL THEN 'new' ELSE 'confirmed' END"
        existing_df = self.table.read().selectExpr(
            *_KEY_COLUMNS, "first_value", f"{outcome_expr} AS stored"
        )
        joined_df = verdicts.join(existing_df, _KEY_COLUMNS, "left").withColumn(
            "status", expr(status_expr)
        )
        self.table.upsert(
            joined_df.filter(
                f"if(stored IS NULL, is_anomaly, stored != {outcome_expr})"
            )
        )
