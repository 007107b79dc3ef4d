"""Alert message formatting in the Markdown dialect used by chat bots."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, format_string, regexp_replace

# Placeholders, in order: title, bucket, value, deviation, chart URL, dashboard URL.
MESSAGE_TEMPLATE = (
    "__Anomaly__ in *%s* at *%s*\n"
    "Reading: *%s*\n"
    "Distance from the expected level, in percent: *%s*\n"
    "Chart: %s\n"
    "Dashboard: %s"
)


def escape_markdown(text: Column | str) -> Column:
    """Backslash-escape hyphens and periods, which are reserved characters in this Markdown dialect."""
    return regexp_replace(text, r"([-.])", r"\\$1")


def format_alert_fields() -> dict[str, Column]:
    """Return the escaped `bucket_text`, `value_text` and `deviation_text` columns for a check result.

    Counts are formatted as integers, and the click-through rate with one or two decimal places.
    """
    formatted_value = expr("""CASE WHEN metric = 'ctr'
                THEN regexp_replace(CAST(CAST(value AS DECIMAL(38, 2)) AS STRING), '0$', '')
                ELSE CAST(CAST(value AS BIGINT) AS STRING) END""")
    return {
        "bucket_text": escape_markdown(col("bucket").cast("string")),
        "value_text": escape_markdown(formatted_value),
        "deviation_text": escape_markdown(
            expr("coalesce(CAST(deviation_pct AS STRING), 'n/a')")
        ),
    }


def format_alert_message(template: str = MESSAGE_TEMPLATE) -> Column:
    """Build the full message from the `format_alert_fields` columns and the catalog's title and URLs."""
    text_columns = ("bucket_text", "value_text", "deviation_text")
    return format_string(
        template,
        escape_markdown("title"),
        *text_columns,
        escape_markdown("chart_url"),
        escape_markdown("dashboard_url")
    )
