"""The default metric catalog."""

from pyspark.sql import DataFrame, SparkSession

from pulseband.sources.schemas import SCHEMAS

# Hand-tuned settings for both detectors. Uplifts are absolute values, so they only suit one traffic volume.
# Columns: metric, title, rolling_n, rolling_k, seasonal_k, smooth_slots, uplift.
DEFAULT_METRIC_SETTINGS = (
    ("feed_users", "Feed users", 10, 1.5, 5.0, 4, 40),
    ("views", "Views", 10, 1.5, 0.7, 2, 1200),
    ("likes", "Likes", 10, 1.5, 0.5, 4, 200),
    ("ctr", "Likes per 100 views", 16, 2.0, 1.5, 7, 1),
    ("message_users", "Senders", 16, 2.0, 3.5, 3, 0),
    ("messages", "Messages", 16, 2.0, 3.5, 3, 0),
)


def build_default_catalog(
    spark: SparkSession, chart_url: str, dashboard_url: str
) -> DataFrame:
    """Build the catalog with default settings, replacing `{metric}` in `chart_url` with each metric's name."""
    rows = [
        (*row, chart_url.replace("{metric}", row[0]), dashboard_url)
        for row in DEFAULT_METRIC_SETTINGS
    ]
    return spark.createDataFrame(rows, SCHEMAS["metric_catalog"]).coalesce(1)
