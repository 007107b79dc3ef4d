"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from pulseband.operators import quality, sketches
from pulseband.sources.readers import read_actions


def outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a source had no rows for a country, leaving the detectors nothing to evaluate."""
    return quality.outage_gaps(read_actions(spark, data_dir))


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete, incorrectly timestamped, late and duplicate rows per source and day."""
    return quality.build_quality_report(read_actions(spark, data_dir))


def deduplicated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the metrics before and after deduplication."""
    return quality.deduplicated_series(read_actions(spark, data_dir))


def bucket_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each bucket's rows arrived, to help choose the check delay."""
    return quality.bucket_completeness(read_actions(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail quantiles of arrival delay per source, platform and day."""
    return sketches.estimate_delay_quantiles(read_actions(spark, data_dir))
