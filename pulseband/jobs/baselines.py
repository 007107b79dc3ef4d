"""Versioned seasonal baselines for continuous monitoring, each effective from a given time."""

import uuid
from bisect import bisect_left, bisect_right
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit

from pulseband.functions.clock import (
    DAY,
    at,
    step_to_bucket,
    bucket_start,
    datetime_to_step,
    bucket_to_step,
)
from pulseband.jobs.checks import SeriesSource
from pulseband.operators import seasonal
from pulseband.runtime import spread
from pulseband.sources.folders import Folder

_BAND_SCHEMA = "metric string, slot int, lower_bound double, upper_bound double"


class BaselineVersions:
    """Published baseline versions. A bucket uses the version with the latest `valid_from` at or before its start.

    A version is staged as a draft and published atomically. It is immutable from then on, so verdicts based on it
    are stable. Publish it before its first bucket closes, or that bucket is evaluated against the previous version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def renew(
        self, source: SeriesSource, catalog: DataFrame, valid_from: datetime
    ) -> bool:
        """Publish bands computed from the nine days before `valid_from`. Return whether the version is new."""
        as_of = bucket_start(valid_from) + DAY
        start, end = seasonal.time_range(as_of)
        bands = seasonal.baseline(source(start, end - DAY), catalog, as_of)
        return self.publish(
            self.prepare(bands.withColumn("valid_from", at(as_of - DAY))), valid_from
        )

    def prepare(self, bands: DataFrame) -> str:
        """Stage one version per `valid_from` in a draft and return its path. Each can be published separately."""
        draft_path = f"drafts/{uuid.uuid4().hex}"
        rows = bands.select(
            "metric",
            "slot",
            "lower_bound",
            "upper_bound",
            bucket_to_step("valid_from").alias("first_step"),
        )
        spread(rows, "first_step").write.partitionBy("first_step").parquet(
            f"{self._folder.path}/{draft_path}"
        )
        return draft_path

    def publish(self, draft_path: str, valid_from: datetime) -> bool:
        """Publish one version from a draft unless it already exists. A version with no bands is still published."""
        partition = f"first_step={datetime_to_step(valid_from)}"
        staging_path = f"{draft_path}-{datetime_to_step(valid_from)}"
        self._folder.touch(f"{draft_path}/{partition}/_SUCCESS")
        self._folder.publish(f"{draft_path}/{partition}", staging_path)
        return self._folder.claim(staging_path, f"versions/{partition}")

    def bands(self, first_step: int, last_step: int) -> DataFrame:
        """Return the versions covering this step range, each with the `first_step` and `last_step` it applies to.

        Other versions are not read. Each version has at most 96 rows per metric.
        """
        starts = sorted(
            int(name.removeprefix("first_step="))
            for name in self._folder.names("versions/first_step=*")
        )
        starts = starts[
            max(bisect_right(starts, first_step) - 1, 0) : bisect_left(
                starts, last_step + 1
            )
        ]
        reader = self.spark.read.schema(f"{_BAND_SCHEMA}, first_step bigint")
        root = Folder(self.spark, f"{self._folder.path}/versions").path
        rows = reader.option("basePath", root).parquet(
            *(f"{root}/first_step={start}" for start in starts)
        )
        later_starts = F.filter(
            lit([*starts, last_step + 1]), lambda start: start > col("first_step")
        )
        return rows.withColumns(
            {
                "valid_from": step_to_bucket("first_step"),
                "last_step": array_min(later_starts) - 1,
            }
        )
