"""Version history of the detector settings, so that retuning never changes an earlier verdict."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnull,
    last,
    lead,
    lit,
    sort_array,
    when,
)

from pulseband.functions.clock import at
from pulseband.sources.commits import CommitLog
from pulseband.sources.schemas import SCHEMAS

# Editable settings, each mapped to its type and minimum value.
SETTING_CONSTRAINTS = {
    "rolling_n": (int, 1),
    "rolling_k": (float, 0),
    "seasonal_k": (float, 0),
    "smooth_slots": (int, 1),
    "uplift": (int, -math.inf),
}

_CATALOG_SCHEMA = SCHEMAS["metric_catalog"]
_PERIOD_SCHEMA = (
    "valid_from timestamp_ntz, valid_to timestamp_ntz, edited array<string>"
)


def _validate(changes: dict[str, float]) -> None:
    if not changes or changes.keys() - SETTING_CONSTRAINTS.keys():
        raise ValueError(
            f"An edit names one or more of {', '.join(SETTING_CONSTRAINTS)}, and nothing else."
        )
    for name, value in changes.items():
        expected_type, min_value = SETTING_CONSTRAINTS[name]
        if (
            not math.isfinite(value)
            or value != expected_type(value)
            or value < min_value
        ):
            raise ValueError(f"{name} cannot be {value}.")


class SettingsHistory:
    """SCD Type 2 history of each metric's catalog row, as [valid_from, valid_to) periods with no gaps or overlaps.

    A null bound is open-ended. A period records which settings were `edited` at its start and inherits the rest, so a
    backdated edit applies until a later edit sets the same setting. Each edit commits a full snapshot of all periods
    to a log; if two edits run concurrently, one fails with a conflict and can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._log = CommitLog(
            spark, path, f"{_CATALOG_SCHEMA.toDDL()}, {_PERIOD_SCHEMA}"
        )

    def begin(self, catalog: DataFrame) -> None:
        """Initialize metrics that have no history with their `catalog` settings and an open-ended `valid_from`."""
        last_entry = self._log.last()
        existing_periods = self._periods(last_entry)
        new_metrics = catalog.select(_CATALOG_SCHEMA.names).join(
            existing_periods, "metric", "left_anti"
        )
        if not last_entry or not new_metrics.isEmpty():
            periods = existing_periods.unionByName(
                new_metrics.withColumn("edited", lit(list(SETTING_CONSTRAINTS))),
                allowMissingColumns=True,
            )
            self._log.append(periods, after=last_entry)

    def metrics(self) -> set[str]:
        """Return the metrics that have a history."""
        return {
            metric
            for (metric,) in self.periods()
            .filter("valid_from IS NULL")
            .select("metric")
            .collect()
        }

    def edit(self, metric: str, start: datetime, **changes: float) -> None:
        """Apply `changes` to a metric's settings, effective from `start`. Repeating the same edit is a no-op."""
        _validate(changes)
        last_entry = self._log.last()
        periods = self._periods(last_entry)
        is_metric = col("metric") == metric
        is_duplicate = col("valid_from") == at(start)
        for name, value in changes.items():
            is_duplicate &= array_contains("edited", name) & (col(name) == value)
        period_count, duplicate_count = (
            periods.filter(is_metric).agg(count("*"), count_if(is_duplicate)).first()
        )
        if not period_count:
            raise ValueError(f"{self.path} has no metric '{metric}'.")
        if not duplicate_count:
            updates = {
                name: lit(value)
                for name, value in {**changes, "edited": list(changes)}.items()
            }
            new_period = periods.filter(is_metric & isnull("valid_from")).withColumns(
                updates | {"valid_from": at(start)}
            )
            metadata = {"metric": metric, "start": start.isoformat(), **changes}
            self._log.append(
                self._with_edit(periods, new_period), metadata, after=last_entry
            )

    def periods(self) -> DataFrame:
        """Return the validity periods of all metrics."""
        if not (last_entry := self._log.last()):
            raise ValueError(f"{self.path} holds no settings.")
        return self._periods(last_entry).drop("edited")

    def catalog_at(self, as_of: datetime) -> DataFrame:
        """Return the catalog in effect at `as_of`."""
        has_started = isnull("valid_from") | (col("valid_from") <= at(as_of))
        has_not_ended = isnull("valid_to") | (at(as_of) < col("valid_to"))
        return (
            self.periods()
            .filter(has_started & has_not_ended)
            .select(_CATALOG_SCHEMA.names)
        )

    def next_change(self, as_of: datetime) -> datetime | None:
        """Return the earliest time after `as_of` at which an edit takes effect, or None if there is none."""
        return (
            self.periods()
            .filter(col("valid_from") > at(as_of))
            .agg(F.min("valid_from"))
            .first()[0]
        )

    def _periods(self, entry: int) -> DataFrame:
        return self._log.read(max(entry - 1, 0), entry).drop("entry")

    @staticmethod
    def _with_edit(periods: DataFrame, new_period: DataFrame) -> DataFrame:
        combined = periods.withColumn("is_new", lit(False)).unionByName(
            new_period.withColumn("is_new", lit(True))
        )
        history_window = Window.partitionBy("metric").orderBy(
            asc_nulls_first("valid_from"), "is_new"
        )
        effective_settings = {
            name: last(
                when(array_contains("edited", name), col(name)), ignorenulls=True
            ).over(history_window)
            for name in SETTING_CONSTRAINTS
        }
        edited_names = flatten(
            collect_list("edited").over(Window.partitionBy("metric", "valid_from"))
        )
        period_columns = {
            "valid_to": lead("valid_from").over(history_window),
            "edited": sort_array(array_distinct(edited_names)),
        }
        return combined.withColumns(effective_settings | period_columns).filter(
            "(valid_from = valid_to) IS NOT TRUE"
        )
