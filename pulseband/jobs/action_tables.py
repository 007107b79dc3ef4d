"""Date-partitioned Spark catalog tables for feed and message actions, and checks that run against them."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pulseband.jobs.checks import run_check, make_series_source
from pulseband.runtime import union_all
from pulseband.sources.folders import Folder
from pulseband.sources.readers import read_named_actions
from pulseband.sources.schemas import (
    ACTION_SCHEMA,
    ACTION_TABLES,
    SCHEMAS,
    SOURCE_OF_TABLE,
)
from pulseband.sources.tables import LoadPartitionedTable


class ActionTables:
    """External feed and message tables, registered as `names` and stored under `path`. Missing tables are created.

    Tables are partitioned by `dt` (the event date) and `load`. Rows with a null event time are written to `untimed`.
    """

    def __init__(self, spark: SparkSession, names: Sequence[str], path: str):
        self.spark = spark
        self._names = dict(zip(ACTION_TABLES, names, strict=True))
        self._files = {}
        self.untimed = LoadPartitionedTable(
            spark, f"{path}/untimed_actions", ACTION_SCHEMA, "received_at"
        )
        for table, name in self._names.items():
            self._files[table] = storage = LoadPartitionedTable(
                spark, f"{path}/{table}", SCHEMAS[table].toDDL(), "time"
            )
            table_ddl = f"({storage.schema}, dt date) USING parquet PARTITIONED BY (dt, load) LOCATION :location"
            sql_params = {"name": name, "location": Folder(spark, storage.path).uri}
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl}", sql_params
            )

    def apply_load(self, load_id: int, actions: DataFrame) -> None:
        """Write `actions` unchanged as load `load_id`, overwriting any previous attempt at that load."""
        self.untimed.put(load_id, actions.filter("time IS NULL"))
        for table, storage in self._files.items():
            storage.put(
                load_id,
                actions.filter(
                    isnotnull("time") & (col("source") == SOURCE_OF_TABLE[table])
                ),
            )
            if partition_specs := " ".join(
                f"PARTITION (dt = '{date}', load = '{load_id}')"
                for date in storage.dates_of_load(load_id)
            ):
                self.spark.sql(
                    f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}",
                    {"name": self._names[table]},
                )
            self.spark.catalog.refreshTable(self._names[table])

    def sizes(self) -> DataFrame:
        """Return the `stored_rows` and `stored_dates` counts for each `source`."""
        count_exprs = "count(*) AS stored_rows", "count(DISTINCT dt) AS stored_dates"
        tables_by_source = {
            SOURCE_OF_TABLE[table]: self.spark.table(name)
            for table, name in self._names.items()
        }
        return union_all(
            df.selectExpr(f"'{source}' AS source", *count_exprs)
            for source, df in tables_by_source.items()
        )


def run_check_on_tables(
    names: Sequence[str],
    detector: str,
    catalog: DataFrame,
    as_of: datetime,
    out_dir: str,
) -> DataFrame:
    """Call `run_check` on the named feed and message tables, scanning only the date partitions it needs."""
    source = make_series_source(
        partial(read_named_actions, catalog.sparkSession, names)
    )
    return run_check(detector, source, catalog, as_of, out_dir)
