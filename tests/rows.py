"""Helpers for building small test inputs."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseband.functions.clock import BUCKET
from pulseband.sources.readers import normalize_actions
from pulseband.sources.schemas import SCHEMAS

START = datetime(2024, 1, 1)


def t(day=0, hour=0, minute=0, second=0):
    """Return the timestamp at the given offset from 2024-01-01, a Monday."""
    return START + timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def act(time, user=1, action="view", post=7, delay=1, received=None, **place):
    """Build a feed or message action row, by default received `delay` seconds after its event time."""
    received = received or (time or START) + timedelta(seconds=delay)
    row = {
        "time": time,
        "user_id": user,
        "post_id": post,
        "action": action,
        "received_at": received,
    }
    return {"os": "ios", "country": "A", "city": "a", **row, **place}


def make_catalog_row(metric="views", **changes):
    """Build a metric catalog row, overriding the defaults with `changes`."""
    urls = {
        "chart_url": "https://charts.invalid/a-b",
        "dashboard_url": "https://boards.invalid/c",
    }
    detector_params = {
        "rolling_n": 10,
        "rolling_k": 1.5,
        "seasonal_k": 1.0,
        "smooth_slots": 1,
        "uplift": 0,
    }
    return {
        "metric": metric,
        "title": metric.title(),
        **detector_params,
        **urls,
        **changes,
    }


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark, name, rows):
    """Create a DataFrame from dicts, using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def actions(spark, feed=(), messages=()):
    rows_by_table = {"feed_actions": feed, "message_actions": messages}
    feed, messages = (
        normalize_actions(table(spark, name, rows), name)
        for name, rows in rows_by_table.items()
    )
    return feed.union(messages)


def catalog(spark, *metrics, **changes):
    return table(
        spark,
        "metric_catalog",
        [make_catalog_row(metric, **changes) for metric in metrics or ["views"]],
    )


def series(spark, values, metric="views"):
    """Create a time series DataFrame from a {bucket: value} dict or a sequence of values for consecutive buckets."""
    if not isinstance(values, dict):
        values = {START + index * BUCKET: value for index, value in enumerate(values)}
    rows = [(metric, bucket, value) for bucket, value in values.items()]
    return make_df(spark, "metric string, bucket timestamp_ntz, value double", rows)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
