"""Declared schemas of the input tables. Columns that no job uses are omitted."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TIME = TimestampNTZType()
_ID = LongType()
_TEXT = StringType()
_INT = IntegerType()
_REAL = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "feed_actions": _schema(
        time=_TIME,
        user_id=_ID,
        post_id=_ID,
        action=_TEXT,
        os=_TEXT,
        country=_TEXT,
        city=_TEXT,
        received_at=_TIME,
    ),
    "message_actions": _schema(
        time=_TIME, user_id=_ID, os=_TEXT, country=_TEXT, city=_TEXT, received_at=_TIME
    ),
    "action_lines": _schema(line_id=_ID, received_at=_TIME, payload=_TEXT),
    "metric_catalog": _schema(
        metric=_TEXT,
        title=_TEXT,
        rolling_n=_INT,
        rolling_k=_REAL,
        seasonal_k=_REAL,
        smooth_slots=_INT,
        uplift=_INT,
        chart_url=_TEXT,
        dashboard_url=_TEXT,
    ),
    "monitors": _schema(
        monitor_id=_ID, metric=_TEXT, os=_TEXT, country=_TEXT, city=_TEXT, k=_REAL
    ),
    "check_runs": _schema(run_id=_ID, started_at=_TIME),
    "incident_tickets": _schema(
        ticket_id=_ID, metric=_TEXT, started_at=_TIME, ended_at=_TIME
    ),
    "events": _schema(ts=_TIME, user_id=_ID, event_type=_TEXT),
}

# Maps each action table to its value in the `source` column.
SOURCE_OF_TABLE = {"feed_actions": "feed", "message_actions": "message"}
ACTION_TABLES = tuple(SOURCE_OF_TABLE)

# Unified schema of both action tables, which all operators expect as input.
_FEED_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS["feed_actions"]
)
ACTION_SCHEMA = f"source string, {_FEED_COLUMNS}"
