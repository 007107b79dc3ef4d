"""Tests for JSON line ingestion. All payloads are synthetic, and many are deliberately malformed."""

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
from pulseband.operators.series import metric_series
from pulseband.plans.checks import ingest_action_lines
from pulseband.plans.streams import stream_line_metrics
from tests.rows import act, actions, collect_sorted, t, table

REQUIRED_FIELDS_JSON = '"source":"feed","time":"2024-01-01 00:00:00"'

PAYLOADS = {
    "bad_json": [
        *[None, "", " ", "null", "1", '"text"', "[]", f"[{{{REQUIRED_FIELDS_JSON}}}]"],
        *[
            f"{{{REQUIRED_FIELDS_JSON}",
            f"{{{REQUIRED_FIELDS_JSON},}}",
            "{'source':'feed'}",
        ],
        *[
            f"{{{REQUIRED_FIELDS_JSON}}}{suffix}"
            for suffix in (" x", "{}", ",{}", "]", "}", ',{"user_id":0}]')
        ],
        *[
            f'{{{REQUIRED_FIELDS_JSON},"x":{value}}}'
            for value in ("NaN", "01", "+1", '"a\tb"', '"\\q"')
        ],
    ],
    "bad_source": [
        "{}",
        '{"Source":"feed"}',
        f'{{"inner":{{{REQUIRED_FIELDS_JSON}}}}}',
        *[
            f'{{"source":{value},"time":1}}'
            for value in ('"Feed"', '"feed "', "null", '["feed"]')
        ],
    ],
    "bad_time": [
        json.dumps({"source": "message", "time": time, "user_id": "x"})
        for time in [
            *[
                None,
                1704067200,
                "2024-02-30 00:00:00",
                "2024-01-01T00:00:00",
                "2024-1-1 00:00:00",
                "2024-01-01",
            ],
            *[
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01 00:00:00\n",
                "0000-01-01 00:00:00",
            ],
        ]
    ],
    "bad_id": [
        f'{{{REQUIRED_FIELDS_JSON},"{key}":{value}}}'
        for key in ("user_id", "post_id")
        for value in (
            '"1"',
            '""',
            "1.0",
            "1e3",
            "true",
            "[1]",
            "{}",
            '{"a":1,"a":2}',
            str(2**63),
            "1" * 50,
        )
    ],
    "ok": [
        f" \n{{{REQUIRED_FIELDS_JSON}}}\t",
        f'{{{REQUIRED_FIELDS_JSON},{REQUIRED_FIELDS_JSON},"user_id":{-(2**63)},"post_id":{2**63 - 1},"action":" \\u0076iew"}}',
        f'{{{REQUIRED_FIELDS_JSON},"user_id":null,"action":5,"extra":{{"user_id":"x","user_id":"y"}}}}',
        f'{{"action":{{"a":1,"a":2}},{REQUIRED_FIELDS_JSON},"user_id":-0}}',
        f'{{"action":{{"deeper":[{{"a":1,"a":2}}]}},{REQUIRED_FIELDS_JSON}}}',
        '{"time":"2024-03-10 02:30:00","\\u0073ource":"message","user_id":3,"post_id":4,"action":"view"}',
    ],
}


def decode(payload):
    """Parse and validate a payload with Python's JSON parser, as a reference implementation."""

    def make_rejected_row(status):
        return status, None, None, None, None, None

    try:
        record = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return make_rejected_row("bad_json")
    if not isinstance(record, dict):
        return make_rejected_row("bad_json")
    source, time, user_id, post_id, action = map(
        record.get, ["source", "time", "user_id", "post_id", "action"]
    )
    if source not in ("feed", "message"):
        return make_rejected_row("bad_source")
    try:
        time = datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", time)[0]
        )
    except (TypeError, ValueError):
        return make_rejected_row("bad_time")
    if not all(
        value is None or type(value) is int and -(2**63) <= value < 2**63
        for value in (user_id, post_id)
    ):
        return make_rejected_row("bad_id")
    if source == "message":
        return "ok", source, time, user_id, None, None
    return (
        "ok",
        source,
        time,
        user_id,
        post_id,
        action if isinstance(action, str) else None,
    )


def lines(spark, payloads):
    rows = [
        {"line_id": line_id, "received_at": t(3), "payload": payload}
        for line_id, payload in payloads
    ]
    return table(spark, "action_lines", rows)


def test_batch_ingestion_matches_python_reference_parser(spark, small_dir):
    raw_rows = pq.read_table(f"{small_dir}/action_lines.parquet").to_pylist()
    assert collect_sorted(ingest_action_lines(spark, small_dir)) == sorted(
        {(r["line_id"], *decode(r["payload"])) for r in raw_rows}
    )


def test_streaming_metrics_match_batch_series_of_valid_lines(spark, small_dir):
    raw_rows = pq.read_table(f"{small_dir}/action_lines.parquet").to_pylist()
    rows_by_source = {"feed": [], "message": [], None: []}
    for _, source, time, user_id, post_id, action in {
        row["line_id"]: decode(row["payload"]) for row in raw_rows
    }.values():
        rows_by_source[source].append(act(time, user_id, action, post_id))
    expected_df = metric_series(
        actions(spark, rows_by_source["feed"], rows_by_source["message"])
    )
    assert collect_sorted(stream_line_metrics(spark, small_dir)) == collect_sorted(
        expected_df
    )
