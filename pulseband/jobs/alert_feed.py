"""An append-only change log for alerts, with consumers that read each change exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from pulseband.functions.clock import epoch_days
from pulseband.runtime import materialize
from pulseband.skew import prefix_scan
from pulseband.sources.commits import CommitLog, ConcurrentTable

_VALUE_COLUMNS = ["value", "lower_bound", "upper_bound"]


class AlertFeed:
    """A table of `current` alerts, keyed by bucket and the string columns `keys`, and its change `log`.

    Changes are written to the log first and then applied to the table, so any writer can catch up a stale table.
    If two processes record concurrently, one fails with a commit conflict and makes no changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ("metric",)
    ):
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        columns = [
            *(f"{key} string" for key in keys),
            "bucket timestamp_ntz",
            *(f"{name} double" for name in _VALUE_COLUMNS),
        ]
        self.schema = ", ".join(
            ["change_number bigint, pass_number int, change string", *columns]
        )
        self.current = ConcurrentTable(
            spark, f"{path}/current", ", ".join(columns), [*keys, "bucket"]
        )
        self.log = CommitLog(spark, f"{path}/changes", self.schema)

    def record(self, pass_number: int, alerts: DataFrame) -> int:
        """Log the diff between the full snapshot `alerts` and the previous pass, and return the number of changes.

        An alert is 'raised', 'revised' (its value or a bound changed) or 'withdrawn' (logged with its last values).
        Changes are numbered consecutively in bucket and key order. This is a no-op unless `pass_number` exceeds
        the last recorded pass.
        """
        last_version = self._apply_log()
        metadata = {"pass": 0, "changes": 0} | self.log.note(last_version)
        if pass_number <= metadata["pass"]:
            return 0
        changes = materialize(
            self._differences(alerts).withColumn("pass_number", lit(pass_number))
        )
        numbered_changes = prefix_scan(
            changes,
            [],
            epoch_days("bucket"),
            ["bucket", *self._keys],
            {"earlier": lit(1)},
        )
        numbered_changes = numbered_changes.withColumn(
            "change_number", metadata["changes"] + col("earlier") + 1
        )
        num_changes = changes.count()
        self.log.append(
            numbered_changes,
            {"pass": pass_number, "changes": metadata["changes"] + num_changes},
            after=last_version,
        )
        self._apply_log()
        return num_changes

    def follow(self, alert_table: ConcurrentTable) -> int:
        """Record the latest snapshot of `alert_table`, using its version as the pass number."""
        version = alert_table.log.last()
        return self.record(version, alert_table.read(version))

    def _differences(self, alerts: DataFrame) -> DataFrame:
        join_keys = self.current.keys
        value_struct = struct(*_VALUE_COLUMNS)
        diff_df = alerts.select(*join_keys, value_struct.alias("new"))
        diff_df = diff_df.join(
            self.current.read().select(*join_keys, value_struct.alias("old")),
            join_keys,
            "full",
        ).filter("NOT old <=> new")
        change_expr = "CASE WHEN old IS NULL THEN 'raised' WHEN new IS NULL THEN 'withdrawn' ELSE 'revised' END AS change"
        return diff_df.selectExpr(
            change_expr,
            *join_keys,
            *(f"coalesce(new, old).{name} AS {name}" for name in _VALUE_COLUMNS),
        )

    def _apply_log(self) -> int:
        """Apply the latest log entry to the table if it is still pending, and return that entry's version."""
        last_version = self.log.last()
        table = self.current
        if (
            last_version
            and table.log.note(table.log.last()).get("applied") != last_version
        ):
            changes = self.log.read(last_version - 1, last_version)
            table.log.commit(
                table.prepare(
                    changes.filter("change != 'withdrawn'"), last_version, changes
                ),
                {"applied": last_version},
            )
        return last_version


class ChangeFeedConsumer:
    """A named consumer of a change feed. Its cursor and the consumed changes are committed atomically."""

    def __init__(self, feed: AlertFeed, name: str):
        if not name.replace("-", "_").isidentifier():
            raise ValueError(
                f"'{name}' is no name for a reader; use letters, digits, '-' and '_'."
            )
        self._feed = feed
        self.polls = CommitLog(feed.spark, f"{feed.path}/readers/{name}", feed.schema)

    def unread(self) -> DataFrame:
        """Return the changes after the cursor without advancing it."""
        return self._feed.log.read(self._cursor(self.polls.last())).drop("entry")

    def poll(self) -> DataFrame:
        """Commit the unread changes as the next poll, advance the cursor, and return those changes.

        Nothing is committed if there are no new changes.
        """
        last_poll = self.polls.last()
        feed_version = self._feed.log.last()
        cursor = self._cursor(last_poll)
        if self._feed.log.note(feed_version).get("changes", 0) > self._feed.log.note(
            cursor
        ).get("changes", 0):
            self.polls.append(
                self._feed.log.read(cursor, feed_version),
                {"cursor": feed_version},
                after=last_poll,
            )
            return self.taken(last_poll, last_poll + 1)
        return self.taken(last_poll, last_poll)

    def taken(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Return the changes consumed in polls (after, until], each with its `poll` number. Defaults to all polls."""
        changes = self.polls.read(after, until)
        change_number_col, pass_number_col, *other_cols = changes.drop("entry").columns
        return changes.select(
            change_number_col,
            pass_number_col,
            col("entry").cast("int").alias("poll"),
            *other_cols,
        )

    def _cursor(self, poll_number: int) -> int:
        return self.polls.note(poll_number).get("cursor", 0)
