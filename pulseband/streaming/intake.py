"""Late-data filtering for every stream with a limit on allowed lateness.

Spark silently drops rows that are behind the watermark, so the intake classifies rows first. It writes each rejected
row to a side table with the reason, forwards a digest (a projection or pre-aggregation) of the admitted rows, and only
then advances the clock that closes windows. That clock tracks *arrival* time: with event time, one device with a fast
clock could make every other device's rows late.

Each batch is read once and written to one of two alternating staging directories. A small state file then commits it,
and all post-commit steps can be retried after a failure. The intake's own state therefore stays bounded.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pulseband.functions.clock import (
    BUCKET,
    step_to_bucket,
    epoch_seconds,
    from_epoch_seconds,
)
from pulseband.runtime import temporary_folder
from pulseband.sources.deliveries import SPLIT_BYTES
from pulseband.sources.folders import Folder, JsonStateFile
from pulseband.sources.schemas import ACTION_SCHEMA, SCHEMAS, SOURCE_OF_TABLE
from pulseband.streaming.inbox import (
    ORIGIN_SCHEMA,
    Inbox,
    get_delivery_name,
    read_file_stream,
)

_SECOND = timedelta(seconds=1)
_ACTION_COLUMNS = ["source", *SCHEMAS["feed_actions"].names]


def window_start() -> Column:
    """Return the start of a `window` over `event_time` as a TIMESTAMP_NTZ, matching the tables."""
    return step_to_bucket(f"unix_seconds(window.start) DIV {BUCKET.seconds}")


class AdmissionPolicy(NamedTuple):
    """Defines the rows a job admits: those `on_time`, in windows that end every `window` and are due `lateness` later.

    The job receives `source`, `time`, the listed `columns` and the `derived` SQL expressions. If `totals` is set, even
    to an empty sequence, `time` is the window start, and identical rows are grouped into one with these aggregates and
    a `rows` count.
    """

    on_time: Column
    window: timedelta
    lateness: timedelta
    columns: Sequence[str] = ()
    totals: Sequence[Column] | None = None
    derived: Mapping[str, str] = {}


@dataclass
class _SourceProgress:
    """Ingestion progress of one source. A horizon is the high-water mark of arrival time, in epoch seconds."""

    rows: int = 0
    horizon: int = 0
    last_delivery: str = ""
    horizon_before_it: int = 0

    def take(self, delivery_name: str, max_arrival: int | None, row_count: int) -> int:
        """Record a delivery, or another part of the last one, and return the horizon of the preceding deliveries."""
        if delivery_name != self.last_delivery:
            self.last_delivery, self.horizon_before_it = delivery_name, self.horizon
        self.rows, self.horizon = self.rows + row_count, max(
            self.horizon, max_arrival or 0
        )
        return self.horizon_before_it


@dataclass
class _IntakeState:
    """Persisted state of an intake. Windows are closed up to `closed_until` and are due up to `clock`."""

    archives: bool
    sources: dict[str, _SourceProgress]
    batches: int = 0
    last_batch_id: int = -1
    last_files: dict[str, list[str]] = field(default_factory=dict)
    clock: int = 0
    closed_until: int = 0
    closings: int = 0


class _DeliveryStats(NamedTuple):
    """Statistics for one delivery within a batch. `first_due` is a lower bound on its admitted rows' due times."""

    source: str
    name: str
    landed: int
    latest: int
    rows: int
    files: list[str]
    first_due: int | None


def _parse_observed_deliveries(observation: Observation) -> list[_DeliveryStats]:
    """Build delivery stats from `Intake._observed` metrics. A source's whole row count goes to its first delivery."""
    metrics, deliveries = dict(observation.get), {}
    latest = {
        (source, name): timestamp
        for source, name, timestamp in sorted(metrics["reached"])
    }
    first_due = {
        (source, name): timestamp
        for source, name, timestamp in sorted(metrics["due"], reverse=True)
    }
    for source, name, landed, file in sorted(metrics["landing"]):
        if (key := (source, name)) not in deliveries:
            deliveries[key] = _DeliveryStats(
                *key,
                landed,
                latest[key],
                metrics.pop(source, 0),
                [],
                first_due.get(key),
            )
        deliveries[key].files.append(file)
    return list(deliveries.values())


class Intake(ABC):
    """Splits the actions of an inbox into admitted and rejected rows, processing each row exactly once.

    The rejection `reason` is 'no_time', 'late' if the row is not on time, or 'overtaken' if an earlier delivery of
    its table, or a declared clock, had already reached the due time of its window plus `inbox.disorder`.
    The outcome depends only on delivery order, not on batch boundaries.
    """

    def __init__(
        self,
        inbox: Inbox,
        tables: tuple[str, ...],
        policy: AdmissionPolicy,
        out_dir: str,
        side_table: str,
    ):
        self._spark = inbox.spark
        self._inbox = inbox
        self._tables = tables
        self._admission = policy
        self._out = Folder(inbox.spark, out_dir)
        self._side_table = side_table
        self._own = f"intake/{side_table}"
        self._record = JsonStateFile(inbox.spark, f"{out_dir}/{self._own}/state")

    def drain(self) -> None:
        """Process all landed files, then close the windows that are due.

        Spark's checkpoint lists every file ever read. That list is unnecessary when processed files are archived, so
        the stream then uses a temporary checkpoint scoped to this call.
        """
        inbox = self._inbox
        declared_clock = self._inbox.declared_clock()
        self._settle(self._state())
        landed_files = {
            table: inbox.files(table) for table in self._tables if inbox.archive
        }
        with ExitStack() as stack:
            checkpoint = f"{self._out.path}/checkpoints/{self._own}"
            if inbox.archive:
                checkpoint = stack.enter_context(
                    temporary_folder(self._spark, "intake")
                )
            writer = (
                inbox.actions(self._tables)
                .writeStream.foreachBatch(self._take)
                .trigger(availableNow=True)
            )
            query = writer.start(checkpointLocation=checkpoint)
            stack.callback(query.stop)
            query.awaitTermination()
        state = self._state()
        for table, files in landed_files.items():
            # Any remaining files have no rows, so no batch has reported them for archiving.
            inbox.retire(
                table, files & inbox.files(table), f"{state.batches:09d}-empty"
            )
        self._advance(
            state,
            max(
                declared_clock,
                min(progress.horizon for progress in state.sources.values()),
            ),
        )

    def set_aside(self) -> DataFrame:
        """Return the side table of rejected actions, each with its `reason` and input `file`."""
        return self._read(
            self._side_table, f"{ACTION_SCHEMA}, reason string, file string"
        )

    def rows_read(self) -> int:
        """Return the number of rows read from the inbox so far."""
        return sum(progress.rows for progress in self._state().sources.values())

    @abstractmethod
    def _close(self, state: _IntakeState) -> None:
        """Close the windows that are due. After a failure this is retried with the same state."""

    @abstractmethod
    def _as_stored(self, df: DataFrame, state: _IntakeState) -> DataFrame:
        """Return the classified rows of a batch, plus any extra data that must be written with them."""

    def _pass_on(self, state: _IntakeState) -> None:
        """Publish the last batch's digest downstream, unless it is retained in staging. Must be idempotent."""

    @property
    def _width(self) -> int:
        return self._admission.window // _SECOND

    @property
    def _wait(self) -> int:
        return (self._admission.lateness + self._inbox.disorder) // _SECOND

    @property
    def _opens_at(self) -> Column:
        return epoch_seconds("time") - pmod(epoch_seconds("time"), lit(self._width))

    @property
    def _closes_at(self) -> Column:
        return self._opens_at + (self._width + self._wait)

    @cached_property
    def _digest_schema(self) -> StructType:
        empty_df = self._spark.read.schema(
            f"{ACTION_SCHEMA}, {ORIGIN_SCHEMA}"
        ).parquet()
        unused_columns = set(_ACTION_COLUMNS) - {
            "source",
            "time",
            *self._admission.columns,
        }
        return (
            self._sorted(empty_df, lit(0))
            .drop(*unused_columns, "reason", "file", "landed", "latest")
            .schema
        )

    def _state(self) -> _IntakeState:
        stored = {"archives": self._inbox.archive, "sources": {}} | self._record.read()
        if stored["archives"] != self._inbox.archive:
            raise ValueError(
                f"The job in {self._out.path} cannot start or stop archiving its inbox once it has run."
            )
        sources = map(SOURCE_OF_TABLE.get, self._tables)
        return _IntakeState(
            **stored
            | {
                "sources": {
                    name: _SourceProgress(**stored["sources"].get(name, {}))
                    for name in sources
                }
            }
        )

    def _turn(self, batch_number: int) -> str:
        return f"{self._own}/{'odd' if batch_number % 2 else 'even'}"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        paths = [f"{self._out.path}/{name}"] if self._out.has(name) else []
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _sorted(self, actions: DataFrame, horizon: Column) -> DataFrame:
        """Return full rejected rows with a `reason` and a digest of the rest, each with its `latest` arrival time."""
        on_time, _, _, columns, totals, derived = self._admission
        reason = (
            when(isnull("time"), "no_time")
            .when(~coalesce(on_time, lit(False)), "late")
            .when(horizon >= self._closes_at, "overtaken")
        )
        classified_df = actions.withColumns(
            {"reason": reason, "opens": from_epoch_seconds(self._opens_at)}
        )
        projection = {name: name for name in ("source", *columns)} | {
            "time": "time" if totals is None else "opens"
        }
        exprs = [
            f"if(reason IS NULL, {projection.get(name, 'NULL')}, {name}) AS {name}"
            for name in _ACTION_COLUMNS
        ]
        exprs += [
            *(f"{sql} AS {name}" for name, sql in derived.items()),
            "reason",
            "file",
            "landed",
        ]
        arrival = epoch_seconds("received_at")
        if totals is None:
            return classified_df.select(
                *map(expr, exprs), arrival.alias("latest"), expr("1L AS rows")
            )
        # Give each rejected row a unique ID so that grouping does not collapse duplicates.
        numbered_df = classified_df.withColumn(
            "number", when(isnotnull("reason"), monotonically_increasing_id())
        )
        grouped = numbered_df.groupBy(*map(expr, exprs), "number")
        return grouped.agg(
            F.max(arrival).alias("latest"), expr("count(*) AS rows"), *totals
        ).drop("number")

    def _observed(self, df: DataFrame, observation: Observation) -> DataFrame:
        """Collect delivery metrics in `observation` while the classified rows are written, to avoid reading them back.

        An observation cannot group, so it collects sets with one entry per file or window, regardless of row count. To
        bound those sets, arrivals are rounded down to the last due time. They are only ever compared with due times.
        """
        delivery_key = (col("source"), get_delivery_name("file"))
        sources = map(SOURCE_OF_TABLE.get, self._tables)
        rounded_arrival = zeroifnull(
            col("latest") - pmod(col("latest") - self._wait, lit(self._width))
        )
        # Cap the due time so far-future event times add no entries. An underestimate can only cause a redundant pass.
        due_time = least(self._closes_at, rounded_arrival + (self._width + self._wait))
        metric_columns = {
            "landing": struct(*delivery_key, "landed", "file"),
            "reached": struct(*delivery_key, rounded_arrival),
            "due": when(isnull("reason"), struct(*delivery_key, due_time)),
        }
        set_aggs = [collect_set(name).alias(name) for name in metric_columns]
        count_aggs = [
            count_if(col("source") == source).alias(source) for source in sources
        ]
        return (
            df.withColumns(metric_columns)
            .observe(observation, *set_aggs, *count_aggs)
            .drop(*metric_columns)
        )

    def _sort(
        self,
        actions: DataFrame,
        horizon: Column,
        state: _IntakeState,
        observation: Observation | None = None,
    ) -> None:
        df = self._sorted(actions, greatest(horizon, lit(state.clock)))
        df = self._as_stored(
            self._observed(df, observation) if observation else df, state
        )
        writer = df.withColumn("admitted", isnull("reason")).write.option(
            "parquet.block.size", SPLIT_BYTES
        )
        writer = writer.options(partitionOverwriteMode="static").partitionBy("admitted")
        writer.parquet(
            f"{self._out.path}/{self._turn(state.batches + 1)}", mode="overwrite"
        )

    def _take(self, actions: DataFrame, batch_id: int) -> None:
        """Classify a batch against earlier batches' horizons, and reclassify if its deliveries overtake each other."""
        state = self._state()
        if batch_id <= state.last_batch_id and not state.archives:
            return
        # This batch may contain the rest of the last delivery, which must not be rejected by its own horizon.
        state = self._advance(
            state,
            min(progress.horizon_before_it for progress in state.sources.values()),
        )
        named_df = actions.withColumn("name", get_delivery_name("file"))
        horizon = lit(0)
        for source, progress in state.sources.items():
            prior_horizon = when(
                col("name") == progress.last_delivery, progress.horizon_before_it
            )
            horizon = when(
                col("source") == source, prior_horizon.otherwise(progress.horizon)
            ).otherwise(horizon)
        # Aggregated rows are cheap to read back, and after their shuffle every task would report every window.
        observation = Observation() if self._admission.totals is None else None
        self._sort(named_df, horizon, state, observation)
        deliveries = (
            _parse_observed_deliveries(observation)
            if observation
            else self._deliveries(state)
        )

        horizons = []
        files = {table: [] for table in self._tables}
        needs_second_pass = False
        table_by_source = {source: table for table, source in SOURCE_OF_TABLE.items()}
        for stats in sorted(
            deliveries, key=lambda delivery: (delivery.landed, delivery.name)
        ):
            delivery_horizon = state.sources[stats.source].take(
                stats.name, stats.latest, stats.rows
            )
            horizons.append(
                {
                    "source": stats.source,
                    "name": stats.name,
                    "horizon": delivery_horizon,
                }
            )
            files[table_by_source[stats.source]] += (
                stats.files if state.archives else []
            )
            needs_second_pass |= (
                stats.first_due is not None and stats.first_due <= delivery_horizon
            )
        if needs_second_pass:
            horizons_df = broadcast(
                actions.sparkSession.createDataFrame(pa.Table.from_pylist(horizons))
            )
            self._sort(
                named_df.join(horizons_df, ["source", "name"]), col("horizon"), state
            )
        self._commit(
            replace(
                state,
                batches=state.batches + 1,
                last_batch_id=batch_id,
                last_files=files,
            )
        )

    def _deliveries(self, state: _IntakeState) -> list:
        """Collect one row per delivery in the current batch, bounded by the number of files Spark has just listed."""
        schema = f"source string, time timestamp_ntz, reason string, {ORIGIN_SCHEMA}, latest bigint, rows bigint"
        df = self._read(self._turn(state.batches + 1), schema).filter(
            "file IS NOT NULL"
        )
        aggs = (
            "min(landed) AS landed",
            "max(latest) AS latest",
            "sum(rows) AS rows",
            "collect_set(file) AS files",
        )
        first_due = F.min(when(isnull("reason"), self._closes_at)).alias("first_due")
        return (
            df.groupBy("source", get_delivery_name("file").alias("name"))
            .agg(*map(expr, aggs), first_due)
            .collect()
        )

    def _advance(self, state: _IntakeState, clock: int) -> _IntakeState:
        last_due = clock - (clock - self._wait) % self._width
        return (
            self._commit(replace(state, clock=last_due))
            if last_due > state.clock
            else state
        )

    def _commit(self, state: _IntakeState) -> _IntakeState:
        self._record.write(asdict(state))
        return self._settle(state)

    def _settle(self, state: _IntakeState) -> _IntakeState:
        """Run any pending post-commit steps: publish output, archive input files and close due windows."""
        self._out.publish(
            f"{self._turn(state.batches)}/admitted=false",
            f"{self._side_table}/batch={state.batches}",
        )
        self._pass_on(state)
        for table, files in state.last_files.items():
            self._inbox.retire(table, set(files), f"{state.batches:09d}")
        if state.closed_until < state.clock:
            self._close(state)
            state = replace(
                state, closed_until=state.clock, closings=state.closings + 1
            )
        elif not any(state.last_files.values()):
            return state
        self._record.write(asdict(state := replace(state, last_files={})))
        return state


class RelayIntake(Intake):
    """Forwards each digest to a downstream stream, where Spark holds the window state and closes it by watermark."""

    def admitted(self, condition: str = "true", watermarked: bool = True) -> DataFrame:
        """Stream the digests that match `condition`, with an `event_time` that is never behind the watermark.

        A filter applied afterwards would be pushed below the watermarks and stall the clock. Queries without windows
        can set `watermarked=False` to skip `event_time` and the second scan for clock rows.
        """
        schema = f"{self._digest_schema.toDDL()}, clock bigint"
        path = f"{self._out.path}/{self._own}/admitted"
        df = read_file_stream(self._spark, schema, path, self._inbox.batch_bytes)
        if not watermarked:
            return df.filter(f"clock IS NULL AND ({condition})").drop("clock")
        df = df.withColumn(
            "event_time", timestamp_seconds(coalesce("clock", epoch_seconds("time")))
        )
        delay = f"{self._wait} seconds"
        # Spark uses the minimum of the two watermarks, which is the one driven only by clock rows.
        union_df = df.withWatermark("event_time", delay).union(
            df.filter("clock > 0").withWatermark("event_time", delay)
        )
        # Referencing event_time prevents the optimizer from pushing this filter below the watermarks.
        return union_df.filter(
            f"clock IS NULL AND ({condition}) OR event_time IS NULL"
        ).drop("clock")

    def _as_stored(self, df: DataFrame, state: _IntakeState) -> DataFrame:
        """Add a null `clock` so the clock scan can skip the file by statistics; a file without the column is read."""
        return df.withColumn("clock", lit(None).cast("bigint"))

    def _pass_on(self, state: _IntakeState) -> None:
        self._out.publish(
            f"{self._turn(state.batches)}/admitted=true",
            f"{self._own}/admitted/{state.batches}",
        )

    def _close(self, state: _IntakeState) -> None:
        pq.write_table(
            pa.table({"clock": [state.clock]}), buffer := pa.BufferOutputStream()
        )
        self._out.write(f"{self._own}/draft", buffer.getvalue().to_pybytes())
        self._out.publish(
            f"{self._own}/draft", f"{self._own}/admitted/clock/{state.clock}"
        )


class ClosingWindows(NamedTuple):
    """Windows that close together, with the digests for window indexes `first` to `last`, counted from the epoch.

    `last_digests` covers only the last window and can be read without scanning the others.
    """

    number: int
    digests: DataFrame
    first: int
    last: int
    last_digests: DataFrame


class StatefulIntake(Intake):
    """Carries the digests of open windows across batches using `merge`, and passes due windows to `close`.

    Suited to digests that stay small. It avoids a second stream with its own file source log.
    """

    def __init__(
        self,
        *args,
        merge: Callable[[DataFrame], DataFrame],
        close: Callable[[ClosingWindows], None],
    ):
        super().__init__(*args)
        self._merge, self._on_close = merge, close

    def waiting(self) -> DataFrame:
        """Return the digests whose window is still open."""
        return self._open(self._state())

    def _open(self, state: _IntakeState) -> DataFrame:
        return self._from_window(
            state, (state.closed_until - self._wait) // self._width
        )

    def _from_window(self, state: _IntakeState, window_index: int) -> DataFrame:
        """Read the digests from this window onward. Earlier Parquet pages are skipped if their file has `opens`."""
        schema = f"{self._digest_schema.toDDL()}, opens bigint"
        start = window_index * self._width
        digests = self._read(f"{self._turn(state.batches)}/admitted=true", schema)
        return (
            digests.filter(f"opens >= {start} OR opens IS NULL")
            .filter(self._opens_at >= start)
            .drop("opens")
        )

    def _as_stored(self, df: DataFrame, state: _IntakeState) -> DataFrame:
        """Add open-window state and `opens`, as Spark skips data by integer statistics but not TIMESTAMP_NTZ ones."""
        state_df = self._merge(self._open(state))
        return df.unionByName(state_df, allowMissingColumns=True).withColumn(
            "opens", self._opens_at
        )

    def _close(self, state: _IntakeState) -> None:
        first, end = (
            (clock - self._wait) // self._width
            for clock in (state.closed_until, state.clock)
        )
        is_due = self._closes_at <= state.clock
        digests = self._open(state).filter(is_due)
        last_digests = self._from_window(state, max(first, end - 1))
        self._on_close(
            ClosingWindows(
                state.closings, digests, first, end - 1, last_digests.filter(is_due)
            )
        )
