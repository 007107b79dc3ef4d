"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    element_at,
    expr,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
)

from pulseband.llm.batches import (
    Ragged,
    ddl_to_arrow_schema,
    to_binary_array,
    to_ragged_bytes,
    expand_counts,
    iter_slices,
)
from pulseband.llm.packing_plan import PackingStrategy, plan_windows
from pulseband.llm.tokens import TOKEN_ID_DTYPE, TEXT_SLICE_BYTES, Vocabulary
from pulseband.runtime import broadcast_if_small, materialize, store, ship_package

_PIECES_SCHEMA = "task long, size long, number long, doc_id long, start long, length long, doc_tokens long, ids binary"


def _runs(spark: SparkSession, plan: Counter[PackingStrategy]) -> DataFrame:
    """Build a lookup table from piece `size` to its runs in the packing plan.

    A run assigns pieces from `first_rank` onwards to sequences from `first_sequence` onwards, `each` per sequence.
    """
    runs = {}
    next_rank = Counter()
    next_sequence_id = 0
    for strategy, repeats in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(strategy).items():
            runs.setdefault(size, []).append(
                (next_rank[size], per_sequence, next_sequence_id)
            )
            next_rank[size] += per_sequence * repeats
        next_sequence_id += repeats
    run_type = pa.struct(
        dict.fromkeys(["first_rank", "each", "first_sequence"], pa.int64())
    )
    columns = {
        "size": pa.array(runs, pa.int64()),
        "runs": pa.array(runs.values(), pa.list_(run_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def _tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, window: int, grain: int
) -> DataFrame:
    """Tokenize `docs` and split them into pieces. Each task numbers its pieces per `size` to avoid sorting all token ids."""
    ship_package(docs.sparkSession)
    arrow_schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        size_counters = defaultdict(count)
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(batch, TEXT_SLICE_BYTES)
        ):
            token_bytes = to_ragged_bytes(vocabulary.encode(batch_slice["text"]))
            doc_tokens = token_bytes.sizes // TOKEN_ID_DTYPE.itemsize
            rows, piece_idx = expand_counts(-(-doc_tokens // window))
            lengths = np.minimum(doc_tokens[rows] - piece_idx * window, window)
            sizes = -(-lengths // grain)
            pieces = {
                "task": np.full(len(rows), TaskContext.get().partitionId()),
                "size": sizes,
                "number": [next(size_counters[size]) for size in sizes.tolist()],
                "doc_id": batch_slice["doc_id"].take(rows),
                "start": piece_idx * window,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": to_binary_array(
                    Ragged.of_sizes(token_bytes.values.view(TOKEN_ID_DTYPE), lengths)
                ),
            }
            yield pa.RecordBatch.from_pydict(pieces, arrow_schema)

    return store(
        docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            tokenize_partition, _PIECES_SCHEMA
        ),
        "pieces",
    )


def _assign_sequence_ids(pieces: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """Add a `sequence_id` to every piece. Only the histogram of piece sizes is collected to the driver for planning."""
    counts = materialize(pieces.groupBy("size", "task").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for size, total in counts.groupBy("size").sum("count").collect():
        histogram[size] = total
    runs = _runs(pieces.sparkSession, plan_windows(histogram, max_depth))

    task_offset = F.sum("count").over(Window.partitionBy("size").orderBy("task")) - col(
        "count"
    )
    first_ranks = broadcast_if_small(
        counts.select("size", "task", task_offset.alias("rank"))
    )
    ranked = pieces.join(first_ranks, ["size", "task"]).withColumn(
        "rank", col("rank") + col("number")
    )
    matching_run = element_at(
        F.filter("runs", lambda run: run["first_rank"] <= col("rank")), -1
    )
    planned = ranked.join(broadcast(runs), "size").withColumn("run", matching_run)
    return planned.withColumn(
        "sequence_id", expr("run.first_sequence + (rank - run.first_rank) DIV run.each")
    )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    pad_id: int = 0,
    grain: int = 8,
    max_depth: int = 3,
) -> DataFrame:
    """Pack `docs` into rows with a zero-based `sequence_id`, `ids` padded to `window` tokens, and `pieces`.

    Documents are split only at multiples of `window`. The plan combines up to `max_depth` pieces per sequence, or more
    when packing leftovers. Lengths are rounded up to multiples of `grain` tokens for planning, but pieces are stored
    contiguously. Each piece records its `doc_id`, its `start` and `length` in that document, the document's token
    count (`doc_tokens`) and its `offset` in the sequence.

    Every row is packed, including duplicates and rows with a null `doc_id`. Null or empty text yields only the
    end-of-text token, and empty input yields no sequences. Pieces of equal size are assigned in input order. Very long
    texts span as many sequences as needed. Other columns are ignored, regardless of their names.
    """
    if window % grain:
        raise ValueError("The window must be a multiple of the grain.")
    pieces = _assign_sequence_ids(
        _tokenize_and_split(docs, vocabulary, window, grain), window // grain, max_depth
    )
    piece = struct("doc_id", "start", "length", "doc_tokens", "ids")
    fills_window = col("size") == window // grain
    full_sequences = pieces.filter(fills_window).select(
        "sequence_id", array(piece).alias("members")
    )
    grouped_pieces = (
        pieces.filter(~fills_window).repartition("sequence_id").groupBy("sequence_id")
    )
    sequences = full_sequences.union(
        grouped_pieces.agg(sort_array(collect_list(piece)))
    )

    def to_piece_metadata(member: Column, index: Column) -> Column:
        offset = aggregate(
            F.slice("members.length", 1, index),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return member.dropFields("ids").withField("offset", offset)

    ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        transform("members", to_piece_metadata).alias("pieces"),
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with its slice of `ids` and their CRC32 checksum."""

    def with_ids(piece: Column) -> Column:
        start, length = (
            piece[name] * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", start + 1, length))

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_ids)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
