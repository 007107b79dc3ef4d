"""Exact top-k search by inner product, over a vector-approximation file (Weber, Schek and Blott, 1998).

Vectors are stored in blocks. Each block holds the exact vectors and their quantized approximations, with a six-bit
cell index per component. The cell boundaries give a lower and an upper bound on every score.

The index is never shuffled for the scan; queries are broadcast in batches of bounded size. The scan reads only the
approximations. For each query it yields a *threshold* that at least k vectors are guaranteed to reach, and the few
candidates that could exceed it. It runs in waves of increasing size, each starting from the previous thresholds, so
its output per query grows only logarithmically with the index size. Candidates are then rescored exactly by descending
upper bound (ascending lower bound of the distance `-score`) until the k-th result exceeds the next bound.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    forall,
    format_string,
    greatest,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    size,
    xxhash64,
)

from pulseband.llm.batches import ddl_to_arrow_schema, expand_counts, map_slices
from pulseband.llm.whole_numbers import to_int64_array, to_python_ints
from pulseband.runtime import (
    materialize,
    new_scratch_folder,
    spread,
    store,
    ship_package,
    union_all,
)

CELL_BITS = 6

# Each wave of the scan multiplies the total number of scanned blocks by this factor.
WAVE_GROWTH = 16

_QUERY_BATCH_SIZE = 256

# Broadcast a batch's per-block query and candidate lists if they total at most this many 32-bit values.
_MAX_BROADCAST_VALUES = 1 << 24

_INDEX_SCHEMA = (
    "block long, lows array<double>, highs array<double>, cells binary, vec_ids array<long>, "
    "vectors array<array<double>>"
)

# If `block` is null, `bound` is a lower bound on one of the query's scores; otherwise it is the query's upper bound in
# that block. If `query` is null, `places` lists the positions of the block's candidate vectors across all queries.
_CANDIDATE_SCHEMA = "query int, block long, bound double, places array<int>"

# If a score overflows 64 bits, `score` is null and `overflow` holds its sign.
_SCORE_SCHEMA = "query_id long, vec_id long, score long, overflow int"
_BIT_WEIGHTS = 1 << np.arange(CELL_BITS, dtype=np.uint8)


class _QueryBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


def _usable(df: DataFrame) -> DataFrame:
    """Drop rows with a null id or with null or non-finite components, then deduplicate by id."""
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<double>")
    )
    valid_df = typed_df.filter(
        isnotnull("vec_id")
        & forall("vector", lambda component: F.abs(component) < float("inf"))
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _to_padded_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to `dimensions`."""
    lists = vectors.combine_chunks()
    rows, columns = expand_counts(lists.value_lengths().to_numpy())
    matrix = np.zeros((len(lists), max(dimensions, columns.max(initial=0) + 1)))
    matrix[rows, columns] = lists.flatten().to_numpy()
    return matrix[:, :dimensions]


def _quantize_vectors(vectors: np.ndarray) -> dict:
    """Quantize each dimension into equal-frequency cells, each bounded by its minimum and maximum value."""
    sorted_values = np.sort(vectors, axis=0)
    quantiles = sorted_values[np.arange(1, 1 << CELL_BITS) * len(vectors) >> CELL_BITS]
    cells = np.stack(
        [
            np.searchsorted(*column, side="right")
            for column in zip(quantiles.T, vectors.T)
        ],
        axis=1,
    )
    lows = np.vstack([sorted_values[:1], quantiles]).astype(float)
    highs = lows.copy()
    np.maximum.at(highs, (cells, np.arange(vectors.shape[1])), vectors)
    packed = np.packbits(cells.astype(np.uint8)[..., None] & _BIT_WEIGHTS).tobytes()
    return {"lows": lows.ravel(), "highs": highs.ravel(), "cells": packed}


class _QuantizedBlock:
    """The unpacked quantized vectors of one index block."""

    def __init__(self, block: pa.StructScalar, dimensions: int):
        self.vec_ids = block["vec_ids"].values.to_numpy()
        packed = np.frombuffer(block["cells"].as_py(), np.uint8)
        bits = np.unpackbits(packed, count=len(self.vec_ids) * dimensions * CELL_BITS)
        codes = bits.reshape(-1, dimensions, CELL_BITS) @ _BIT_WEIGHTS
        cell_indices = codes.astype(np.intp) * dimensions + np.arange(dimensions)
        low, high = (
            block[field].values.to_numpy()[cell_indices] for field in ("lows", "highs")
        )
        rounding_error = (
            4 * dimensions * np.finfo(float).eps * np.maximum(np.abs(low), np.abs(high))
        )
        self._middles = (low / 2 + high / 2).T
        self._radii = (high / 2 - low / 2 + rounding_error).T

    def bounds(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair. Both are -inf for self-matches."""
        estimate = queries @ self._middles
        margin = np.abs(queries) @ self._radii
        if not np.isfinite(estimate.sum()):
            estimate, margin = np.zeros_like(estimate), np.inf
        lower = estimate - margin
        upper = estimate + margin
        is_self_match = query_ids[:, None] == self.vec_ids
        lower[is_self_match] = upper[is_self_match] = -np.inf
        return lower, upper


def _split_into_chunks(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(indices), _QUERY_BATCH_SIZE)
    ]


def _compute_exact_scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    if max(np.abs(vectors).max(), 1) * max(np.abs(query).sum(), 1) < 2.0**62:
        return (vectors.astype(np.int64) @ query.astype(np.int64)).tolist()
    return (to_python_ints(vectors) @ to_python_ints(query)).tolist()


def _scan(
    blocks: DataFrame, query_batch: Broadcast, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Return score bounds and candidates in `blocks` for a query batch, pruned by `thresholds` from earlier waves."""
    arrow_schema = ddl_to_arrow_schema(_CANDIDATE_SCHEMA)

    def make_batch(**columns) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        return pa.RecordBatch.from_pydict(
            {name: columns.get(name, pa.nulls(n_rows)) for name in arrow_schema.names},
            arrow_schema,
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = query_batch.value
        top_k_lower = np.repeat(thresholds[:, None], k, axis=1)
        for block in (block for batch in batches for block in batch.to_struct_array()):
            quantized = _QuantizedBlock(block, queries.vectors.shape[1])
            block_id = block["block"].as_py()
            is_candidate = np.zeros(len(quantized.vec_ids), bool)
            for query_indices in _split_into_chunks(np.arange(len(thresholds))):
                lower, upper = quantized.bounds(
                    queries.ids[query_indices], queries.vectors[query_indices]
                )
                has_candidates = upper.max(axis=1) >= top_k_lower[query_indices].min(
                    axis=1
                )
                query_indices = query_indices[has_candidates]
                lower = lower[has_candidates]
                upper = upper[has_candidates]
                top_k_lower[query_indices] = np.partition(
                    np.hstack([top_k_lower[query_indices], lower]), -k
                )[:, -k:]
                is_candidate |= (
                    upper >= top_k_lower[query_indices].min(axis=1, keepdims=True)
                ).any(axis=0)
                yield make_batch(
                    query=query_indices,
                    block=np.full(len(query_indices), block_id),
                    bound=upper.max(axis=1),
                )
            yield make_batch(
                block=[block_id], places=[np.flatnonzero(is_candidate).tolist()]
            )
        is_improved = top_k_lower > thresholds[:, None]
        yield make_batch(
            query=np.nonzero(is_improved)[0], bound=top_k_lower[is_improved]
        )

    return store(
        blocks.drop("vectors").mapInArrow(scan_partition, _CANDIDATE_SCHEMA),
        "score-bounds",
    )


def _rescore_candidates(
    candidates: DataFrame, query_batch: Broadcast, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Return the top k exact scores per query and block, among vectors whose upper bound reaches the threshold."""

    def rescore_block(batch: pa.RecordBatch) -> dict:
        (block,), queries, results = batch.to_struct_array(), query_batch.value, []
        quantized = _QuantizedBlock(block, queries.vectors.shape[1])
        positions = block["places"].values.to_numpy()
        vec_ids = quantized.vec_ids[positions]
        exact_vectors = (
            block["vectors"].values.flatten().to_numpy().reshape(len(positions), -1)
        )
        for query_indices in _split_into_chunks(block["visitors"].values.to_numpy()):
            for query, upper in zip(
                query_indices,
                quantized.bounds(
                    queries.ids[query_indices], queries.vectors[query_indices]
                )[1][:, positions],
            ):
                pending = np.flatnonzero(
                    (upper >= thresholds[query]) & (vec_ids != queries.ids[query])
                )
                pending, nearest, chunk_size = (
                    pending[np.argsort(-upper[pending])],
                    [],
                    k,
                )
                while len(pending) and (
                    len(nearest) < k or -float(upper[pending[0]]) <= nearest[-1][0]
                ):
                    chunk = pending[:chunk_size]
                    pending = pending[chunk_size:]
                    chunk_size = 2 * chunk_size
                    distances = _compute_exact_scores(
                        exact_vectors[chunk], -queries.vectors[query]
                    )
                    nearest = sorted(
                        [*nearest, *zip(distances, vec_ids[chunk].tolist())]
                    )[:k]
                results += [
                    (queries.ids[query], vec_id, -distance)
                    for distance, vec_id in nearest
                ]
        query_ids, neighbor_ids, scores = np.array(results, object).reshape(-1, 3).T
        int64_scores = to_int64_array(scores)
        overflow = np.where(int64_scores.is_valid(), 0, np.sign(scores))
        return {
            "query_id": query_ids,
            "vec_id": neighbor_ids,
            "score": int64_scores,
            "overflow": overflow,
        }

    return map_slices(candidates, rescore_block, _SCORE_SCHEMA, limit=1)


class VectorIndex:
    """An index over `vectors` (`vec_id` and an integer-valued `vector`), persisted in the shared directory.

    Components are stored as doubles and may have any magnitude. Vectors and queries are dropped if their id or vector
    is null, or if a component is null or non-finite. Short vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector that sorts first. Other columns are ignored regardless of their names.
    """

    def __init__(self, vectors: DataFrame, block_rows: int = 4096):
        ship_package(vectors.sparkSession)
        vectors = _usable(vectors)
        arrow_schema = ddl_to_arrow_schema(_INDEX_SCHEMA)
        n_rows, dimensions = vectors.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        self._blocks = 1 + n_rows // block_rows
        self._dimensions = dimensions

        def build_block(group: pa.Table) -> pa.Table:
            matrix = _to_padded_matrix(group["vector"], dimensions)
            block = {
                "block": group["block"][0],
                "vec_ids": group["vec_id"].to_numpy(),
                "vectors": list(matrix),
            }
            return pa.Table.from_pylist(
                [block | _quantize_vectors(matrix)], arrow_schema
            )

        blocks = spread(
            vectors.withColumn("block", pmod(xxhash64("vec_id"), lit(self._blocks))),
            "block",
        )
        self._index = store(
            blocks.groupBy("block").applyInArrow(build_block, _INDEX_SCHEMA),
            "vector-index",
        )

    def search(
        self, queries: DataFrame, k: int, batch_components: int = 1 << 21
    ) -> DataFrame:
        """Return up to `k` top-scoring vectors per query, as `query_id`, `rank`, `vec_id` and `score`.

        `queries` has the same columns as the indexed table. Self-matches (same id) are excluded, and ties are
        broken by the smaller `vec_id`. Scores are exact, and the search fails only if a returned score overflows 64
        bits. An empty index or empty `queries` produces no rows. The driver collects and broadcasts one query batch
        at a time, each with about `batch_components` vector components.
        """
        spark = queries.sparkSession
        queries = _usable(queries)
        n_batches = 1 + queries.count() * self._dimensions // batch_components
        output_path = new_scratch_folder(spark, "scores")
        for batch_id in range(n_batches):
            query_table = queries.filter(
                pmod(xxhash64("vec_id", lit(n_batches)), lit(n_batches)) == batch_id
            ).toArrow()
            batch = _QueryBatch(
                query_table["vec_id"].to_numpy(),
                _to_padded_matrix(query_table["vector"], self._dimensions),
            )
            broadcast_batch = spark.sparkContext.broadcast(batch)
            self._search_batch(broadcast_batch, len(query_table), k).write.mode(
                "append"
            ).parquet(output_path)
            broadcast_batch.unpersist()
        return spark.read.parquet(output_path)

    def _search_batch(
        self, query_batch: Broadcast, n_queries: int, k: int
    ) -> DataFrame:
        spark = self._index.sparkSession
        thresholds = np.full(n_queries, -np.inf)
        waves = []
        n_scanned = 0
        bound_rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("bound"))
        )
        while n_scanned < self._blocks:
            wave_end = max(n_scanned * WAVE_GROWTH, 1)
            waves.append(
                _scan(
                    self._index.filter(f"block >= {n_scanned} AND block < {wave_end}"),
                    query_batch,
                    thresholds,
                    k,
                )
            )
            kth_bounds = (
                union_all(waves)
                .filter("block IS NULL")
                .withColumn("place", bound_rank)
                .filter(f"place = {k}")
            )
            updates = kth_bounds.select("query", "bound").toArrow()
            n_scanned = wave_end
            thresholds = thresholds.copy()
            thresholds[updates["query"].to_numpy()] = updates["bound"].to_numpy()

        thresholds_df = spark.createDataFrame(
            pa.table({"query": np.arange(n_queries), "floor": thresholds})
        )
        block_bounds = (
            union_all(waves)
            .filter("block IS NOT NULL")
            .join(broadcast(thresholds_df), "query", "left")
        )
        probes = block_bounds.filter("query IS NULL OR bound >= floor").groupBy("block")
        probes = probes.agg(
            collect_list("query").alias("visitors"),
            any_value("places", True).alias("places"),
        )
        probes = materialize(probes.filter("size(visitors) > 0"))
        (n_values,) = probes.selectExpr(
            "ifnull(sum(size(visitors) + size(places)), 0)"
        ).first()
        probed_blocks = self._index.join(
            broadcast(probes) if n_values <= _MAX_BROADCAST_VALUES else probes, "block"
        )
        candidates = probed_blocks.withColumn(
            "vectors", expr("transform(places, place -> vectors[place])")
        )

        score_window = Window.partitionBy("query_id").orderBy(
            desc("overflow"), desc("score"), "vec_id"
        )
        ranked = _rescore_candidates(candidates, query_batch, thresholds, k).withColumn(
            "rank", row_number().over(score_window)
        )
        error_message = format_string(
            "The score of query %d with vector %d does not fit 64 bits.",
            "query_id",
            "vec_id",
        )
        score = coalesce("score", raise_error(error_message)).alias("score")
        return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", score)
