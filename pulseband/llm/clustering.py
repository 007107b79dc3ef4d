"""Exact integer k-means with progressive nearest-centroid search in the Walsh-Hadamard domain.

The transform uses only addition and subtraction, so it is exact, and it scales every squared distance by the number
of dimensions. Coefficients are ordered from coarse to fine. The partial distance over the leading coefficients is a
lower bound on the full distance, and a centroid is pruned once that bound strictly exceeds a known full distance. The
remaining candidates are evaluated over all coefficients, so ties are detected.

Each iteration is one pass over the stored vectors. Tasks pre-aggregate their vectors per cluster before the shuffle,
so skewed cluster sizes are safe, and only the centroids are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    every,
    forall,
    isnotnull,
    lit,
    map_from_entries,
    sha2,
    size,
    struct,
    when,
)

from pulseband.llm.batches import ddl_to_arrow_schema, map_slices, iter_slices
from pulseband.llm.whole_numbers import to_int64_array, to_python_ints
from pulseband.runtime import store, ship_package

# Number of coefficients in the first search stage. Each later stage doubles it.
_COARSEST_DIMENSIONS = 4

# Sums are split into digits of this many bits so Spark can aggregate arbitrarily large values without overflow.
_DIGIT_BITS = 32
_DIGITS_SCHEMA = "entry int, place int, digit long"


def _apply_butterflies(vectors: np.ndarray) -> np.ndarray:
    for _ in range(vectors.shape[1].bit_length() - 1):
        even, odd = vectors[:, ::2], vectors[:, 1::2]
        vectors = np.hstack([even + odd, even - odd])
    return vectors


@cache
def _sequency_order(dimensions: int) -> np.ndarray:
    basis = _apply_butterflies(np.eye(dimensions, dtype=np.int64))
    return np.argsort(np.count_nonzero(np.diff(basis, axis=0), axis=0))


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Return the unnormalized transform of each row, in sequency order. The row length must be a power of two."""
    return _apply_butterflies(vectors)[:, _sequency_order(vectors.shape[1])]


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def progressive_search(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector index, centroid index and squared distance of each pair that survives pruning."""
    dimensions = vectors.shape[1]
    vector_coeffs = walsh_hadamard(vectors)
    centroid_coeffs = walsh_hadamard(centroids)
    stage_ends = sorted(
        {
            min(_COARSEST_DIMENSIONS << level, dimensions)
            for level in range(dimensions.bit_length())
        }
    )
    lower_bounds = _squared_norms(
        vector_coeffs[:, None, : stage_ends[0]] - centroid_coeffs[:, : stage_ends[0]]
    )
    upper_bounds = _squared_norms(
        vector_coeffs - centroid_coeffs[lower_bounds.argmin(axis=1)]
    )
    rows, candidates = np.nonzero(lower_bounds <= upper_bounds[:, None])
    distances = lower_bounds[rows, candidates]
    for start, end in pairwise(stage_ends):
        distances = distances + _squared_norms(
            vector_coeffs[rows, start:end] - centroid_coeffs[candidates, start:end]
        )
        within_bound = distances <= upper_bounds[rows]
        rows = rows[within_bound]
        candidates = candidates[within_bound]
        distances = distances[within_bound]
    return rows, candidates, distances // dimensions


def _find_nearest_centroids(
    batch: pa.RecordBatch, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's vectors as overflow-safe integers, their nearest centroids, and the squared distances."""
    dimensions = centroids.shape[1]
    vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
    if max(int(np.abs(vectors).max()), np.abs(centroids).max()) * dimensions < 1 << 30:
        vectors = vectors.astype(np.int64)
        centroids = centroids.astype(np.int64)
    else:
        vectors = to_python_ints(vectors)
    rows, candidates, distances = progressive_search(vectors, centroids)
    min_distances = np.minimum.reduceat(
        distances, np.searchsorted(rows, np.arange(len(vectors)))
    )
    is_nearest = distances == min_distances[rows]
    return (
        vectors,
        candidates[is_nearest][
            np.searchsorted(rows[is_nearest], np.arange(len(vectors)))
        ],
        min_distances,
    )


def _iter_digits(number: int) -> Iterator[int]:
    while abs(number) >> _DIGIT_BITS:
        number, digit = divmod(number, 1 << _DIGIT_BITS)
        yield digit
    yield number


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, moving the centroid of each non-empty cluster to the floor of its mean."""
    shape = (len(centroids), centroids.shape[1] + 1)
    arrow_schema = ddl_to_arrow_schema(_DIGITS_SCHEMA)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            points, clusters, _ = _find_nearest_centroids(chunk, centroids)
            for cluster, count in zip(*np.unique(clusters, return_counts=True)):
                sums[cluster] += to_python_ints(
                    np.append(points[clusters == cluster].sum(axis=0), count)
                )
        digits = [
            (entry, *digit)
            for entry, number in enumerate(sums.flat)
            for digit in enumerate(_iter_digits(number))
        ]
        yield pa.record_batch(list(zip(*digits)), schema=arrow_schema)

    totals = np.zeros(shape, object)
    digits = (
        vectors.select("vector")
        .mapInArrow(sum_partition, _DIGITS_SCHEMA)
        .groupBy("entry", "place")
        .sum("digit")
    )
    for entry, place, digit in digits.collect():
        totals.flat[entry] += digit << (_DIGIT_BITS * place)
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def _sum_or_null(column_name: str) -> Column:
    """Sum a column, returning null if the total overflows 64 bits or any input is null (already overflowed)."""
    total = F.sum(col(column_name).cast("decimal(28, 0)")).try_cast("long")
    return when(every(isnotnull(column_name)), total)


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: the stored `vectors` and their `centroids`, held as rows of Python integers."""

    vectors: DataFrame
    centroids: np.ndarray

    def assignments(self) -> DataFrame:
        """Return each vector's `vec_id`, nearest `cluster` and squared `distance`. Ties go to the lowest cluster id.

        `cluster_inertia` and `inertia` are the per-cluster and overall distance sums. Values beyond 64 bits are null.
        """
        centroids = self.centroids

        def assign_clusters(batch: pa.RecordBatch) -> dict:
            _, clusters, distances = _find_nearest_centroids(batch, centroids)
            return {
                "vec_id": batch["vec_id"],
                "cluster": clusters,
                "distance": to_int64_array(distances),
            }

        assigned = store(
            map_slices(
                self.vectors, assign_clusters, "vec_id long, cluster int, distance long"
            ),
            "assignments",
        )
        clusters = assigned.groupBy("cluster").agg(
            _sum_or_null("distance").alias("inertia")
        )
        by_cluster = map_from_entries(collect_list(struct("cluster", "inertia"))).alias(
            "by_cluster"
        )
        sums = clusters.select(
            struct(by_cluster, _sum_or_null("inertia").alias("overall"))
        ).scalar()
        inertia_exprs = (
            "sums.by_cluster[cluster] AS cluster_inertia",
            "sums.overall AS inertia",
        )
        return assigned.withColumn("sums", sums).selectExpr(
            *assigned.columns, *inertia_exprs
        )


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, dimensions: int = 64, seed: int = 0
) -> Clustering:
    """Fit `k` centroids to `vectors` (`vec_id`, and a `vector` of integer-valued doubles of any magnitude).

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, in that order. Fewer than
    `k` vectors yield fewer centroids. The centroid of an empty cluster is left unchanged.

    Only vectors with exactly `dimensions` non-null, finite components are used. Duplicate rows and ids are not
    deduplicated, and rows with a null id sort last during initialization. Extra columns are ignored, regardless of
    their names. An empty input produces no centroids and no assignments.
    """
    if dimensions.bit_count() != 1:
        raise ValueError(
            f"The transform needs a power of two as the number of components, not {dimensions}."
        )
    ship_package(vectors.sparkSession)
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<double>")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_df = store(
        typed_df.filter((size("vector") == dimensions) & is_finite), "vectors"
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        valid_df.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).collect()
    )
    centroids = to_python_ints(
        np.array([row.vector for row in initial_rows]).reshape(-1, dimensions)
    )
    for _ in range(rounds if initial_rows else 0):
        centroids, previous_centroids = (
            _update_centroids(valid_df, centroids),
            centroids,
        )
        if (centroids == previous_centroids).all():
            break
    return Clustering(valid_df, centroids)
