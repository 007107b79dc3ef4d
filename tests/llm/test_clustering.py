import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from pulseband.llm import queries
from pulseband.llm.clustering import cluster_vectors, progressive_search, walsh_hadamard
from pulseband.llm.whole_numbers import scale_and_floor
from tests.rows import make_df, collect_sorted


def brute_force_kmeans(rows, k, rounds, seed):
    """Run exhaustive k-means in Python integers; return each row's (id, cluster, squared distance) and the centroids."""

    def seeded_sort_key(row):
        return row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    def find_nearest_centroid(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    centroids = [vector for _, vector in sorted(rows, key=seeded_sort_key)[:k]]
    for _ in range(rounds):
        clusters = [find_nearest_centroid(vector)[1] for _, vector in rows]
        for cluster_id in set(clusters):
            members = [
                vector
                for (_, vector), cluster in zip(rows, clusters)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)[::-1]) for vec_id, vector in rows
    ], centroids


def add_inertias(assignments):
    def null_on_overflow(value):
        return value if value < 2**63 else None

    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    return Counter(
        (*row[:2], *map(null_on_overflow, (row[2], inertias[row[1]], inertias.total())))
        for row in assignments
    )


def make_vectors_df(spark, rows):
    as_doubles = [
        (vec_id, vector and [x if x is None else float(x) for x in vector])
        for vec_id, vector in rows
    ]
    df = make_df(spark, "vec_id long, vector array<double>", as_doubles)
    return df.selectExpr(
        "*", "'extra' AS cluster", "'extra' AS distance", "'extra' AS sums"
    ).repartition(3)


def assert_equals_brute_force(spark, rows, k, ignored=(), dimensions=8):
    clustering = cluster_vectors(
        make_vectors_df(spark, [*rows, *ignored]), k, rounds=3, dimensions=dimensions
    )
    assignments, centroids = brute_force_kmeans(rows, k, rounds=3, seed=0)
    assert clustering.centroids.tolist() == centroids
    assert Counter(collect_sorted(clustering.assignments())) == add_inertias(
        assignments
    )


def test_walsh_hadamard_is_orthogonal_and_sequency_ordered():
    basis = walsh_hadamard(np.eye(64, dtype=np.int64))
    assert (basis @ basis.T == 64 * np.eye(64)).all()
    assert np.count_nonzero(np.diff(basis, axis=0), axis=0).tolist() == list(range(64))


def test_progressive_search_prunes_most_centroids_but_keeps_ties():
    rng = np.random.default_rng(0)
    vectors, centroids = (
        rng.integers(-9, 10, (count, 64)).cumsum(axis=1) for count in (500, 20)
    )
    centroids = np.vstack([centroids, centroids])
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    rows, candidates, distances = progressive_search(vectors, centroids)
    assert (distances == exact[rows, candidates]).all()
    assert {*zip(*np.nonzero(exact == exact.min(axis=1, keepdims=True)))} <= {
        *zip(rows, candidates)
    }
    assert len(rows) < 0.1 * exact.size


def test_handles_ties_duplicates_empty_clusters_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.integers(-2, 2, 8).tolist() if vec_id % 2 else [-1] * 8)
        for vec_id in range(-20, 180)
    ]
    rows += [rows[1], rows[1], (5, [7] * 8), (None, [-3] * 8)]
    invalid_vectors = [
        None,
        [],
        [0] * 7,
        [0] * 9,
        *([value] + [0] * 7 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    assert_equals_brute_force(
        spark, rows, 8, ignored=enumerate(invalid_vectors, start=1_000)
    )


@pytest.mark.parametrize("largest", [2**28, 2**130])
def test_large_components_do_not_overflow(spark, largest):
    rows = [
        (vec_id, [vec_id, -largest * (vec_id % 5 == 0) * (vec_id % 3), 3, vec_id % 7])
        for vec_id in range(40)
    ]
    assert_equals_brute_force(spark, rows, 3, dimensions=4)


@pytest.mark.parametrize("rows", [[], [(None, [2] * 8), (4, [1] * 8)]])
def test_handles_fewer_vectors_than_clusters(spark, rows):
    assert_equals_brute_force(spark, rows, 8)


def test_scale_and_floor_handles_any_magnitude(spark):
    df = make_df(
        spark,
        "embedding array<float>",
        [([0.5, -0.0001, None, -math.inf, 2.0**100],), (None,)],
    )
    assert collect_sorted(df.select(scale_and_floor("embedding", 1024))) == [
        (None,),
        ([512, -1, None, -math.inf, 2.0**110],),
    ]


def test_centroid_clusters_query_matches_brute_force(spark, small_dir):
    embeddings = collect_sorted(
        queries.read(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    assignments, centroids = brute_force_kmeans(rows, k=8, rounds=10, seed=3)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = sorted((*row, digests[row[1]]) for row in add_inertias(assignments))
    assert collect_sorted(queries.centroid_clusters(spark, small_dir)) == expected
