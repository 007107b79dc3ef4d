import math

import numpy as np
import pyarrow as pa
import pytest

from pulseband.llm import queries
from pulseband.llm.vector_search import VectorIndex, _quantize_vectors, _QuantizedBlock
from tests.duck import assert_equals_sql
from tests.rows import make_df, collect_sorted

VECTORS_SCHEMA = "vec_id long, vector array<double>"


def brute_force_knn(vectors, query_ids, k):
    neighbors = []
    for query_id in sorted(query_ids):
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return neighbors


def test_bounds_contain_exact_scores_and_prune_most_vectors():
    vectors = np.random.default_rng(0).normal(0, 10**7, (2_020, 32)).astype(np.int64)
    query_vectors = vectors[:20]
    vectors = vectors[20:]
    block = pa.scalar({"vec_ids": np.arange(2_000), **_quantize_vectors(vectors)})
    (lower, upper), scores = (
        _QuantizedBlock(block, 32).bounds(np.full(20, -1), query_vectors),
        query_vectors @ vectors.T,
    )
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper >= np.sort(lower)[:, -5:-4]).mean() < 0.02


def test_multi_block_search_matches_brute_force_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = {
        vec_id: rng.integers(-40, 40, 6).tolist() if vec_id % 3 else [30] * 6
        for vec_id in range(-50, 850)
    }
    vectors |= {
        850: [0] * 6,
        860: [],
        870: [2**30, -(2**30)],
        880: [2**30 - 1, -(2**30), 1, 1, 1, 1, 1],
    }
    invalid_rows = [
        (None, [99] * 6),
        (900, None),
        (910, [99, None]),
        (920, [math.nan]),
        (930, [math.inf]),
        (10, [99] * 6),
    ]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*vectors.items(), *invalid_rows, (20, vectors[20])]
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS block", "2 AS score")
    neighbors_df = VectorIndex(vectors_df, block_rows=50).search(
        vectors_df.filter("vec_id % 10 = 0"), 5, batch_components=400
    )
    assert collect_sorted(neighbors_df) == brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 5
    )


@pytest.mark.parametrize("vectors", [{}, {0: [1]}, {0: [1, 2], 1: [-3, 1], 2: [1, -1]}])
def test_returns_all_candidates_when_fewer_than_k(spark, vectors):
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    assert collect_sorted(
        VectorIndex(vectors_df, block_rows=1).search(vectors_df, 5)
    ) == brute_force_knn(vectors, vectors, 5)


def test_supports_any_vector_magnitude_unless_returned_score_overflows(spark):
    vectors = {
        0: [256, 0],
        1: [2_560_000_000, 0],
        50: [0, 2_560_000_000],
        2: [-(2**80), -(2**80)],
        3: [1, 1],
    }
    vectors |= {100: [0, 0, 2**70, 2**70, 1], 4: [0, 0, 2**70, -(2**70), 7]}
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, list(map(float, vector))) for vec_id, vector in vectors.items()],
    )
    index = VectorIndex(vectors_df)
    assert collect_sorted(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 5)
    ) == brute_force_knn(vectors, [0, 50, 100], 5)
    with pytest.raises(Exception, match="query 0 with vector 2 does not fit"):
        index.search(vectors_df.filter("vec_id = 0"), 6)


def test_top_inner_products_query_matches_reference_sql(spark, large_dir):
    assert_equals_sql(
        queries.top_inner_products(spark, large_dir).toArrow(),
        queries.TOP_INNER_PRODUCTS_SQL,
        large_dir,
    )
