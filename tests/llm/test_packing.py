from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest

from pulseband.llm import queries
from pulseband.llm.packing import pack, unpack_sequences
from pulseband.llm.packing_plan import (
    enumerate_full_strategies,
    non_negative_least_squares,
    plan_windows,
)
from tests.llm.corpus import (
    crc32,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import collect_sorted


def test_enumerates_all_strategies_that_fill_window_up_to_max_depth():
    candidates = [
        strategy
        for depth in (1, 2, 3)
        for strategy in combinations_with_replacement(range(14, 0, -1), depth)
    ]
    assert sorted(enumerate_full_strategies(14, 3)) == sorted(
        strategy for strategy in candidates if sum(strategy) == 14
    )


@pytest.mark.parametrize("shape", [(30, 8), (12, 60)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(1)
    matrix = rng.random(shape)
    target = rng.normal(1, 1, shape[0])
    x = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ x) @ matrix
    assert (
        x.min() >= 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[x > 0]).max() < 1e-8
    )


@pytest.mark.parametrize("most", [1, 2, 5, 1_000, 10**11])
def test_plan_covers_length_histogram_exactly(most):
    histogram = np.append(0, np.random.default_rng(most).integers(most, size=40))
    plan = plan_windows(histogram)
    packed_counts = np.zeros(41, np.int64)
    for strategy, repeats in plan.items():
        assert 0 < sum(strategy) <= 40 and repeats > 0
        packed_counts += repeats * np.bincount(strategy, minlength=41)
    assert packed_counts.tolist() == histogram.tolist()


def test_plan_finds_full_windows_missed_by_greedy_longest_first():
    assert plan_windows(np.bincount([4] * 100 + [3] * 200, minlength=11)) == {
        (4, 3, 3): 100
    }


@pytest.mark.parametrize("seed", range(3))
def test_plan_is_within_one_percent_of_optimal_packing(seed):
    strategies = list(enumerate_full_strategies(40, 3))
    optimal = [
        strategies[i]
        for i in np.random.default_rng(seed).integers(len(strategies), size=5_000)
    ]
    plan = plan_windows(np.bincount(np.concatenate(optimal), minlength=41))
    assert len(optimal) <= sum(plan.values()) <= 1.01 * len(optimal)


def test_packs_every_token_exactly_once_into_padded_sequences(
    spark, vocabulary, encode
):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, doc_id % 150) if doc_id % 3 else "tied")
        for doc_id in range(300)
    ]
    packed_df = pack(
        make_documents_df(spark, rows), vocabulary, window=128, pad_id=9, grain=4
    )
    sequences, actual = packed_df.collect(), Counter()
    for sequence in sequences:
        ids, offsets = np.frombuffer(sequence.ids, "<u4").tolist(), [
            0,
            *accumulate(p.length for p in sequence.pieces),
        ]
        assert [piece.offset for piece in sequence.pieces] == offsets[:-1]
        assert len(ids) == 128 and ids[offsets[-1] :] == [9] * (128 - offsets[-1])
        actual.update(
            (p.doc_id, p.start, p.doc_tokens, crc32(ids[p.offset :][: p.length]))
            for p in sequence.pieces
        )
    encoded = [(row[0], encode(row[1])) for row in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), crc32(ids[start : start + 128]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    assert actual == Counter(
        collect_sorted(
            unpack_sequences(packed_df), "doc_id", "start", "doc_tokens", "ids_crc32"
        )
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack(make_documents_df(spark, []), vocabulary).isEmpty()


def test_sample_corpus_padding_is_under_one_percent(spark, small_dir):
    num_tokens, num_sequences = (
        queries.packed_pieces(spark, small_dir)
        .selectExpr("sum(length)", "max(sequence_id) + 1")
        .first()
    )
    assert 0.99 < num_tokens / (2048 * num_sequences) <= 1
