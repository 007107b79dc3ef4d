import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pulseband.llm import queries
from pulseband.llm.batches import Ragged
from pulseband.llm.count_tree import CountTree, count_vectors
from pulseband.llm.jaccard_join import JaccardJoin
from pulseband.llm.words import mix_hash64
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.rows import collect_sorted

JACCARD_THRESHOLD = Fraction(9, 10)


def is_similar(left, right, threshold):
    return (
        bool(left)
        and len(left & right) * threshold.denominator
        >= len(left | right) * threshold.numerator
    )


def brute_force_components(rows, width, threshold):
    """Return a Counter of each row's (id, shingle count, component id), computed by comparing all pairs."""
    tokenized = [split_words(lower_ascii(text or "")) for _, text, *_ in rows]
    starts = [
        range(max(len(words) - width + 1, min(len(words), 1))) for words in tokenized
    ]
    shingle_sets = [
        {tuple(words[pos : pos + width]) for pos in positions}
        for words, positions in zip(tokenized, starts)
    ]
    labels = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        sizes = len(shingle_sets[a]), len(shingle_sets[b])
        if (
            labels[a] != labels[b]
            and min(sizes) >= threshold * max(sizes)
            and is_similar(shingle_sets[a], shingle_sets[b], threshold)
        ):
            labels[labels == labels[b]] = labels[a]
    member_ids = [
        [rows[i][0] for i in np.flatnonzero(labels == label)] for label in labels
    ]
    components = [
        min((doc_id for doc_id in members if doc_id is not None), default=None)
        for members in member_ids
    ]
    return Counter(zip([row[0] for row in rows], map(len, shingle_sets), components))


def apply_random_edits(rng, words, num_edits):
    """Randomly replace, delete or insert words in a copy of `words`. The vocabulary is small so that edits recur."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.sample(
            ["the", "of"], rng.randrange(2)
        )
    return words


def make_near_duplicate_groups():
    """Build a large near-duplicate cluster, a chain of edits, texts with boilerplate, and pairs on both sides of the threshold."""
    rng = random.Random(0)
    chain = [generate_words("chain", 90)]
    cluster = [
        apply_random_edits(rng, generate_words("crowd", 80), rng.randrange(7))
        for _ in range(400)
    ]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    with_footer = [
        generate_words(seed, rng.randrange(12)) + generate_words("footer", 60)
        for seed in range(60)
    ]
    at_threshold = [
        generate_words(f"nested {size}", length + 2)
        for size in range(1, 45)
        for length in (9 * size, 10 * size)
    ]
    below_threshold = [
        generate_words(f"beyond {size}", length + 2)
        for size in range(1, 45)
        for length in (9 * size, 10 * size + 1)
    ]
    short = [
        ["a"],
        ["A"],
        ["a", "b"],
        ["b", "a"],
        ["É", "b"],
        ["é", "b"],
        ["a"] * 2,
        ["a"] * 3,
        ["a"] * 50,
    ]
    texts = [
        " ".join(words)
        for words in (
            *cluster,
            *chain,
            *with_footer,
            *at_threshold,
            *below_threshold,
            *short,
        )
    ]
    return list(zip(rng.sample(range(1_000, 9_000), len(texts)), texts))


def test_count_tree_keeps_all_similar_pairs_and_prunes_nearly_all_others():
    rng = np.random.default_rng(0)
    token_sets = [set(rng.choice(10**6, 200)) for _ in range(150)]
    token_sets += [
        {token for token in tokens if rng.random() > 0.05} | set(rng.choice(10**6, 8))
        for tokens in token_sets
    ]
    sizes = np.array([len(tokens) for tokens in token_sets])
    labels = np.arange(len(token_sets))
    points = count_vectors(
        Ragged.of_sizes(
            mix_hash64(np.array([x for tokens in token_sets for x in tokens], "u8")),
            sizes,
        )
    )
    result = CountTree(points, sizes).search(
        points, sizes, JACCARD_THRESHOLD, labels, labels
    )
    candidate_pairs = {
        pair for pair in zip(result.row_numbers(), result.values) if pair[0] < pair[1]
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(labels, 2)
        if is_similar(token_sets[a], token_sets[b], JACCARD_THRESHOLD)
    }
    assert (
        100 < len(similar_pairs)
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) <= 150
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, JACCARD_THRESHOLD),
        JaccardJoin(3, JACCARD_THRESHOLD, 2_000),
        JaccardJoin(2, Fraction(2, 5), 5_000),
    ],
)
def test_components_match_brute_force(spark, join):
    rows = [
        *make_near_duplicate_groups(),
        *make_edge_case_rows(),
        (None, " ".join(generate_words("crowd", 80))),
        (907, " ".join(generate_words("long", 29_000))),
    ]
    assert Counter(
        collect_sorted(join.components(make_documents_df(spark, rows)))
    ) == brute_force_components(rows, join.width, join.threshold)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, None)]])
def test_empty_documents_form_singleton_components(spark, rows):
    assert collect_sorted(JaccardJoin().components(make_documents_df(spark, rows))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_jaccard_components_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted(queries.read(spark, small_dir, "documents"), "doc_id", "text")
    assert Counter(
        collect_sorted(queries.jaccard_components(spark, small_dir))
    ) == brute_force_components(rows, 3, JACCARD_THRESHOLD)
