import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pulseband.llm.batches import Ragged
from pulseband.llm.components import find_connected_components
from pulseband.llm.darts import compute_signatures
from pulseband.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from pulseband.llm.queries import read
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    generate_text,
    split_words,
)
from tests.rows import make_df, collect_sorted


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_clusters(texts):
    tokenized = [split_words(text.lower()) for text in texts]
    shingle_counts = [
        Counter(zip(*(words[offset:] for offset in range(5)))) for words in tokenized
    ]

    def is_near_duplicate(i, j):
        overlap = (shingle_counts[i] & shingle_counts[j]).total()
        return (
            tokenized[i] == tokenized[j]
            or 9 * overlap
            >= 4 * (shingle_counts[i].total() + shingle_counts[j].total())
            > 0
        )

    return connected_components(
        range(len(texts)),
        (
            pair
            for pair in combinations(range(len(texts)), 2)
            if is_near_duplicate(*pair)
        ),
    )


@pytest.mark.parametrize("scale", [0.05, 3, 5_000])
def test_signature_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    elements, (weights_a, weights_b) = rng.integers(2**63, size=30).astype(
        np.uint64
    ), scale * rng.random((2, 30))
    signatures = compute_signatures(
        Ragged.of_sizes(np.tile(elements, 2), [30, 0, 30]),
        np.append(weights_a, weights_b),
        4_000,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert signatures[0].all() and not signatures[1].any()
    assert (
        compute_signatures(
            Ragged.of_sizes(elements[::-1], [30]), weights_a[::-1], 4_000
        )[0]
        == signatures[0]
    ).all()


def test_finds_connected_components_when_edges_exceed_task_limit(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(100, node) for node in range(101, 130)]
        + [(7, 7), (50, 51)]
    )
    roots = dict(
        collect_sorted(
            find_connected_components(
                make_df(spark, "a long, b long", edges).repartition(4),
                links_per_task=25,
            )
        )
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert (
        len({(roots.get(node, node), min_node) for node, min_node in expected.items()})
        == 3
    )
    assert len({roots.get(node, node) for node in expected}) == 3


def test_exact_search_on_sampled_documents_finds_no_missed_duplicates(spark, large_dir):
    def count_shingles(text):
        words = split_words((text or "").lower())
        return Counter(zip(*(words[offset:] for offset in range(5))))

    docs = read(spark, large_dir, "documents")
    rows, inverted_index, query_sizes, similar_pairs = (
        collect_sorted(docs, "doc_id", "text"),
        defaultdict(list),
        Counter(),
        [],
    )
    for doc_id, text in (row for row in rows if row[0] % 20 == 0):
        for shingle, weight in count_shingles(text).items():
            inverted_index[shingle].append((doc_id, weight))
            query_sizes[doc_id] += weight
    for doc_id, text in rows:
        shingle_counts, overlaps = count_shingles(text), Counter()
        for shingle, weight in shingle_counts.items():
            for query_id, query_weight in inverted_index.get(shingle, ()):
                overlaps[query_id] += min(weight, query_weight)
        del overlaps[doc_id]
        size = shingle_counts.total()
        similar_pairs += [
            (query_id, doc_id)
            for query_id, overlap in overlaps.items()
            if 9 * overlap >= 4 * (query_sizes[query_id] + size)
        ]
    cluster_ids = dict(
        collect_sorted(find_duplicate_classes(docs), "doc_id", "class_id")
    )
    assert len(similar_pairs) > 20
    assert [
        (query_id, match_id)
        for query_id, match_id in similar_pairs
        if cluster_ids[query_id] != cluster_ids[match_id]
    ] == []


def test_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(0)

    def apply_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words) // 6) * 6
            words[pos : pos + 1] = rng.choice(
                [[], ["the"], [words[pos], "the"], [f"new{rng.random()}"]]
            )
        return words

    groups = [
        [
            apply_edits(generate_words("with original", 120), rng.randrange(6))
            for _ in range(120)
        ],
        [
            apply_edits(generate_words("without original", 90), rng.randrange(1, 4))
            for _ in range(120)
        ],
        [generate_words("chain", 400)[pos : pos + 100] for pos in range(0, 300, 9)],
        [
            generate_words("template", 70) + generate_words(seed, seed % 30)
            for seed in range(60)
        ],
        [
            generate_words("edge", 104),
            generate_words("edge", 84),
            generate_words("edge", 67),
        ],
        [generate_words("weights", 10) * repeats for repeats in (2, 9, 10, 30)],
        [generate_words(seed, 80) for seed in range(100, 130)],
        [["Few", "words"], ["few\n", "WORDS"], ["few"], []],
    ]
    texts = [" ".join(words) for group in groups for words in group]
    rng.shuffle(texts)
    actual = collect_sorted(
        find_duplicate_classes(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "class_id",
        "class_size",
        "kept",
    )
    expected = reference_duplicate_clusters(texts)
    sizes = Counter(expected.values())
    assert actual == [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in sorted(expected.items())
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    duplicates = [
        (None, generate_text("long", 29_000), None),
        (None, generate_text("no id", 60), "web"),
        (999, generate_text("one", 56)),
    ]
    docs = make_documents_df(spark, make_edge_case_rows() + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_documents_df(
            spark, {row for row in make_edge_case_rows() if row[0] not in (901, 902)}
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
