import re
from collections import Counter

import numpy as np
import pytest

from pulseband.llm.isolation_forest import IsolationForest
from pulseband.llm.quality import (
    calibrate_threshold,
    drop_low_quality,
    evaluate_quality,
    compute_rule_statistics,
)
from pulseband.llm.queries import read
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    generate_text,
    split_words,
)
from tests.rows import make_df, collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_rule_statistics_match_reference(spark, small_dir):
    repeated_ngram = "a b c d e a b c d e "
    edge_cases = [
        repeated_ngram + generate_text(1, 40),
        repeated_ngram + generate_text(1, 39),
        "a " * 5,
        "a " * 6,
        "x\n \nx\n \nx\r\nX\nx",
        "#<a>|%$&*+",
    ]
    sample = collect_sorted(read(spark, small_dir, "documents"), "doc_id", "text")
    rows = [
        *make_edge_case_rows(),
        *enumerate([*edge_cases, generate_text(2, 9), generate_text(2, 10)]),
        *sample,
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_sorted(
        compute_rule_statistics(make_documents_df(spark, rows)), "doc_id", *columns
    )
    assert Counter(actual) == Counter(
        (row[0], *reference_quality_signals(row[1])) for row in rows
    )


def test_isolation_forest_scores_out_of_range_rows_above_inliers():
    inliers = np.column_stack(
        [np.random.default_rng(0).uniform(0.4, 0.6, 500), np.zeros(500)]
    )
    forest = IsolationForest.grow(inliers, trees=50, rows_per_tree=128, seed=0)
    assert (
        forest.score(np.array([[0.5, 0.7], [0.95, 0]])).min()
        > forest.score(inliers).max()
    )


@pytest.mark.parametrize(
    ("good", "junk", "threshold"),
    [
        ([0.3, 0.3, 0.4, 0.9], [0.6, 0.7], 0.5),
        ([0.3], [], np.inf),
        ([], [0.7], np.inf),
        ([0.5], [0.5] * 3, np.inf),
    ],
)
def test_threshold_is_midpoint_that_minimizes_misclassifications(
    spark, good, junk, threshold
):
    scores_df = make_df(
        spark, "doc_id long, anomaly_score double", enumerate([*good, *junk, None])
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, enumerate([1] * len(good) + [0] * (len(junk) + 1))
    )
    assert calibrate_threshold(scores_df, labels_df) == pytest.approx(
        threshold, abs=0.002
    )


def test_quality_filter_generalizes_to_held_out_labels(spark, large_dir):
    labels_df = read(spark, large_dir, "labels")
    evaluated_df = evaluate_quality(
        read(spark, large_dir, "documents"), labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_by_label = dict(
        collect_sorted(
            held_out_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_by_label[1] > 0.995 and retention_by_label[0] < 0.03


def test_drops_low_quality_rows_and_leaves_others_unchanged(spark):
    # Synthetic low-quality documents with symbols between all words.
    low_quality_rows = [
        (doc_id, "### ".join(generate_words(doc_id, 40))) for doc_id in range(40, 50)
    ]
    docs_df = make_documents_df(
        spark,
        [(doc_id, generate_text(doc_id, 40)) for doc_id in range(40)]
        + low_quality_rows
        + make_edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 50, 2)] * 2 + [
        (None, 0),
        (1, None),
        (7777, 0),
    ]
    filtered_df = drop_low_quality(
        docs_df,
        make_df(spark, LABELS_SCHEMA, labels).selectExpr(
            "*", "1 AS document", "2 AS step"
        ),
    )
    assert filtered_df.columns == docs_df.columns
    comparison_filter = "doc_id IS DISTINCT FROM 903"
    expected_df = docs_df.filter(
        "doc_id BETWEEN 0 AND 39 OR doc_id IN (904, 905, 906) OR doc_id IS NULL"
    )
    assert collect_sorted(filtered_df.filter(comparison_filter)) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_only_base_rules_apply_without_labels(spark, rows):
    results = evaluate_quality(
        make_documents_df(spark, rows), make_df(spark, LABELS_SCHEMA, [])
    ).collect()
    assert len(results) == len(rows) and all(
        row.kept != row.base_failed for row in results
    )


def test_path_lengths_match_recursive_tree_traversal():
    rng = np.random.default_rng(0)
    sample = rng.random((16, 3))
    rows = rng.random((40, 3))
    forest = IsolationForest.grow(sample, trees=5, rows_per_tree=16, seed=0)

    def average_path_length(n_samples):
        return sum(2 / i for i in range(2, n_samples + 1))

    def path_length(tree, row, node=1, node_samples=sample):
        if node >= 16 or len(node_samples) <= 1:
            return average_path_length(len(node_samples))
        feature = forest.feature[tree, node]
        split_value = forest.cut[tree, node]
        goes_right = row[feature] > split_value
        return 1 + path_length(
            tree,
            row,
            2 * node + goes_right,
            node_samples[(node_samples[:, feature] > split_value) == goes_right],
        )

    expected = [
        2
        ** -(
            np.mean([path_length(tree, row) for tree in range(5)])
            / average_path_length(16)
        )
        for row in rows
    ]
    assert forest.score(rows) == pytest.approx(expected)
