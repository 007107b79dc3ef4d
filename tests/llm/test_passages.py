import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from pulseband.llm.compact_windows import compact_windows
from pulseband.llm.passages import PassageSearch, remove_repeated_passages
from pulseband.llm.queries import read
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.rows import collect_sorted


@pytest.mark.parametrize("distinct", [1, 5, 2**40])
def test_compact_windows_cover_each_subsequence_once_with_its_min_hash(distinct):
    hashes = (
        np.random.default_rng(0).integers(distinct, size=3_000).astype(np.uint64) << 16
    )
    windows = compact_windows(
        hashes, np.arange(3_000) + 65_000, np.array([[0, 1_019], [1_000, 3_000]]), 20
    )
    minima = sorted(
        (pos, hashes[min_pos])
        for min_pos, first, last in zip(*windows)
        for pos in range(first, last + 1)
    )
    assert minima == [(pos, hashes[pos : pos + 20].min()) for pos in range(2_981)]
    assert len(windows[0]) < 3_000 * 2.5 / 20


def make_corpus_with_repeats():
    passage = generate_words("passage", 80)
    long_passage = generate_words("three pages", 1_400)
    shadowed = generate_words("hidden", 50)
    return {
        1: generate_words(1, 30) + passage + generate_words(-1.5, 40),
        2: generate_words(2, 500) + [word.upper() for word in passage],
        3: passage[:40] + ["changed"] + passage[41:] + generate_words(3, 9),
        4: generate_words(4, 7)
        + passage[:40]
        + ["added"]
        + passage[40:]
        + generate_words(-4.5, 9),
        5: generate_words(5, 20) + passage[:44] + generate_words(-5.5, 20),
        6: generate_words(6, 100) + long_passage,
        7: generate_words(7, 333) + long_passage + generate_words(-7.5, 5),
        8: generate_words(8, 60) * 2,
        9: generate_words(9, 20) + passage[:45] + generate_words(-9.5, 20),
        # Together, these three documents contain every shingle of `shadowed` before it appears in full in 70 and 71.
        **{
            10
            + part: shadowed[15 * part : 15 * part + 20]
            + generate_words(10 + part, 30)
            for part in range(3)
        },
        **{20 + start: shadowed[start : start + 5] * 10 for start in range(46)},
        70: generate_words(70, 11) + shadowed,
        71: shadowed + generate_words(71, 13),
        **{
            doc_id: [str(doc_id)] * 3 + generate_words("everywhere", 60)
            for doc_id in range(1_000, 1_700)
        },
    }


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in make_corpus_with_repeats().items()
    ]
    return make_documents_df(
        spark, [*rows, *make_edge_case_rows(), rows[2], (None, rows[0][1])]
    )


@pytest.fixture(scope="module")
def passages(docs):
    return PassageSearch().find(docs)


def test_finds_only_exact_and_near_duplicate_passages_with_correct_word_offsets(
    passages,
):
    actual = collect_sorted(
        passages.selectExpr(
            "doc_id",
            "start",
            "end",
            "is_repeat",
            "other_doc_id",
            "round(similarity, 1)",
        )
    )
    assert actual == [
        (1, 30, 110, False, 2, 0.8),
        (2, 500, 580, True, 1, 1),
        (3, 0, 80, True, 1, 0.8),
        (4, 7, 88, True, 1, 0.8),
        (6, 100, 1_500, False, 7, 1),
        (7, 333, 1_733, True, 6, 1),
        (9, 20, 65, True, 1, 1),
        (70, 11, 61, False, 71, 1),
        (71, 0, 50, True, 70, 1),
        (1_000, 3, 63, False, 1_001, 1),
        *[(doc_id, 3, 63, True, 1_000, 1) for doc_id in range(1_001, 1_700)],
    ]


def test_remove_repeated_passages_preserves_originals_and_row_count(docs, passages):
    cleaned_df = remove_repeated_passages(docs, passages)
    changed_filter = "doc_id IN (2, 3, 4, 7, 9, 71) OR doc_id BETWEEN 1001 AND 1699"
    assert collect_sorted(
        cleaned_df.filter(f"({changed_filter}) IS NOT TRUE")
    ) == collect_sorted(docs.filter(f"({changed_filter}) IS NOT TRUE"))
    remaining_text = " ".join(generate_words(4, 7) + generate_words(-4.5, 9))
    assert collect_sorted(cleaned_df.filter("doc_id = 4"), "text", "n_chars") == [
        (remaining_text, len(remaining_text))
    ]
    assert cleaned_df.count() == docs.count()


def test_finds_all_exact_repeats_in_sample_corpus(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    seen_by_width = {5: set(), 50: set()}
    repeated = {width: set() for width in seen_by_width}
    for doc_id, text in collect_sorted(docs, "doc_id", "text"):
        words = split_words(text.lower())
        for width, seen in seen_by_width.items():
            ngrams = [
                hash(tuple(words[pos : pos + width]))
                for pos in range(len(words) - width + 1)
            ]
            starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen]
            covered = {pos for start in starts for pos in range(start, start + width)}
            repeated[width].update((doc_id, pos) for pos in covered)
            seen.update(ngrams)
    spans = collect_sorted(
        PassageSearch().find(docs).filter("is_repeat"), "doc_id", "start", "end"
    )
    actual = [
        {(doc_id, pos) for pos in range(start, end)} for doc_id, start, end in spans
    ]
    assert set() < repeated[50] <= set().union(*actual)
    assert all(
        len(positions) >= 45 and len(positions & repeated[5]) > 0.9 * len(positions)
        for positions in actual
    )


def find_repeated_word_positions(spark, corpus):
    docs = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(corpus)]
    )
    spans = collect_sorted(
        PassageSearch().find(docs).filter("is_repeat"), "doc_id", "start", "end"
    )
    return {(doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)}


def brute_force_similar_excerpts(corpus):
    """Return the word positions of excerpts that match an earlier document, and the subset each shares with all its matches."""
    inverted_index, repeats = defaultdict(set), []
    for doc_id, words in enumerate(corpus):
        shingles = [hash(tuple(words[pos : pos + 5])) for pos in range(len(words) - 4)]
        excerpts = [
            frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        for start, excerpt in enumerate(excerpts):
            matches = [
                other
                for other in set().union(
                    *(inverted_index[shingle] for shingle in excerpt)
                )
                if len(excerpt & other) >= 41
            ]
            if match_positions := [
                [pos for pos in range(start, start + 46) if shingles[pos] in other]
                for other in matches
            ]:
                shared = range(
                    max(positions[0] for positions in match_positions),
                    min(positions[-1] for positions in match_positions) + 5,
                )
                repeats.append(
                    [
                        {(doc_id, pos) for pos in span}
                        for span in (range(start, start + 50), shared)
                    ]
                )
        for excerpt in excerpts:
            for shingle in excerpt:
                inverted_index[shingle].add(excerpt)
    return (set().union(*spans) for spans in zip(*repeats))


def get_doc_ids(word_positions):
    return {doc_id for doc_id, _ in word_positions}


def test_near_duplicates_in_templated_documents_match_brute_force(spark):
    rng = random.Random(0)
    template = generate_words("form", 60)
    slots = (12, 24, 36, 47)
    corpus = [
        [
            f"{word}{rng.randrange(10) * (pos in slots)}"
            for pos, word in enumerate(template)
        ]
        for _ in range(300)
    ]
    (allowed, required), actual = brute_force_similar_excerpts(
        corpus
    ), find_repeated_word_positions(spark, corpus)
    assert (
        get_doc_ids(actual) == get_doc_ids(required) and len(get_doc_ids(actual)) > 100
    )
    assert required <= actual <= allowed


def test_recall_is_high_at_similarity_threshold_for_any_edit_position(spark):
    def apply_edit(words, index):
        pos, edit_type = index % 50, index // 50 % 4
        replaced = [*words[:pos], "changed", *words[pos + 1 :]]
        inserted = [*words[:pos], "added", *words[pos:]]
        return [
            replaced,
            inserted,
            words[:pos] + words[pos + 1 :] + ["more"],
            words[pos:] + words[:pos],
        ][edit_type][:50]

    originals = [generate_words(seed, 50) for seed in range(2_000)]
    corpus = originals + [apply_edit(words, i) for i, words in enumerate(originals)]
    (allowed, required), actual = brute_force_similar_excerpts(
        corpus
    ), find_repeated_word_positions(spark, corpus)
    assert len(get_doc_ids(required)) == 2_000 and actual <= allowed
    assert len(get_doc_ids(required - actual)) <= 10


def test_periodic_repeats_are_fully_covered(spark):
    patterns = [["spam"], generate_words("short", 3), generate_words("long", 31)]
    periodic_texts = [
        (words * 2_000)[:length]
        for length in (90, 1_700, 50, 700)
        for words in patterns
    ]
    corpus = [
        generate_words(i, 20) + words + generate_words(-i - 0.5, 20)
        for i, words in enumerate(periodic_texts)
    ]
    expected = {
        (doc_id, 20 + pos)
        for doc_id, words in enumerate(periodic_texts)
        for pos in range(len(words))
        if doc_id > 2
    }
    assert find_repeated_word_positions(spark, corpus) == expected


def test_transitions_between_periodic_patterns_generate_few_candidates(
    spark, monkeypatch
):
    original_compare = PassageSearch._compare
    candidate_counts = []
    monkeypatch.setattr(
        PassageSearch,
        "_compare",
        lambda *args: candidate_counts.append(args[1].count())
        or original_compare(*args),
    )
    corpus = [
        [first] * 25 + [second] * 25
        for first, second in combinations("abcdefghijklmnop", 2)
    ]
    corpus.append(corpus[-2])
    assert find_repeated_word_positions(spark, corpus) == {
        (len(corpus) - 1, pos) for pos in range(50)
    }
    assert sum(candidate_counts) < 3 * len(corpus)


def test_documents_with_duplicate_ids_are_cleaned_independently(spark):
    passage = generate_words("passage", 60)
    unique_words = generate_words("own", 70)
    docs = make_documents_df(
        spark,
        zip(
            [1, 2, 2],
            map(" ".join, [passage, unique_words, passage + unique_words[:3]]),
        ),
    )
    cleaned_df = remove_repeated_passages(docs, PassageSearch().find(docs))
    assert [
        split_words(text)
        for (text,) in collect_sorted(cleaned_df.filter("doc_id = 2"), "text")
    ] == [unique_words[:3], unique_words]


def test_empty_input_returns_no_passages(spark):
    docs = make_documents_df(spark, [])
    passages = PassageSearch().find(docs)
    assert passages.isEmpty() and remove_repeated_passages(docs, passages).isEmpty()
