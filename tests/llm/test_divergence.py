import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from pulseband.llm import queries
from pulseband.llm.divergence import compute_term_rates
from tests.duck import assert_equals_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, lower_ascii, make_edge_case_rows
from tests.rows import make_df, collect_sorted


def make_corpus_df(spark, rows):
    docs = make_df(spark, "lang string, source string, text string", rows)
    return docs.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "term", "count", "rate")}
    ).repartition(3)


def brute_force_divergence(rows, min_documents, limit):
    """Return the source distances and typical terms, computed from every term's rate in every (lang, source) group."""
    group_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text or ""))
        group_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_rates(lang, term_counts):
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def rank_by_score(group, scores):
        order = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group, item, scores[item], rank)
            for rank, item in enumerate(order, start=1)
        ]

    def chi_squared_by_term(left, right):
        return {
            term: (left[term] - right[term]) ** 2 // (left[term] + right[term])
            for term in left
        }

    pairs, typical_terms = [], []
    for (lang, source), term_counts in group_counts.items():
        counts_by_source = {
            name: counts
            for (language, name), counts in group_counts.items()
            if language == lang
        }
        source_rates, lang_rates = smoothed_rates(lang, term_counts), smoothed_rates(
            lang, sum(counts_by_source.values(), Counter())
        )
        distances = {
            name: sum(
                chi_squared_by_term(
                    source_rates, smoothed_rates(lang, counts_by_source[name])
                ).values()
            )
            for name in counts_by_source.keys() - {source}
        }
        overrepresented = {
            term: score
            for term, score in chi_squared_by_term(source_rates, lang_rates).items()
            if term_counts[term] and source_rates[term] > lang_rates[term]
        }
        pairs += rank_by_score((lang, source), distances)
        typical_terms += rank_by_score((lang, source), overrepresented)[:limit]
    return sorted(pairs), sorted(typical_terms)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    terms = [
        prefix + suffix
        for prefix in "aBÉé😀￮"
        for suffix in ("", "x", "Yz", "\xa0", "q", "ß")
    ]
    random_rows = [
        (
            lang,
            source,
            "".join(
                rng.choice(terms[: 8 + 4 * i]) + rng.choice(" _1@[`{\n")
                for _ in range(25)
            ),
        )
        for lang in ("en", None)
        for i, source in enumerate(["web", "web", "web", "é", "😀", "￮", "", None])
        for _ in range(6)
    ]
    identical_sources = [
        ("de", source, "same words Same") for source in "abc" for _ in range(2)
    ]
    without_terms = [
        ("en", "digits", "1 2 3"),
        ("en", "blank", None),
        ("xx", "a", "rare"),
        ("xx", "b", ""),
    ]
    return (
        random_rows
        + identical_sources
        + without_terms
        + [("alone", "a", "one")] * 4
        + [("", *row[:0:-1]) for row in make_edge_case_rows()]
    )


@pytest.fixture(scope="module")
def rates(spark, rows):
    return compute_term_rates(make_corpus_df(spark, rows), min_documents=3)


@pytest.mark.parametrize("tiling", [{}, {"block_groups": 2, "tile_postings": 10}])
def test_source_distances_match_brute_force_regardless_of_tiling(rows, rates, tiling):
    assert (
        collect_sorted(rates.source_distances(**tiling))
        == brute_force_divergence(rows, 3, 0)[0]
    )


def test_typical_terms_match_brute_force(rows, rates):
    assert (
        collect_sorted(rates.typical_terms(4)) == brute_force_divergence(rows, 3, 4)[1]
    )


def test_rates_are_exact_when_intermediate_products_exceed_64_bits(spark):
    rates = compute_term_rates(
        make_corpus_df(spark, [("en", "web", "a a b")]),
        min_documents=1,
        pseudo_count=10**15,
    )
    assert collect_sorted(rates.postings, "term", "rate") == [
        ("a", 500_000_001),
        ("b", 500_000_000),
    ]


def test_empty_input_returns_no_distances_or_terms(spark):
    rates = compute_term_rates(make_corpus_df(spark, []))
    assert rates.source_distances().isEmpty() and rates.typical_terms(10).isEmpty()


def test_source_divergence_query_matches_reference_sql(spark, small_dir):
    assert_equals_sql(
        queries.source_divergence(spark, small_dir).toArrow(),
        queries.SOURCE_DIVERGENCE_SQL,
        small_dir,
    )
