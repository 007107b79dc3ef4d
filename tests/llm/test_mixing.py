from collections import Counter

import pytest

from pulseband.llm.mixing import (
    CorpusMix,
    assign_cyclic_weights,
    compute_document_sizes,
    compute_source_targets,
)
from pulseband.llm.queries import build_default_mix
from pulseband.runtime import configured
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.rows import make_df, collect_sorted

ROWS = make_edge_case_rows() + [
    (n, generate_text(n, 20 + n * 7 % 300), ["Z", "a", "a", "a", "web", None][n % 6])
    for n in range(200)
]


def make_mix(docs, seed=0):
    sizes = compute_document_sizes(docs)
    return CorpusMix(
        sizes,
        assign_cyclic_weights(sizes, [5, 2, 1]),
        shards=7,
        blocks_per_shard=100,
        seed=seed,
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return make_mix(docs)


@pytest.fixture(scope="module")
def taken(mix):
    return mix.by_document().collect()


def totals(rows, key, value_fn):
    sums = Counter()
    for row in rows:
        sums[row[key]] += value_fn(row)
    return sums


def reference_capped_targets(sizes, weights):
    targets, uncapped = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets, uncapped = targets | capped, {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


def test_sources_reach_capped_targets_within_three_epochs_per_document(mix, taken):
    assert Counter((row.doc_id, row.size) for row in taken) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    sizes = totals(taken, "source", lambda row: row.size)
    targets = reference_capped_targets(
        sizes, dict(zip(["Z", "a", "books", "web", "é", None], [5, 2, 1] * 2))
    )
    assert targets["Z"] == 3 * sizes["Z"] and targets["books"] < sizes["books"]
    for row in taken:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
    assert dict(totals(taken, "source", lambda row: row.taken)) == pytest.approx(
        targets, abs=mix.block_size
    )


def test_quotas_match_sequential_sainte_lague_allocation(mix, taken):
    sources = sorted(
        {(row.source, row.source_size, row.target) for row in taken},
        key=lambda entry: entry[0] or "",
    )
    num_blocks = round(sum(row.size for row in taken) / mix.block_size)
    allocated = Counter()
    quotas = Counter()
    for block_index in range(num_blocks):
        eligible = [
            (name, target)
            for name, size, target in sources
            if allocated[name] * mix.block_size < 3 * size
        ]
        priorities = {
            name: target / (2 * allocated[name] + 1) for name, target in eligible
        }
        selected = max(priorities, key=priorities.get)
        allocated[selected] += 1
        quotas[block_index * 7 // num_blocks, selected] += 1
    assert {
        (shard, source): count for shard, source, count in collect_sorted(mix.quotas())
    } == quotas


def test_spans_match_sampled_sizes_and_shard_quotas(mix, taken):
    spans = mix.spans().collect()
    assert totals(spans, "doc_id", lambda span: span.length) == totals(
        taken, "doc_id", lambda row: row.taken
    )
    uncapped_spans = [span for span in spans if span.source == "a"]
    blocks_by_shard = totals(
        uncapped_spans, "shard", lambda span: span.length / mix.block_size
    )
    assert dict(blocks_by_shard) == pytest.approx(
        dict(collect_sorted(mix.quotas().filter("source = 'a'"), "shard", "blocks"))
    )


def test_apply_repeats_and_truncates_documents(docs, mix, taken):
    mixed_df = mix.apply(docs)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert totals(rows, "doc_id", lambda row: len(split_words(row.text))) == totals(
        taken, "doc_id", lambda row: row.taken
    )
    for row in rows:
        assert row.n_chars == len(row.text) and row.verdict == row.size == "extra"
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, _ in ROWS
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, taken):
    assert Counter(
        make_mix(make_documents_df(spark, ROWS[::-1], partitions=7))
        .by_document()
        .collect()
    ) == Counter(taken)
    assert Counter(make_mix(docs, seed=1).by_document().collect()) != Counter(taken)


def measure_source_sizes(spark, sizes):
    """Build the `compute_document_sizes` output for a corpus with one document per source."""
    rows = [(doc_id, *entry) for doc_id, entry in enumerate(sizes.items())]
    document_expr = "struct(doc_id, 0L AS text_hash) AS document"
    return make_df(spark, "doc_id long, source string, size long", rows).selectExpr(
        document_expr, "source", "size", "1L rows"
    )


def test_large_corpus_adds_shards_so_small_sources_reach_targets(spark):
    mix = CorpusMix(
        sizes := measure_source_sizes(
            spark, {"a": 3_000_000, "b": 1_000_000, "small": 900, None: 400}
        ),
        assign_cyclic_weights(sizes, [5, 2, 1]),
        shards=2,
        blocks_per_shard=100,
    )
    assert (mix.block_size, mix.shards) == (256, 157)
    assert all(
        abs(taken - target) <= 256
        for taken, target in collect_sorted(mix.by_document(), "taken", "target")
    )
    assert set(
        totals(mix.quotas().collect(), "shard", lambda row: row.blocks).values()
    ) == {99, 100}


def test_targets_are_correct_when_sources_span_many_partitions(spark):
    sizes = {f"host{i:03}": 1 + i * 37 % 101 * (i % 7) ** 3 for i in range(500)} | {
        None: 400_000
    }
    sizes_df = measure_source_sizes(spark, sizes)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        targets = compute_source_targets(
            sizes_df,
            assign_cyclic_weights(sizes_df, [5, 2, 1]),
            share=1.0,
            max_epochs=3,
        )
    expected = reference_capped_targets(sizes, dict(zip(sizes, [5, 2, 1] * 167)))
    assert dict(
        collect_sorted(targets, "source_key.source", "target")
    ) == pytest.approx(expected)


def test_zero_or_missing_weight_gives_zero_target_even_when_other_sources_are_capped(
    spark,
):
    sizes = compute_document_sizes(
        make_documents_df(
            spark,
            [
                (1, "a b", "small"),
                (2, generate_text(2, 50), "zero"),
                (3, generate_text(3, 50), "absent"),
            ],
        )
    )
    weights = make_df(
        spark,
        "source string, weight double",
        [("small", 0.3), ("zero", 0), ("other", 1)],
    )
    targets = compute_source_targets(sizes, weights, share=1.0, max_epochs=3)
    assert collect_sorted(targets, "source_key.source", "target") == [
        ("absent", 0),
        ("small", 6),
        ("zero", 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = make_documents_df(spark, rows)
    mix = build_default_mix(docs)
    assert collect_sorted(mix.by_document()) == [
        (doc_id, 0, 0, 0, 0, "web") for doc_id, _ in rows
    ]
    assert mix.apply(docs).isEmpty()
