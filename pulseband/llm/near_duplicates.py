"""Near-duplicate detection using DartMinHash signatures over weighted word shingles.

Each text is represented as a multiset of lowercase five-word shingles, weighted by frequency. Two texts share an edge
if their weighted Jaccard similarity meets the threshold, and each connected component is a duplicate class.

1. Deduplicate identical texts.
2. Split the signatures into LSH bands, so texts that share a band land in the same bucket. With 25 bands of 5 rows,
   a pair with similarity 0.8 is missed once in 20,000 times.
3. Compute the exact similarity between each text and the centre of each of its buckets. This resolves nearly every
   bucket with one comparison per member.
4. Where a bucket still spans several components, use exact bounds to select the remaining candidate pairs. Verify
   them in waves of increasing size until the texts are connected or no candidates remain.

Bucket sizes are not capped and no connection within a bucket is lost, but already connected texts are never compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pulseband.llm.batches import Ragged, expand_counts, map_slices
from pulseband.llm.components import find_connected_components
from pulseband.llm.darts import compute_signatures
from pulseband.llm.documents import document_key, join_verdicts, deduplicate_documents
from pulseband.llm.words import (
    hash_lowercase_words,
    mix_hash64,
    hash_shingles_by_row,
    count_values_by_row,
)
from pulseband.runtime import broadcast_if_small, materialize, store, union_all
from pulseband.skew import lookup, salted_join

# Growth factor between consecutive waves of comparisons.
WAVE_GROWTH = 64.0

# Sizes and overlaps are integers, so this tolerance keeps rounding errors from dropping pairs exactly at the threshold.
_EPSILON = 1e-6


def _compute_signatures(texts: DataFrame, bands: int, band_rows: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        words = hash_lowercase_words(batch["text"])
        elements, weights = count_values_by_row(hash_shingles_by_row(words))
        has_shingles = elements.sizes > 0
        buckets = (
            compute_signatures(elements, weights, bands * band_rows)[has_shingles]
            .reshape(-1, band_rows)
            .sum(axis=1)
        )
        return {
            "document": batch["document"],
            "fingerprint": [
                xxh3_128_digest(words.row(row)) for row in range(batch.num_rows)
            ],
            "buckets": Ragged.of_sizes(
                buckets.view(np.int64), has_shingles * bands
            ).to_arrow(),
        }

    schema = "document struct<doc_id: long, text_hash: long>, fingerprint binary, buckets array<long>"
    return store(map_slices(texts, hash_batch, schema, 1 << 19), "signatures")


def _canonical_document(document_col: str) -> Column:
    """Select the document with the smallest id in a group, ordering null ids last."""
    return min_by(document_col, struct(isnull(f"{document_col}.doc_id"), document_col))


def _build_shingle_multisets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the shingle multiset of each node, encoded as a set by hashing each shingle with its occurrence index."""

    def encode_multisets(batch: pa.RecordBatch) -> dict:
        shingles = hash_shingles_by_row(hash_lowercase_words(batch["text"]))
        distinct, counts = count_values_by_row(shingles)
        shingle_idx, occurrence_idx = expand_counts(counts)
        elements = mix_hash64(distinct.values[shingle_idx], occurrence_idx).view(
            np.int64
        )
        return {
            "node": batch["node"],
            "bag": Ragged(elements, shingles.offsets).to_arrow(),
        }

    node_texts = texts.join(
        broadcast_if_small(nodes.select("document", "node")), "document"
    ).select("node", "text")
    return store(
        map_slices(node_texts, encode_multisets, "node long, bag array<long>"), "bags"
    )


def _min_overlap(total_size: Column, threshold: float) -> Column:
    """Return the minimum overlap for two sets whose sizes sum to `total_size` to meet the Jaccard threshold."""
    return total_size * (threshold / (1 + threshold)) - _EPSILON


def _verify_pairs(
    pairs: DataFrame, multisets: DataFrame, threshold: float
) -> DataFrame:
    """Return the node pairs (`a`, `b`) that meet the threshold. A node may appear in any number of pairs."""
    pairs = materialize(pairs.distinct())
    if pairs.isEmpty():
        return pairs.limit(0)
    joined = salted_join(pairs, multisets.toDF("b", "bag_b"), ["b"], ["a"])
    joined = salted_join(
        joined, multisets.toDF("a", "bag_a"), ["a"], ["b"], keys_from=pairs
    )
    overlap = size(array_intersect("bag_a", "bag_b"))
    similar = joined.filter(
        overlap >= _min_overlap(size("bag_a") + size("bag_b"), threshold)
    )
    return store(similar.select(pairs.columns), "links")


def _pair_with_bucket_centres(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's `centre`, the member with the largest total bucket size, with every other `node` in it."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    centrality = F.sum("crowd").over(Window.partitionBy("node"))
    members = materialize(
        lookup(entries, bucket_sizes, ["bucket"], ["node"]).withColumn(
            "popularity", centrality
        )
    )
    centres = members.groupBy("bucket").agg(
        max_by("node", struct("popularity", "node")).alias("centre")
    )
    return materialize(
        lookup(members, centres, ["bucket"], ["node"])
        .filter("node != centre")
        .drop("popularity")
    )


def _merged(df: DataFrame, edges: DataFrame, *group_cols: str) -> DataFrame:
    """Replace each group id in `group_cols` with the representative of its connected component in `edges`."""
    components = materialize(find_connected_components(edges))
    for group_col in group_cols:
        joined = lookup(
            df, components.toDF(group_col, "leader"), [group_col], ["node"], "left"
        )
        df = joined.withColumn(group_col, coalesce("leader", group_col)).drop("leader")
    return materialize(df)


def _build_prefix_index(
    unresolved: DataFrame, multisets: DataFrame, threshold: float
) -> DataFrame:
    """Index the elements that could be the rarest one a text shares with a similar text in another group.

    `rest` counts the text's shared elements from this one on, rarest first, and is an upper bound on the overlap
    (prefix and positional filtering; Xiao et al., 2008). A text that is too dissimilar from all others has no such
    element. An element's `anchor` is the text containing it that has the most overlap slack.
    """
    elements = multisets.join(broadcast_if_small(unresolved), "node")
    elements = elements.select(
        "node", "group", size("bag").alias("size"), explode("bag").alias("element")
    )
    element_stats = elements.groupBy("element").agg(
        expr("count(*) AS holders"), expr("min(group) < max(group) AS shared")
    )
    shared = lookup(
        elements, element_stats.filter("shared").drop("shared"), ["element"], ["node"]
    )
    max_overlap = dense_rank().over(
        Window.partitionBy("node").orderBy(desc("holders"), "element")
    )
    prefixes = store(
        shared.withColumn("rest", max_overlap).filter(
            f"rest >= {threshold} * size - {_EPSILON}"
        ),
        "prefixes",
    )

    slack = col("rest") - _min_overlap(col("size"), threshold)
    posting_stats = prefixes.groupBy("element").agg(
        F.max(struct(slack.alias("spare"), "node", "group")).alias("anchor"),
        F.min("size").alias("least_size"),
        count("*").alias("listed"),
    )
    meets_own_bound = col("rest") >= _min_overlap(
        col("size") + col("least_size"), threshold
    )
    meets_anchor_bound = col("anchor.spare") >= _min_overlap(col("size"), threshold)
    hash_rank = (xxhash64("node") / 2.0**64 + 0.5) * col("listed")
    wave = when(expr("node = anchor.node"), 0).otherwise(
        greatest(ceil(log(WAVE_GROWTH, hash_rank)), lit(1))
    )
    candidates = (
        lookup(prefixes, posting_stats, ["element"], ["node"])
        .filter(meets_own_bound & meets_anchor_bound)
        .withColumn("wave", wave)
    )
    main_group = col("anchor.group").alias("main_group")
    return materialize(
        candidates.select(
            "element", "node", "group", "size", "rest", "wave", main_group
        )
    )


def _iter_additional_edges(
    prefixes: DataFrame, multisets: DataFrame, threshold: float
) -> Iterator[DataFrame]:
    """Yield edges by comparing texts outside an element's main group with its anchor, then with each larger wave.

    Groups are merged after each wave, so a matched text is not compared with later members of the same group.
    """
    waves = sorted(wave for (wave,) in prefixes.select("wave").distinct().collect())
    can_match = least("rest", "other.rest") >= _min_overlap(
        col("size") + col("other.size"), threshold
    )
    for wave in waves:
        probes = prefixes.filter("group != main_group")
        postings = prefixes.filter(col("wave") == wave).selectExpr(
            "element", "struct(node, group, size, rest) AS other"
        )
        # Early on, an element can have very many probes and few postings per wave. In later waves the skew is reversed.
        large_df, small_df, salt_col = (
            (probes, postings, "node") if wave <= 1 else (postings, probes, "other")
        )
        pairs = lookup(large_df, small_df, ["element"], [salt_col]).filter(
            expr("group != other.group") & can_match
        )
        pairs = pairs.selectExpr(
            "node AS a", "other.node AS b", "group", "other.group AS group_b"
        )
        edges = _verify_pairs(pairs, multisets, threshold)
        yield edges
        if wave != waves[-1] and not edges.isEmpty():
            prefixes = _merged(
                prefixes,
                edges.selectExpr("group AS a", "group_b AS b"),
                "group",
                "main_group",
            )


def _build_similarity_edges(
    texts: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return edges that give the same connected components as all similar pairs within buckets would."""
    members = _pair_with_bucket_centres(nodes)
    candidate_nodes = members.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    multisets = _build_shingle_multisets(texts, nodes.join(candidate_nodes, "node"))
    centre_edges = _verify_pairs(
        members.selectExpr("node AS a", "centre AS b"), multisets, threshold
    )

    grouped = _merged(
        members.filter("crowd > 2").selectExpr("bucket", "node", "node AS group"),
        centre_edges,
        "group",
    )
    split_buckets = (
        grouped.groupBy("bucket")
        .agg(expr("min(group) < max(group) AS divided"))
        .filter("divided")
    )
    unresolved = (
        lookup(grouped, split_buckets, ["bucket"], ["node"])
        .select("node", "group")
        .distinct()
    )
    return union_all(
        [
            centre_edges,
            *_iter_additional_edges(
                _build_prefix_index(unresolved, multisets, threshold),
                multisets,
                threshold,
            ),
        ]
    )


def find_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, bands: int = 25, band_rows: int = 5
) -> DataFrame:
    """Return each row's `document` key, `doc_id`, `class_id` (the smallest id in its class), `class_size` and `kept`.

    `kept` marks the document with the smallest id. Texts shorter than five words match only if their words are
    identical, so null and empty texts form one class. Rows are compared by text only, even if `doc_id` is null or
    duplicated. Duplicate rows each produce an output row, and empty input produces no rows. Very long texts are
    hashed and compared in full. Other columns are ignored, regardless of their names.
    """
    texts = docs.select(document_key().alias("document"), "text")
    signatures = _compute_signatures(texts, bands, band_rows)
    distinct_texts = signatures.groupBy("fingerprint").agg(
        _canonical_document("document").alias("document"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = store(
        distinct_texts.withColumn("node", monotonically_increasing_id()),
        "distinct-texts",
    )

    singletons = nodes.drop("buckets").withColumn("group", col("node"))
    grouped = _merged(
        singletons, _build_similarity_edges(texts, nodes, threshold), "group"
    )
    classes = grouped.groupBy("group").agg(
        _canonical_document("document").alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    duplicates = lookup(grouped, classes.filter("class_size > 1"), ["group"], ["node"])
    labeled = lookup(
        signatures,
        duplicates.select("fingerprint", "keeper", "class_size"),
        ["fingerprint"],
        ["document"],
        "left",
    )
    return labeled.selectExpr(
        "document",
        "document.doc_id",
        "coalesce(keeper, document).doc_id AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(keeper, document) = document AS kept",
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return one unmodified row of `docs` for each class found by `find_duplicate_classes`."""
    classes = find_duplicate_classes(docs, threshold).filter("class_size > 1")
    kept_counts = (
        classes.groupBy("document")
        .agg(count_if("kept").alias("verdict"))
        .filter("verdict != 1")
    )
    flagged, verdict_col = join_verdicts(docs, kept_counts)
    return deduplicate_documents(
        flagged.filter(~col(verdict_col).eqNullSafe(0)), col(verdict_col) > 1
    ).drop(verdict_col)
