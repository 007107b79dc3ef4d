"""Exact Jaccard similarity self-join of documents on word n-grams, with connected components of the matches.

Candidate pairs are found in an R-tree of count vectors and then verified; see `count_tree`. A single tree over the
corpus would have to be probed by every document in every partition, so the sets are first blocked into *cells* such
that every similar pair shares a cell.

1. Identical sets are deduplicated into one *node*.
2. Two sets that differ in at most `d` tokens are identical in all but `d` of their token groups (the pigeonhole
   principle; Arasu, Ganti and Kaushik, 2006). Each set hashes its largest groups into *signatures*, so similar sets
   share a signature. A signature's most central node is its *anchor*; signatures with the same anchor form one cell.
3. Tokens unique to one node count towards its size but not its count vector, which tightens every bound.
4. Each cell is partitioned into *pages* by set size. Each page is indexed together with the anchor and self-joined.
5. In a multi-page cell, nodes outside the largest component then probe every page that could contain a match.

Cell size is not capped and pairs are never enumerated: each task returns only a spanning forest of its edges. The cost
of a cluster of near-duplicates is linear in its size. Only sets that remain unmatched even though nearly all their
tokens occur in other sets cost more, because they have to probe every page of their cell.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pulseband.llm.batches import (
    Ragged,
    ddl_to_arrow_schema,
    expand_counts,
    map_slices,
    sizes_to_offsets,
)
from pulseband.llm.components import find_connected_components
from pulseband.llm.count_tree import merge_similar_sets, meets_jaccard_threshold
from pulseband.llm.documents import document_key
from pulseband.llm.words import (
    hash_strings,
    mix_hash64,
    hash_shingles_by_row,
    split_words,
    count_values_by_row,
)
from pulseband.runtime import broadcast_if_small, materialize, spread, store
from pulseband.skew import SAMPLE_FRACTION, find_hot_keys, lookup, with_salt

# A set emits one extra signature per this many groups, which lets it drop that many of its most frequent signatures.
_SPARE_SIGNATURE_DIVISOR = 8

# Fixed per-set overhead, added to the token count when sizing pages.
_POINT_WEIGHT = 256

_SKETCH_SCHEMA = "document struct<doc_id: long, text_hash: long>, size long, fingerprint binary, signatures array<long>, spare long"
_EDGE_SCHEMA = "a long, b long"


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct `width`-word shingle hashes. A shorter text with any words is one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    word_counts = np.diff(offsets)
    hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = Ragged.of_sizes(
        np.insert(hashes, np.repeat(offsets[1:], padding), 0), word_counts + padding
    )
    return count_values_by_row(hash_shingles_by_row(padded, width))[0]


def _compute_signatures(
    sets: Ragged, n_groups: np.ndarray, n_signatures: np.ndarray
) -> Ragged:
    """Partition each set into `n_groups` token groups and hash the contents of the `n_signatures` largest."""
    offsets = sizes_to_offsets(n_groups)
    token_rows = sets.row_numbers()
    group_ids = offsets[token_rows] + (
        (sets.values >> 32).astype(np.int64) * n_groups[token_rows] >> 32
    )
    group_tokens = Ragged.of_sizes(
        sets.values.view(np.int64), np.bincount(group_ids, minlength=offsets[-1])
    )
    group_rows, group_indices = expand_counts(n_groups)
    signature_rows, ranks = expand_counts(n_signatures)
    largest_groups = np.argsort((group_rows << 32) - group_tokens.sizes, kind="stable")[
        offsets[signature_rows] + ranks
    ]
    hashes = mix_hash64(
        group_tokens.sums()[largest_groups].view(np.uint64),
        n_groups[signature_rows] + group_indices[largest_groups],
    )
    return Ragged.of_sizes(hashes.view(np.int64), n_signatures)


def _with_signature_frequency(entries: DataFrame) -> DataFrame:
    """Keep entries whose `signature` occurs more than once and add its frequency as `crowd`, shuffling them only once."""
    salted = with_salt(
        entries,
        find_hot_keys(entries.sample(SAMPLE_FRACTION, 0), ["signature"]),
        ["signature"],
        ["node"],
    )
    counted = salted.withColumn(
        "crowd", count("*").over(Window.partitionBy("signature", "_salt"))
    )
    counted = store(counted.filter("crowd > 1 OR _salt > 0"), "signature-crowds")
    hot_key_counts = broadcast(counted.filter("_salt > 0").groupBy("signature").count())
    return counted.join(hot_key_counts, "signature", "left").selectExpr(
        *entries.columns, "ifnull(count, crowd) AS crowd"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Lowercasing is ASCII-only, and shingles are compared by 64-bit hash. `page_tokens` controls the task size.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    page_tokens: int = 500_000

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        Null, empty or blank texts have no shingles and no matches. Long texts are not truncated, and the threshold is
        inclusive. Rows are compared by text only, and each input row yields one output row, even for duplicate rows
        or ids. A null id is never chosen to label a component. Other columns are ignored regardless of their names,
        and empty input produces empty output.
        """
        texts = docs.select(document_key().alias("document"), "text")
        sketches = store(
            map_slices(texts, self._sketch, _SKETCH_SCHEMA), "set-sketches"
        )
        first_values = [
            first(name).alias(name)
            for name in ("document", "size", "signatures", "spare")
        ]
        duplicate_stats = F.min("document.doc_id").alias("first_id"), count("*").alias(
            "copies"
        )
        deduplicated = (
            sketches.filter("size > 0")
            .groupBy("fingerprint")
            .agg(*first_values, *duplicate_stats)
        )
        nodes = store(
            deduplicated.withColumn("node", monotonically_increasing_id()),
            "distinct-sets",
        )

        leaders = self._leaders(self._pages(texts, nodes))
        clustered = nodes.join(leaders, "node", "left").filter(
            "leader IS NOT NULL OR copies > 1"
        )
        clustered = materialize(
            clustered.selectExpr(
                "fingerprint", "first_id", "coalesce(leader, node) AS leader"
            )
        )
        component_ids = clustered.groupBy("leader").agg(
            F.min("first_id").alias("component_id")
        )
        labels = lookup(clustered, component_ids, ["leader"], ["fingerprint"]).select(
            "fingerprint", "component_id"
        )
        labeled_docs = lookup(
            sketches.drop("signatures"), labels, ["fingerprint"], ["document"], "left"
        )
        component_expr = "coalesce(component_id, document.doc_id) AS component_id"
        return labeled_docs.selectExpr(
            "document.doc_id", "size AS n_shingles", component_expr
        )

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference from a similar set, which also bounds how much larger it can be."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _groups(self, sizes: np.ndarray) -> np.ndarray:
        """Return the token group count for a pair, given the size of its larger set: a power of two, with headroom."""
        return 1 << np.ceil(
            np.log2(
                np.maximum(
                    1.5 * (self._differences(sizes) + 1), _SPARE_SIGNATURE_DIVISOR
                )
            )
        ).astype(np.int64)

    def _sketch(self, batch: pa.RecordBatch) -> dict:
        """Sketch each set, with signatures for its own group count and any higher count a larger match could use."""
        sets = build_shingle_sets(batch["text"], self.width)
        max_diffs = self._differences(sets.sizes)
        base_groups = self._groups(sets.sizes)
        max_groups = self._groups(sets.sizes + max_diffs)
        signature_parts = []
        for level in range(int((max_groups // base_groups).max()).bit_length()):
            n_groups = base_groups << level
            is_active = (n_groups <= max_groups) & (max_diffs > 0)
            active_sets = Ragged.of_sizes(
                sets.values[np.repeat(is_active, sets.sizes)], sets.sizes * is_active
            )
            signature_parts.append(
                _compute_signatures(
                    active_sets,
                    n_groups * is_active,
                    (max_diffs + 1 + n_groups // _SPARE_SIGNATURE_DIVISOR) * is_active,
                )
            )
        row_order = np.argsort(
            np.concatenate([part.row_numbers() for part in signature_parts]),
            kind="stable",
        )
        hashes = np.concatenate([part.values for part in signature_parts])[row_order]
        return {
            "document": batch["document"],
            "size": sets.sizes,
            "fingerprint": [
                xxh3_128_digest(sets.row(row)) for row in range(batch.num_rows)
            ],
            "signatures": Ragged.of_sizes(
                hashes, sum(part.sizes for part in signature_parts)
            ).to_arrow(),
            "spare": base_groups // _SPARE_SIGNATURE_DIVISOR,
        }

    def _cells(self, nodes: DataFrame) -> DataFrame:
        """Return the (`cell`, `node`) assignments, where each cell is identified by its anchor node.

        Each node drops its `spare` most frequent signatures, which separates texts that share only boilerplate. Similar
        sets share more signatures than either one drops, so both keep the rarest of them.
        """
        entries = nodes.select(
            "node", "spare", explode("signatures").alias("signature")
        )
        node_window = Window.partitionBy("node")
        frequency_cols = {
            "place": row_number().over(node_window.orderBy(desc("crowd"), "signature")),
            "popularity": F.sum("crowd").over(node_window),
        }
        shared = (
            _with_signature_frequency(entries)
            .withColumns(frequency_cols)
            .filter("place > spare")
        )
        shared = store(
            shared.select("signature", "node", "popularity"), "shared-signatures"
        )
        anchor = max_by("node", struct("popularity", "node")).alias("cell")
        anchors = (
            shared.groupBy("signature")
            .agg(anchor, count("*").alias("holders"))
            .filter("holders > 1")
        )
        return materialize(
            lookup(shared, anchors, ["signature"], ["node"])
            .select("cell", "node")
            .distinct()
        )

    def _shared_tokens(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each node's `size` and the `tokens` it shares with other nodes, pruning nodes with too few to match."""

        def shingle_batch(batch: pa.RecordBatch) -> dict:
            sets = build_shingle_sets(batch["text"], self.width)
            return {
                "node": batch["node"],
                "tokens": Ragged(sets.values.view(np.int64), sets.offsets).to_arrow(),
            }

        node_texts = texts.join(
            broadcast_if_small(nodes.select("document", "node")), "document"
        ).select("node", "text")
        sets = store(
            map_slices(node_texts, shingle_batch, "node long, tokens array<long>"),
            "shingle-sets",
        )
        by_token = sets.select("node", explode("tokens").alias("token")).groupBy(
            "token"
        )
        unique_tokens = by_token.agg(
            F.min("node").alias("node"), F.max("node").alias("last")
        ).filter("node = last")
        combined = sets.unionByName(
            unique_tokens.select("node", "token"), allowMissingColumns=True
        ).groupBy("node")
        combined = combined.agg(
            first("tokens", ignorenulls=True).alias("tokens"),
            collect_list("token").alias("private"),
        )
        n_shared = size("tokens").cast("long") - size("private")
        candidates = combined.filter(
            meets_jaccard_threshold(n_shared, n_shared + size("tokens"), self.threshold)
        )
        return candidates.selectExpr(
            "node",
            "bigint(size(tokens)) AS size",
            "array_except(tokens, private) AS tokens",
        )

    def _pages(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return every cell member with its token set, its `page` number and its cell's total number of `pages`."""
        cells = self._cells(nodes)
        sets = self._shared_tokens(texts, nodes.join(cells, "node", "left_semi"))
        members = store(
            cells.join(sets, "node").withColumn("counted", size("tokens").cast("long")),
            "cell-members",
        )

        weight = col("size") + _POINT_WEIGHT
        cell_window = Window.partitionBy("cell")
        weight_sum = F.sum(col("count") * weight)
        paging_cols = {
            "end": weight_sum.over(cell_window.orderBy("size")),
            "pages": ceil(weight_sum.over(cell_window) / self.page_tokens),
        }
        size_buckets = (
            members.groupBy("cell", "size")
            .count()
            .withColumns(paging_cols)
            .filter("pages > 1")
        )
        start = col("end") - (pmod(xxhash64("node"), col("count")) + 1) * weight
        bucketed = lookup(members, size_buckets, ["cell", "size"], ["node"], "left")
        paged = bucketed.withColumn("page", floor(start / self.page_tokens)).fillna(
            {"page": 0, "pages": 1}
        )
        return paged.select(*members.columns, "page", "pages")

    def _leaders(self, pages: DataFrame) -> DataFrame:
        """Return the component representative (`leader`) of each `node` that has a match."""
        total_weight, max_pages = (
            pages.agg(F.sum(col("size") + _POINT_WEIGHT), F.max("pages"))
            .fillna(0)
            .first()
        )
        is_anchor = expr("node = cell")
        target_pages = when(is_anchor, expr("sequence(0, pages - 1)")).otherwise(
            array("page")
        )
        first_pass = pages.withColumn("page", explode(target_pages)).withColumn(
            "turn", when(is_anchor, 0).otherwise(1)
        )
        bucket_id = pmod(
            xxhash64("cell", "page"), lit(1 + total_weight // self.page_tokens)
        )
        leaders = self._merged(
            self._join(
                first_pass.withColumns({"lot": bucket_id, "leader": col("node")})
            )
        )
        if max_pages <= 1:
            return leaders
        multi_page_cells = pages.filter("pages > 1").join(leaders, "node", "left")
        multi_page_cells = store(
            multi_page_cells.withColumn("leader", coalesce("leader", "node")),
            "crowded-cells",
        )
        return self._merged(self._join(self._visits(multi_page_cells)).union(leaders))

    def _visits(self, multi_page_cells: DataFrame) -> DataFrame:
        """Build join buckets pairing each candidate page with page-sized probe batches from outside the largest component."""
        component_sizes = multi_page_cells.groupBy("cell", "leader").count()
        largest_components = component_sizes.groupBy("cell").agg(
            max_by("leader", struct("count", "leader")).alias("largest")
        )
        probe_nodes = lookup(
            multi_page_cells, largest_components, ["cell"], ["node"]
        ).filter("leader != largest")
        bound_exprs = (
            "min(size) AS least_size",
            "max(counted) AS most_counted",
            "min(leader) AS low",
            "max(leader) AS high",
        )
        page_bounds = multi_page_cells.groupBy(
            "cell", col("page").alias("visited")
        ).agg(*map(expr, bound_exprs))
        can_match = meets_jaccard_threshold(
            least("counted", "most_counted"),
            col("size") + col("least_size"),
            self.threshold,
        )
        can_add_edge = expr("visited != page AND NOT (leader = low AND leader = high)")
        probes = lookup(probe_nodes, page_bounds, ["cell"], ["node"]).filter(
            can_add_edge & can_match
        )
        probes = probes.selectExpr(
            "cell", "visited AS page", "node", "leader", "size", "tokens", "1 AS turn"
        )

        n_batches = ceil(F.sum(col("size") + _POINT_WEIGHT) / self.page_tokens).alias(
            "batches"
        )
        batch_counts = materialize(probes.groupBy("cell", "page").agg(n_batches))
        combined = lookup(
            probes.unionByName(multi_page_cells, allowMissingColumns=True),
            batch_counts,
            ["cell", "page"],
            ["node"],
        )
        batch_id = expr(
            "explode(if(turn IS NULL, sequence(0, batches - 1), array(pmod(xxhash64(node), batches))))"
        )
        return combined.withColumn("batch", batch_id).withColumn(
            "lot", xxhash64("cell", "page", "batch")
        )

    def _join(self, buckets: DataFrame) -> DataFrame:
        """Index each bucket (`lot`), probe it with its sets that have a non-null `turn`, and return edges between leaders."""
        threshold = self.threshold
        schema = ddl_to_arrow_schema(_EDGE_SCHEMA)

        def join_bucket(bucket: pa.Table) -> pa.Table:
            probe_order = pc.sort_indices(
                bucket, [("turn", "ascending"), ("node", "ascending")]
            ).to_numpy()
            bucket = bucket.take(
                probe_order[
                    np.sort(
                        np.unique(
                            bucket["node"].to_numpy()[probe_order], return_index=True
                        )[1]
                    )
                ]
            )
            tokens = bucket["tokens"].combine_chunks()
            leaders = bucket["leader"].to_numpy()
            sets = Ragged.of_sizes(
                tokens.flatten().to_numpy().view(np.uint64),
                tokens.value_lengths().to_numpy(),
            )
            probes = np.arange(len(bucket) - bucket["turn"].null_count)
            merged = merge_similar_sets(
                sets, bucket["size"].to_numpy(), leaders, probes, threshold
            )
            return pa.table(
                list(
                    np.unique(np.stack([leaders, merged])[:, leaders != merged], axis=1)
                ),
                schema=schema,
            )

        buckets = spread(
            buckets.select("lot", "node", "leader", "size", "tokens", "turn"), "lot"
        )
        return buckets.groupBy("lot").applyInArrow(join_bucket, _EDGE_SCHEMA)

    @staticmethod
    def _merged(edges: DataFrame) -> DataFrame:
        """Return the component `leader` of every `node` in `edges`, including the leaders themselves."""
        memberships = find_connected_components(edges).select(
            explode(array("node", "leader")).alias("node"), "leader"
        )
        return materialize(memberships.distinct())
