"""Vocabulary divergence between the sources of a language, and the most distinctive terms of each source.

A *group* is a (language, source) pair. Its smoothed *rate* for a term is an integer in parts per billion. The
divergence between rates `p` and `q` is the triangular discrimination `(p - q)^2 / (p + q)`, rounded down.

Summing this over all terms for all pairs of groups is a sparse matrix product, computed row by row (Gustavson, 1978):
each group scatters its terms through an inverted index into a dense accumulator with one slot per peer. Pairs of
postings are never materialized as rows. A group assigns the same *baseline* rate to every term it lacks, so those
entries stay implicit: the sums are initialized as if no two groups shared a term, then corrected for each shared term.

The product is partitioned into tiles by group block, peer block and term stripe, so neither a very large source nor a
very large language has to fit in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, ifnull, lit, row_number

from pulseband.llm.batches import (
    Ragged,
    ddl_to_arrow_schema,
    to_binary_array,
    to_ragged_bytes,
    expand_counts,
    map_slices,
)
from pulseband.llm.words import split_words
from pulseband.runtime import materialize, spread, store
from pulseband.skew import lookup

RATE_SCALE = 1_000_000_000

# Byte translation applied before tokenizing: lowercase ASCII letters and replace all other ASCII bytes with a space.
_TERM_BYTE_LOOKUP = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    "u1",
)

# Larger slices pre-aggregate more text at once, leaving fewer rows to shuffle.
_SLICE_BYTES = 8 << 20

_GROUP_COLUMNS = ["lang", "source"]
_TILE_COLUMNS = ["lang", "stripe", "block", "peer_block"]
_COUNTS_SCHEMA = "lang string, source string, term string, count long, documents long"
_VALUES_SCHEMA = "lang string, source string, item string, value long"


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Compute the term frequency and document frequency for each group and term in a batch."""
    text_bytes = to_ragged_bytes(batch["text"])
    words, offsets = split_words(
        to_binary_array(
            Ragged(_TERM_BYTE_LOOKUP[text_bytes.values], text_bytes.offsets)
        ).view(pa.string())
    )
    terms = words.dictionary_encode()
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_COLUMNS
    )
    group_ids = lang_ids * batch.num_rows + source_ids
    group_order = np.argsort(group_ids, kind="stable")
    doc_ranks = np.repeat(np.argsort(group_order), np.diff(offsets))
    term_doc_keys, counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) << 32 | doc_ranks, return_counts=True
    )
    term_ids = term_doc_keys >> 32
    rows = group_order[term_doc_keys & 0xFFFFFFFF]
    posting_starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1) | np.diff(group_ids[rows], prepend=-1)
    )
    posting_counts = Ragged(counts, np.append(posting_starts, len(term_doc_keys)))
    group_keys = {
        name: batch[name].take(rows[posting_starts]) for name in _GROUP_COLUMNS
    }
    aggregates = {"count": posting_counts.sums(), "documents": posting_counts.sizes}
    return (
        group_keys
        | {"term": terms.dictionary.take(term_ids[posting_starts])}
        | aggregates
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


class Postings(NamedTuple):
    """A sparse matrix of rates, indexed by group id and term id. Missing entries default to the group's baseline."""

    groups: np.ndarray
    terms: np.ndarray
    rates: np.ndarray
    baselines: np.ndarray


def _build_inverted_index(ids: np.ndarray, size: int) -> Ragged:
    """Map each id below `size` to the positions where it occurs in `ids`."""
    return Ragged.of_sizes(
        np.argsort(ids, kind="stable"), np.bincount(ids, minlength=size)
    )


def iter_divergence_rows(
    postings: Postings, peers: Postings, n_terms: int, vocabulary_size: int
) -> Iterator[np.ndarray]:
    """Yield, for each group in `postings`, its divergence from every group in `peers`, summed over the terms.

    Term ids are below `n_terms`. The divergence between two baselines is counted `vocabulary_size` times, minus once
    for each term that either group has, so results for disjoint sets of terms are additive.
    """
    term_index = _build_inverted_index(peers.terms, n_terms)
    group_index = _build_inverted_index(postings.groups, len(postings.baselines))
    peer_rate_keys, key_counts = np.unique(
        peers.groups << 32 | peers.rates, return_counts=True
    )
    key_peers = peer_rate_keys >> 32
    key_rates = peer_rate_keys & 0xFFFFFFFF
    peers_per_term = term_index.sizes
    for group, baseline in enumerate(postings.baselines):
        terms = postings.terms[group_index.row(group)]
        rates = postings.rates[group_index.row(group)]
        baseline_divergence = _triangular_discrimination(baseline, peers.baselines)
        distinct_rates, counts = np.unique(rates, return_counts=True)
        sums = vocabulary_size * baseline_divergence + counts @ (
            _triangular_discrimination(distinct_rates[:, None], peers.baselines)
            - baseline_divergence
        )
        np.add.at(
            sums,
            key_peers,
            key_counts
            * (
                _triangular_discrimination(baseline, key_rates)
                - baseline_divergence[key_peers]
            ),
        )

        entries, match_offsets = expand_counts(peers_per_term[terms])
        matches = term_index.values[term_index.offsets[terms][entries] + match_offsets]
        peer_ids = peers.groups[matches]
        p = rates[entries]
        q = peers.rates[matches]
        already_counted = (
            _triangular_discrimination(p, peers.baselines[peer_ids])
            + _triangular_discrimination(baseline, q)
            - baseline_divergence[peer_ids]
        )
        np.add.at(sums, peer_ids, _triangular_discrimination(p, q) - already_counted)
        yield sums


def _build_postings(table: pa.Table, terms: pa.Array) -> tuple[pa.Table, Postings]:
    """Split one side of a tile into its groups (the rows with a null term) and their postings."""
    groups = table.filter(pc.is_null(table["term"]))
    entries = table.filter(pc.is_valid(table["term"]))
    indices = pc.index_in(entries["source"], groups["source"]), pc.index_in(
        entries["term"], terms
    )
    columns = (*indices, entries["rate"], groups["rate"])
    return groups, Postings(*(column.to_numpy().astype(np.int64) for column in columns))


def _rank_within_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
        ),
    )


@dataclass(frozen=True)
class TermRates:
    """Term rates for a corpus: `postings` has the rates of observed terms, and `groups` has each group's baseline."""

    postings: DataFrame
    groups: DataFrame

    def typical_terms(self, limit: int) -> DataFrame:
        """Return the terms (`item`) each `lang` and `source` overuses relative to its language, scored by `value`.

        `rank` runs from 1 to `limit` by descending value, with ties broken by the term's byte order.
        """
        value_expr = (
            "(rate - lang_rate) * (rate - lang_rate) DIV (rate + lang_rate) AS value"
        )
        overrepresented = self.postings.filter("rate > lang_rate").selectExpr(
            *_GROUP_COLUMNS, "term AS item", value_expr
        )
        return _rank_within_group(overrepresented).filter(col("rank") <= limit)

    def source_distances(
        self, block_groups: int = 256, tile_postings: int = 250_000
    ) -> DataFrame:
        """Return the total divergence (`value`) and `rank` of every other source (`item`) per `lang` and `source`.

        Each task compares two blocks of about `block_groups` groups, with about `tile_postings` postings per side.
        """
        arrow_schema = ddl_to_arrow_schema(_VALUES_SCHEMA)

        def multiply_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left) or not len(right):
                return arrow_schema.empty_table()
            terms = pa.concat_tables([left, right])["term"].unique()
            (groups, postings), (peer_groups, peer_postings) = _build_postings(
                left, terms
            ), _build_postings(right, terms)
            vocabulary_size = (
                groups["vocabulary"][0].as_py()
                if groups["stripe"][0].as_py() == 0
                else 0
            )
            sums = np.concatenate(
                list(
                    iter_divergence_rows(
                        postings, peer_postings, len(terms), vocabulary_size
                    )
                )
            )
            group_idx, peer_idx = np.divmod(np.arange(len(sums)), len(peer_groups))
            key_columns = *groups.select(_GROUP_COLUMNS).take(
                group_idx
            ).columns, peer_groups["source"].take(peer_idx)
            return pa.table([*key_columns, sums], schema=arrow_schema)

        blocks_expr = f"(1 + count(*) DIV {block_groups})"
        stripes_expr = f"1 + sum(postings) DIV ({blocks_expr} * {tile_postings})"
        tiling = self.groups.groupBy("lang").agg(
            expr(blocks_expr).alias("blocks"), expr(stripes_expr).alias("stripes")
        )
        entries = self.postings.drop("lang_rate").unionByName(
            self.groups.drop("postings"), allowMissingColumns=True
        )
        entries = lookup(entries, tiling, ["lang"], ["source", "term"])

        def assign_tiles(hashed_column: str, replicated_column: str) -> DataFrame:
            tiled = entries.selectExpr(
                "* EXCEPT (blocks, stripes)",
                "explode(if(term IS NULL, sequence(0, stripes - 1), array(pmod(xxhash64(term), stripes)))) AS stripe",
                f"pmod(xxhash64(source), blocks) AS {hashed_column}",
                f"explode(sequence(0, blocks - 1)) AS {replicated_column}",
            )
            columns = *_TILE_COLUMNS, "source", "term", "rate", "vocabulary"
            return spread(tiled.select(*columns).toDF(*columns), *_TILE_COLUMNS)

        left = assign_tiles("block", "peer_block").groupBy(*_TILE_COLUMNS)
        right = assign_tiles("peer_block", "block").groupBy(*_TILE_COLUMNS)
        partial_sums = (
            left.cogroup(right)
            .applyInArrow(multiply_tile, _VALUES_SCHEMA)
            .filter("source != item")
        )
        return _rank_within_group(
            partial_sums.groupBy(*_GROUP_COLUMNS, "item").agg(
                F.sum("value").alias("value")
            )
        )


def compute_term_rates(
    docs: DataFrame, min_documents: int = 10, pseudo_count: int = 2
) -> TermRates:
    """Compute smoothed term rates. A term is a run of lowercased ASCII letters and non-ASCII characters.

    A language's vocabulary is the `V` terms found in at least `min_documents` of its documents. For a group or language
    with `N` occurrences of those terms, the rate is exactly
    `1 + floor(RATE_SCALE * (count + pseudo_count) / (N + pseudo_count * V))`.

    A null `text`, `lang` or `source` is treated as an empty string. Groups without terms are kept, and all distances in
    a language without terms are 0. Duplicate rows are not deduplicated, long texts are not truncated, extra columns are
    ignored regardless of their names, and an empty input produces no groups.
    """

    def smoothed_rate(count: str, total: str) -> Column:
        rate_expr = f"({count} + {pseudo_count}) * {RATE_SCALE}BD DIV nullif({total} + {pseudo_count} * vocabulary, 0)"
        return expr(f"1 + ifnull({rate_expr}, 0)")

    texts = docs.select(
        *(
            ifnull(col(name).cast("string"), lit("")).alias(name)
            for name in (*_GROUP_COLUMNS, "text")
        )
    )
    counts = map_slices(texts, _count_terms, _COUNTS_SCHEMA, _SLICE_BYTES).groupBy(
        *_GROUP_COLUMNS, "term"
    )
    counts = counts.agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
    }
    counts = counts.withColumns(
        totals | {"leads": col("source") == F.min("source").over(term_window)}
    )
    frequent_terms = store(
        counts.filter(col("documents") >= min_documents).drop("documents"),
        "term-counts",
    )

    group_rows = texts.select(*_GROUP_COLUMNS).unionByName(
        frequent_terms.select(*_GROUP_COLUMNS, "count", "leads"),
        allowMissingColumns=True,
    )
    agg_exprs = (
        "ifnull(sum(count), 0) AS total",
        "count(count) AS postings",
        "count_if(leads) AS led",
    )
    lang_exprs = (
        "sum(total) OVER (PARTITION BY lang) AS lang_total",
        "sum(led) OVER (PARTITION BY lang) AS vocabulary",
    )
    groups = materialize(
        group_rows.groupBy(*_GROUP_COLUMNS)
        .agg(*map(expr, agg_exprs))
        .selectExpr("* EXCEPT (led)", *lang_exprs)
    )

    rates = smoothed_rate("count", "total").alias("rate"), smoothed_rate(
        "lang_count", "lang_total"
    ).alias("lang_rate")
    postings = lookup(frequent_terms, groups, _GROUP_COLUMNS, ["term"]).select(
        *_GROUP_COLUMNS, "term", *rates
    )
    return TermRates(
        postings,
        groups.select(
            *_GROUP_COLUMNS,
            smoothed_rate("0", "total").alias("rate"),
            "postings",
            "vocabulary",
        ),
    )
