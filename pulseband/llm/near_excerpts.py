"""Candidate generation for excerpts that have no match at the first occurrences of their min-hashes.

1. Aggregate each shingle's frequency and the first document that contains it.
2. Keep an unresolved excerpt as a *query* if enough of its shingles occur in earlier documents. Most are pruned here,
   as they share only one line.
3. If a query can miss `n` of those shingles, every match contains one of its `n + 1` rarest (prefix filtering). Emit
   a *probe* (or "ask") for each of them.
4. Split each shingle's *postings* (or "holders") into waves of increasing size, so the search can stop at the first
   match.
5. Repetitive text has no rare shingle to probe. In that case, bit sketches of both sides prune nearly all postings.

Text is processed in *bundles* of segments (`stretches`), a few megabytes each. Shingles are pre-aggregated per bundle,
so even the most frequent shingle costs one entry per bundle, and many entries are packed into each shuffled row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, monotonically_increasing_id

from pulseband.llm.batches import (
    Ragged,
    ddl_to_arrow_schema,
    to_binary_array,
    to_ragged_bytes,
    map_slices,
    sizes_to_offsets,
)
from pulseband.llm.compact_windows import count_interval_coverage
from pulseband.llm.excerpts import (
    ExcerptMatcher,
    group_consecutive,
    ngram_starts,
    unpack_word_hashes,
)
from pulseband.llm.words import SHINGLE_WORDS, mix_hash64, hash_shingles
from pulseband.runtime import get_shuffle_partitions, spread, store

# Each segment holds its `words` from position `start`. `open` has one byte per word, set if the excerpt there is unresolved.
BUNDLE = (
    "stretches array<struct<doc_id: long, start: long, words: binary, open: binary>>"
)

# Approximate cumulative number of a shingle's postings checked by the end of each wave. The last wave takes the remainder.
WAVE_ENDS = (1 << 3, 1 << 6, 1 << 10, 1 << 15, 1 << 21, 1 << 28)

# A row is either a posting for `key`, checked in `wave`, or a probe for `key` from the queries `first` to `last` of a
# `run`, where `wave` is the last wave of that key's postings. `sketch` is set only for text with repeated shingles.
_SHINGLE_USAGE_SCHEMA = "key long, doc_id long, position long, wave int, sketch array<long>, run long, first long, last long, spare int"

# Number of 64-bit words in each half of a sketch: one half covers the text before its shingle, the other the rest.
# Each of the first few occurrences of a shingle sets one bit.
_SKETCH_WORDS = 4

# Packed entries: shingle key, segment count, first document, and last document with the shingle in an unresolved excerpt.
_ENTRIES_SCHEMA = "bundle long, lot long, entries binary"
_AGGREGATORS = np.add, np.minimum, np.maximum
_ENTRY_SIZE = 1 + len(_AGGREGATORS)
_LEAST = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max

_POSITION_BITS = 26
_EXCERPT_BATCH_SIZE = 1 << 15


def _unpack_entries(rows: pa.Array) -> np.ndarray:
    return to_ragged_bytes(rows).values.view(np.int64).reshape(-1, _ENTRY_SIZE)


def _pack_entries(entries: np.ndarray, counts: np.ndarray) -> pa.Array:
    return to_binary_array(Ragged.of_sizes(entries.ravel(), counts * _ENTRY_SIZE))


def _aggregate_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one (key, sum, min, max) entry per distinct key, sorted by key, and the entry index of each input row."""
    order = np.argsort(keys)
    is_first = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    group_starts = np.flatnonzero(is_first)
    entry_idx = np.empty(len(keys), np.int64)
    entry_idx[order] = np.cumsum(is_first) - 1
    aggregates = (
        ufunc.reduceat(column[order], group_starts)
        for ufunc, column in zip(_AGGREGATORS, columns)
    )
    return np.column_stack([keys[order[group_starts]], *aggregates]), entry_idx


def _assign_waves(ranks: np.ndarray) -> np.ndarray:
    return np.searchsorted(WAVE_ENDS, ranks)


def _compute_sketch_bits(
    keys: np.ndarray, occurrences: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """Return one sketch per row, setting a bit for each (shingle, occurrence index) pair marked as `present`."""
    hashes = mix_hash64(keys.view(np.uint64), occurrences)
    bits = present.astype(np.uint64) << (hashes & 63)
    word_idx = (hashes >> 6) % _SKETCH_WORDS
    return np.stack(
        [
            np.bitwise_or.reduce(bits * (word_idx == word), axis=1)
            for word in range(_SKETCH_WORDS)
        ],
        axis=1,
    )


def _to_sketch_array(bits: np.ndarray, has_sketch: np.ndarray) -> pa.Array:
    """Build a list array with the next row of `bits` wherever `has_sketch` is true, and null elsewhere."""
    offsets = pa.array(sizes_to_offsets(has_sketch * bits.shape[1]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, bits.ravel().view(np.int64), mask=pa.array(~has_sketch)
    )


def sketches_may_match(probe_col: str, posting_col: str) -> Column:
    """Check whether two sketches allow a match. Each bit set only in the probe implies a missing shingle."""
    missing = " + ".join(
        f"bit_count({probe_col}[{word}] & ~{posting_col}[{word}])"
        for word in range(2 * _SKETCH_WORDS)
    )
    return expr(f"{probe_col} IS NULL OR {missing} <= spare")


class _Bundle(NamedTuple):
    """The concatenated segments of a bundle. The first four arrays have one element per word."""

    stretches: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray
    shingles: np.ndarray
    excerpts: np.ndarray
    open_excerpts: np.ndarray


@dataclass(frozen=True)
class CandidateFilter:
    """Selects the excerpts that could still have a match, and the candidates they could match."""

    excerpts: ExcerptMatcher

    def asks_and_holders(self, bundles: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the probes for the queries in `bundles` and the postings of every shingle that could be probed."""
        bundles = store(
            bundles.withColumn("bundle", monotonically_increasing_id()), "stretches"
        )
        num_buckets = max(bundles.count(), get_shuffle_partitions(bundles.sparkSession))
        arrow_schema = ddl_to_arrow_schema(_ENTRIES_SCHEMA)

        def partition_entries(batch: pa.RecordBatch) -> dict:
            entries = self._entries(self._unpacked(batch))
            bucket_ids, counts = np.unique(
                ((entries[:, 0] >> 33) + (1 << 30)) * num_buckets >> 31,
                return_counts=True,
            )
            bundle_ids = pa.repeat(batch["bundle"][0], len(bucket_ids))
            return {
                "bundle": bundle_ids,
                "lot": bucket_ids,
                "entries": _pack_entries(entries, counts),
            }

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            rows = bucket["entries"].combine_chunks()
            totals, entry_idx = _aggregate_by_key(*_unpack_entries(rows).T)
            is_relevant = Ragged(
                (totals[:, 2] < totals[:, 3])[entry_idx],
                to_ragged_bytes(rows).offsets // (8 * _ENTRY_SIZE),
            )
            packed_stats = _pack_entries(
                totals[entry_idx[is_relevant.values]], is_relevant.sums()
            )
            return pa.table(
                [bucket["bundle"], bucket["lot"], packed_stats], schema=arrow_schema
            ).filter(is_relevant.sums() > 0)

        partitioned = spread(
            map_slices(bundles, partition_entries, _ENTRIES_SCHEMA, limit=1), "lot"
        )
        stats = spread(
            partitioned.groupBy("lot").applyInArrow(aggregate_bucket, _ENTRIES_SCHEMA),
            "bundle",
        )
        stats = stats.groupBy("bundle").agg(collect_list("entries").alias("answers"))
        usages = store(
            map_slices(
                bundles.join(stats, "bundle"),
                self._uses,
                _SHINGLE_USAGE_SCHEMA,
                limit=1,
            ),
            "shingle-uses",
        )
        return usages.filter("run IS NOT NULL"), usages.filter("run IS NULL").drop(
            "run", "first", "last", "spare"
        )

    def _unpacked(self, batch: pa.RecordBatch) -> _Bundle:
        doc_ids, starts, packed_words, open_flags = (
            batch["stretches"].flatten().flatten()
        )
        words = unpack_word_hashes(packed_words)
        keys = np.append(
            hash_shingles(words.values).view(np.int64), [0] * (SHINGLE_WORDS - 1)
        )[: len(words.values)]
        segment_idx = words.row_numbers()
        is_open = to_ragged_bytes(open_flags).values
        positions = (
            np.arange(len(keys)) + (starts.to_numpy() - words.offsets[:-1])[segment_idx]
        )
        ngram_offsets = (
            ngram_starts(words, length)
            for length in (SHINGLE_WORDS, self.excerpts.words)
        )
        return _Bundle(
            segment_idx,
            keys,
            doc_ids.to_numpy()[segment_idx],
            positions,
            *ngram_offsets,
            np.flatnonzero(is_open),
        )

    def _within(self, starts: np.ndarray, size: int) -> np.ndarray:
        return count_interval_coverage(starts, starts + self.excerpts.width, size) > 0

    def _entries(self, bundle: _Bundle) -> np.ndarray:
        doc_ids = bundle.doc_ids[bundle.shingles]
        is_open = self._within(bundle.open_excerpts, len(bundle.keys))
        columns = (
            np.zeros(len(doc_ids), np.int64),
            doc_ids,
            np.where(is_open[bundle.shingles], doc_ids, _LEAST),
        )
        entries, entry_idx = _aggregate_by_key(bundle.keys[bundle.shingles], *columns)
        entry_segments = np.sort(
            entry_idx << _POSITION_BITS | bundle.stretches[bundle.shingles]
        )
        entries[:, 1] = np.bincount(
            entry_segments[np.diff(entry_segments, prepend=-1) != 0] >> _POSITION_BITS
        )
        return entries

    def _uses(self, batch: pa.RecordBatch) -> dict:
        bundle = self._unpacked(batch)
        stats = _unpack_entries(batch["answers"].flatten())
        stats_idx = (
            pc.index_in(bundle.keys, pa.array(stats[:, 0])).fill_null(-1).to_numpy()
        )
        frequencies, first_doc, last_open_doc = np.vstack(
            [stats[:, 1:], [0, _MOST, _LEAST]]
        ).T[:, stats_idx]
        may_be_probed = last_open_doc > bundle.doc_ids
        candidates = bundle.excerpts[
            self.excerpts.count(may_be_probed, bundle.excerpts) >= self.excerpts.needed
        ]
        posting_idx = np.flatnonzero(
            may_be_probed & self._within(candidates, len(may_be_probed))
        )
        postings = self._holders(
            bundle,
            posting_idx,
            frequencies[posting_idx],
            (bundle.doc_ids == first_doc)[posting_idx],
        )
        probes = self._asks(bundle, frequencies * (first_doc < bundle.doc_ids))
        rows = pa.concat_tables([postings, *probes], promote_options="default")
        word_idx = rows["place"].to_numpy()
        nulls = pa.nulls(len(rows))
        return {
            **dict.fromkeys(("run", "first", "last", "spare"), nulls),
            **{name: rows[name].combine_chunks() for name in rows.column_names},
            "key": bundle.keys[word_idx],
            "doc_id": bundle.doc_ids[word_idx],
            "position": bundle.positions[word_idx],
        }

    def _holders(
        self,
        bundle: _Bundle,
        posting_idx: np.ndarray,
        frequencies: np.ndarray,
        is_first_doc: np.ndarray,
    ) -> pa.Table:
        """Build a posting for each shingle in `posting_idx`, with its `wave` and a sketch of all excerpts covering it.

        Waves are assigned by document hash, so all shingles of a document lead to the same few comparisons. If a
        shingle repeats within a segment, its later occurrences are deferred until all other postings have been checked.
        """
        width = self.excerpts.width
        keys = bundle.keys[posting_idx]
        doc_hashes = mix_hash64(bundle.doc_ids[posting_idx].view(np.uint64))
        entries, entry_idx = _aggregate_by_key(
            keys + bundle.stretches[posting_idx], posting_idx, posting_idx, posting_idx
        )
        first = entries[entry_idx, 2]
        last = entries[entry_idx, 3]
        waves = np.where(
            posting_idx == first,
            _assign_waves(doc_hashes / 2.0**64 * frequencies * ~is_first_doc),
            _assign_waves(frequencies) + 1,
        )

        repeated_idx = posting_idx[first < last]
        has_sketch, in_sketch_range = (
            count_interval_coverage(
                (repeated_idx - radius).clip(0),
                repeated_idx + radius + 1,
                len(bundle.keys),
            )[posting_idx]
            > 0
            for radius in (width - 1, 2 * width)
        )
        occurrences = np.arange(width - self.excerpts.needed + 1)
        bits = _compute_sketch_bits(
            keys[in_sketch_range, None],
            occurrences,
            (occurrences == 0) | (first < last)[in_sketch_range, None],
        )
        padded_idx = posting_idx + width * bundle.stretches[posting_idx]
        bounds = np.searchsorted(
            padded_idx[in_sketch_range],
            padded_idx[has_sketch, None] + [1 - width, 0, width],
        ).ravel()
        halves = np.bitwise_or.reduceat(np.pad(bits, ((0, 1), (0, 0))), bounds)
        sketches = _to_sketch_array(np.hstack([halves[::3], halves[1::3]]), has_sketch)
        return pa.table({"place": posting_idx, "wave": waves, "sketch": sketches})

    def _asks(self, bundle: _Bundle, frequencies: np.ndarray) -> Iterator[pa.Table]:
        """Yield the probes for each `run` of consecutive queries, each covering the queries from `first` to `last`.

        `frequencies` is 0 for shingles absent from earlier documents. Excerpts with identical shingles have the same
        matches, so where they overlap only the first and last need probes. No excerpt probes the same shingle twice.
        """
        width = self.excerpts.width
        min_overlap = self.excerpts.needed
        position_mask = (1 << _POSITION_BITS) - 1
        seen_cumsum = sizes_to_offsets(frequencies > 0)
        excerpt_slack = seen_cumsum[width:] - seen_cumsum[:-width] - min_overlap
        queries = group_consecutive(
            bundle.open_excerpts[excerpt_slack[bundle.open_excerpts] >= 0]
        )
        run_starts = np.repeat(queries.values[queries.offsets[:-1]], queries.sizes)
        dedup_keys = (
            self.excerpts.count(bundle.keys, queries.values)
            + queries.values
            - (queries.values - run_starts) % width
        )
        query_idx = np.unique(
            _aggregate_by_key(dedup_keys, *[np.arange(len(run_starts))] * 3)[0][:, 2:]
        )

        rarity = np.where(
            frequencies > 0,
            frequencies.clip(max=1 << 26) << 10 | bundle.keys & 1023,
            _MOST >> _POSITION_BITS,
        )
        sort_keys = rarity << _POSITION_BITS | np.arange(len(frequencies))
        columns = np.arange(width)
        for offset in range(0, len(query_idx), _EXCERPT_BATCH_SIZE):
            batch_idx = query_idx[offset : offset + _EXCERPT_BATCH_SIZE]
            starts = queries.values[batch_idx]
            by_rarity = (
                np.sort(sliding_window_view(sort_keys, width)[starts]) & position_mask
            )
            slack = excerpt_slack[starts]
            keys, is_seen = (
                bundle.keys[by_rarity],
                columns < (min_overlap + slack)[:, None],
            )
            is_first = np.diff(keys, prepend=~keys[:, :1]) != 0
            is_repetitive = (is_seen & ~is_first).sum(axis=1) > slack

            # Queries in the same run share one probe for their range, unless they have their own sketch.
            rows, prefix_cols = np.nonzero(is_first & (columns <= slack[:, None]))
            group_keys = (
                np.where(is_repetitive, ~starts, run_starts[batch_idx])[rows]
                << _POSITION_BITS
                | by_rarity[rows, prefix_cols]
            )
            probe_keys, _, first, last = _aggregate_by_key(
                group_keys, rows, rows, rows
            )[0].T
            range_columns = {
                "run": run_starts[batch_idx][first],
                "first": starts[first],
                "last": starts[last],
            }
            sketch_rows = first[is_repetitive[first]]
            is_before = (
                by_rarity[sketch_rows]
                < (probe_keys & position_mask)[is_repetitive[first], None]
            )
            halves = [
                self._sketch_of(keys[sketch_rows], is_seen[sketch_rows] & in_half)
                for in_half in (is_before, ~is_before)
            ]
            sketches = _to_sketch_array(np.hstack(halves), is_repetitive[first])
            last_wave = _assign_waves(frequencies[probe_keys & position_mask]) + 1
            probe_columns = {
                "place": probe_keys & position_mask,
                "wave": last_wave,
                "sketch": sketches,
                "spare": slack[first],
            }
            yield pa.table(
                probe_columns
                | {
                    name: bundle.positions[word_idx]
                    for name, word_idx in range_columns.items()
                }
            )

    def _sketch_of(self, keys: np.ndarray, present: np.ndarray) -> np.ndarray:
        """Return the sketch bits for the `present` shingles of each row. Equal keys must be adjacent within a row."""
        columns = np.arange(keys.shape[1])
        is_first = (np.diff(keys, prepend=~keys[:, :1]) != 0) | np.diff(
            present, prepend=False
        )
        occurrences = columns - np.maximum.accumulate(columns * is_first, axis=1)
        return _compute_sketch_bits(
            keys,
            occurrences,
            present & (occurrences <= self.excerpts.width - self.excerpts.needed),
        )
