"""Encoding and comparison of excerpts (word n-grams) for passage matching.

Words are packed as 32-bit hashes into one binary value, so each text is tokenized and hashed only once. A *position*
stores the word index in its low 32 bits and a text hash in its high bits, which distinguishes texts with the same id.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pulseband.llm.batches import Ragged, to_ragged_bytes, sizes_to_offsets
from pulseband.llm.words import GOLDEN_RATIO_64, SHINGLE_WORDS, hash_shingles

WORD_DTYPE = np.dtype("<u4")
POSITION_BITS = 32

# A link records that the excerpts from `first` to `last` are similar to excerpts in `origin`, or exact matches if
# `copied`. The shared words span `[start, end)` in the document and `[origin_start, origin_end)` in the origin.
LINK_SCHEMA = (
    "doc_id long, first long, last long, copied boolean, start long, end long, "
    "origin long, origin_start long, origin_end long, similarity double"
)


def unpack_word_hashes(packed: pa.Array) -> Ragged:
    """Decode each binary value into a row of word hashes."""
    raw_bytes = to_ragged_bytes(packed)
    return Ragged(
        raw_bytes.values.view(WORD_DTYPE), raw_bytes.offsets // WORD_DTYPE.itemsize
    )


def ngram_starts(words: Ragged, length: int) -> np.ndarray:
    """Return the start index in `words.values` of every n-gram of `length` words that lies within a single row."""
    counts = np.maximum(words.sizes - length + 1, 0)
    return np.arange(counts.sum()) + np.repeat(
        words.offsets[:-1] - sizes_to_offsets(counts)[:-1], counts
    )


def group_consecutive(indices: np.ndarray) -> Ragged:
    """Group ascending `indices` into one row per run of consecutive values."""
    return Ragged(
        indices,
        np.append(np.flatnonzero(np.diff(indices, prepend=-2) != 1), len(indices)),
    )


def _match_shingles(
    left: Ragged, right: Ragged, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per shingle in `left`, the index of an equal one in the same row of `right` (or -1) and an aligned flag.

    A match is aligned if its offset within the row is greater by that row's value in `shifts`. Matches are one-to-one.
    """
    left_starts = ngram_starts(left, SHINGLE_WORDS)
    right_starts = ngram_starts(right, SHINGLE_WORDS)
    left_rows = left.row_numbers()[left_starts]
    right_rows = right.row_numbers()[right_starts]
    left_keys = (
        hash_shingles(left.values)[left_starts]
        + left_rows.view(np.uint64) * GOLDEN_RATIO_64
    )
    right_keys = np.zeros(len(right.values) + 1, np.uint64)
    right_keys[right_starts] = (
        hash_shingles(right.values)[right_starts]
        + right_rows.view(np.uint64) * GOLDEN_RATIO_64
    )
    expected_idx = np.clip(
        left_starts + (right.offsets[:-1] - left.offsets[:-1] + shifts)[left_rows],
        -1,
        len(right.values),
    )
    is_equal = right_keys[expected_idx] == left_keys

    matches = np.full(len(left.values), -1, np.int32)
    is_aligned = np.zeros(len(left.values), bool)
    matches[left_starts[is_equal]], is_aligned[left_starts[is_equal]] = (
        expected_idx[is_equal],
        True,
    )
    right_keys[expected_idx[is_equal]] = 0
    unmatched_right = np.flatnonzero(right_keys)
    left_idx = (
        pc.index_in(right_keys[unmatched_right], pa.array(left_keys[~is_equal]))
        .fill_null(-1)
        .to_numpy()
    )
    matches[left_starts[~is_equal][left_idx[left_idx >= 0]]] = unmatched_right[
        left_idx >= 0
    ]
    return matches, is_aligned


@dataclass(frozen=True)
class ExcerptMatcher:
    """Matches excerpts of length `words`. Two are similar if their shingles' Jaccard similarity reaches `threshold`."""

    words: int
    threshold: float

    @property
    def width(self) -> int:
        """The number of shingles in an excerpt."""
        return self.words - SHINGLE_WORDS + 1

    @property
    def needed(self) -> int:
        """The minimum number of shingles two excerpts must share to be similar."""
        return sum(
            overlap / (2 * self.width - overlap) < self.threshold
            for overlap in range(self.width + 1)
        )

    def count(self, flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Count the flagged shingles in the excerpt at each of `starts`."""
        prefix_sums = sizes_to_offsets(flags)
        return prefix_sums[starts + self.width] - prefix_sums[starts]

    def verify(self, pairs: pa.RecordBatch) -> dict:
        """Verify a batch of candidate pairs and return their links as `LINK_SCHEMA` columns.

        Each pair has `words` starting at position `first` and `origin_words` starting at `origin_first`. The expected
        offset between them is `shift`, but every excerpt on one side is compared with every excerpt on the other.
        """
        words = unpack_word_hashes(pairs["words"])
        origin_words = unpack_word_hashes(pairs["origin_words"])
        first, origin_first, shift = (
            pairs[name].to_numpy() for name in ("first", "origin_first", "shift")
        )
        matches, is_aligned = _match_shingles(
            words, origin_words, first + shift - origin_first
        )
        starts = ngram_starts(words, self.words)
        overlaps = self._overlaps(starts, matches, is_aligned)
        similar, copied = (
            self._runs(starts, overlaps, matches, threshold)
            for threshold in (self.needed, self.width)
        )
        *bounds, min_overlaps = np.hstack([similar, copied])
        rows = np.searchsorted(words.offsets, bounds[0], side="right") - 1
        doc_offsets = (first - words.offsets[:-1])[rows]
        origin_offsets = (origin_first - origin_words.offsets[:-1])[rows]
        return {
            **{name: pairs[name].take(rows) for name in ("doc_id", "origin")},
            **dict(zip(("first", "last", "start", "end"), bounds[:4] + doc_offsets)),
            **dict(zip(("origin_start", "origin_end"), bounds[4:] + origin_offsets)),
            "copied": np.arange(len(rows)) >= similar.shape[1],
            "similarity": min_overlaps / (2 * self.width - min_overlaps),
        }

    def _overlaps(
        self, starts: np.ndarray, matches: np.ndarray, is_aligned: np.ndarray
    ) -> np.ndarray:
        """Return each excerpt's maximum overlap with a single origin excerpt. Exact only if it reaches `needed`."""
        overlaps = self.count(is_aligned, starts)
        match_counts = self.count(matches >= 0, starts)
        if len(
            ambiguous := np.flatnonzero(
                (match_counts >= self.needed) & (match_counts > overlaps)
            )
        ):
            sorted_matches = np.sort(
                sliding_window_view(matches, self.width)[starts[ambiguous]]
            )
            for overlap in range(self.needed, self.width + 1):
                lowest = sorted_matches[:, : self.width - overlap + 1]
                highest = sorted_matches[:, overlap - 1 :]
                overlaps[
                    ambiguous[
                        ((lowest >= 0) & (highest - lowest < self.width)).any(axis=1)
                    ]
                ] = overlap
        return overlaps

    def _runs(
        self,
        starts: np.ndarray,
        overlaps: np.ndarray,
        matches: np.ndarray,
        overlap_threshold: int,
    ) -> np.ndarray:
        """Return the bounds, shared word spans and minimum overlap of each run of excerpts meeting `overlap_threshold`.

        Shingles outside the shared span are not part of the link, so they do not lower its minimum overlap.
        """
        runs = group_consecutive(starts[overlaps >= overlap_threshold])
        matched_idx = np.flatnonzero(matches >= 0)
        if not len(runs.values):
            return np.zeros((7, 0), np.int64)
        first = runs.values[runs.offsets[:-1]]
        last = runs.values[runs.offsets[1:] - 1]
        match_ranges = np.searchsorted(
            matched_idx, np.stack([first, last + self.width], axis=1)
        )
        start = matched_idx[match_ranges[:, 0]]
        end = matched_idx[match_ranges[:, 1] - 1]
        origin_idx = np.append(matches[matched_idx], 0)
        origin_start, origin_end = (
            ufunc.reduceat(origin_idx, match_ranges.ravel())[::2]
            for ufunc in (np.minimum, np.maximum)
        )
        run_ids = runs.row_numbers()
        num_outside = (start[run_ids] - runs.values).clip(0) + (
            runs.values + self.width - 1 - end[run_ids]
        ).clip(0)
        min_overlaps = np.minimum.reduceat(
            overlaps[overlaps >= overlap_threshold] + num_outside, runs.offsets[:-1]
        )
        return np.stack(
            [
                first,
                last,
                start,
                end + SHINGLE_WORDS,
                origin_start,
                origin_end + SHINGLE_WORDS,
                min_overlaps,
            ]
        )
