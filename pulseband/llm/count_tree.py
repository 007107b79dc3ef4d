"""An R-tree over count vectors for Jaccard set similarity joins (based on Zhang et al., 2020).

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. The overlap of two
sets is at most the sum of the element-wise minimum of their vectors. The same sum against the upper corner of a
bounding box bounds the overlap with every set in that box, so the search can prune entire subtrees.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from pulseband.llm.batches import Ragged, expand_counts

NUM_GROUPS = 128
FANOUT = 8

# Number of sets that probe the tree together. Later batches skip pairs that earlier ones have already connected.
_PROBE_BATCH_SIZE = 32


def count_vectors(sets: Ragged) -> np.ndarray:
    """Count the tokens per group for each set. Tokens must be uniformly distributed 64-bit hashes."""
    flat_indices = sets.row_numbers() * NUM_GROUPS + (sets.values % NUM_GROUPS).astype(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(sets.sizes) * NUM_GROUPS).reshape(
        -1, NUM_GROUPS
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check whether two sets with this `overlap` and combined size reach `threshold`. Accepts arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _bulk_load_order(coordinates: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting on the widest axis, keeping bounding boxes tight at every tree level."""
    order = np.arange(len(coordinates))
    spans = [(0, len(coordinates))]
    while spans:
        start, end = spans.pop()
        if end - start > FANOUT:
            subset = coordinates[order[start:end]]
            order[start:end] = order[start:end][
                np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
            ]
            middle = start + (1 << (end - start - 1).bit_length() - 1)
            spans += [(start, middle), (middle, end)]
    return order


class _TreeLevel(NamedTuple):
    """The bounding boxes of one level: each box's upper corner, minimum set size and maximum token count."""

    corners: np.ndarray
    least_size: np.ndarray
    most_counted: np.ndarray


def _reduce_by_parent(reduction: np.ufunc, children: np.ndarray) -> np.ndarray:
    return reduction.reduceat(children, np.arange(0, len(children), FANOUT))


class CountTree:
    """A bulk-loaded R-tree of `points`. A set's size may include tokens unique to it that its count vector omits."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        token_counts = points.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(np.column_stack([sizes, token_counts, points]))
        self._levels = [
            _TreeLevel(
                points[self._order], sizes[self._order], token_counts[self._order]
            )
        ]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(
                _TreeLevel(
                    *map(
                        _reduce_by_parent,
                        (np.maximum, np.minimum, np.maximum),
                        self._levels[-1],
                    )
                )
            )

    def search(
        self,
        points: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
        labels: np.ndarray,
        probe_labels: np.ndarray,
    ) -> Ragged:
        """Return the candidate matches for each of `points`, excluding indexed sets with the same label as the probe."""
        label_ranges = [(labels[self._order], labels[self._order])]
        for _ in self._levels[1:]:
            label_ranges.append(
                tuple(
                    map(_reduce_by_parent, (np.minimum, np.maximum), label_ranges[-1])
                )
            )
        token_counts = points.sum(axis=1, dtype=np.int64)
        probes = np.arange(len(points))
        boxes = np.zeros(len(points), np.int64)
        for level, (min_labels, max_labels) in zip(
            self._levels[::-1], label_ranges[::-1]
        ):
            parents, child_offsets = expand_counts(
                np.minimum(len(level.corners) - boxes * FANOUT, FANOUT)
            )
            probes = probes[parents]
            boxes = boxes[parents] * FANOUT + child_offsets
            total_size = sizes[probes] + level.least_size[boxes]
            has_other_label = (min_labels[boxes] != probe_labels[probes]) | (
                max_labels[boxes] != probe_labels[probes]
            )
            is_candidate = has_other_label & meets_jaccard_threshold(
                np.minimum(token_counts[probes], level.most_counted[boxes]),
                total_size,
                threshold,
            )
            probes = probes[is_candidate]
            boxes = boxes[is_candidate]
            total_size = total_size[is_candidate]
            max_overlap = np.minimum(points[probes], level.corners[boxes]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = meets_jaccard_threshold(max_overlap, total_size, threshold)
            probes = probes[is_candidate]
            boxes = boxes[is_candidate]
        return Ragged.of_sizes(
            self._order[boxes], np.bincount(probes, minlength=len(points))
        )


def merge_similar_sets(
    sets: Ragged,
    sizes: np.ndarray,
    labels: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a copy of `labels` in which each set indexed by `probes` shares a label with all sets similar to it.

    Candidate pairs from the tree are verified against their tokens, unless they are already connected.
    """
    points = count_vectors(sets)
    labels = labels.copy()
    lengths = sets.sizes
    tree = CountTree(points, sizes)
    vocabulary, token_ids = np.unique(sets.values, return_inverse=True)
    probe_by_token = np.full(len(vocabulary), -1)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_batch = probes[start : start + _PROBE_BATCH_SIZE]
        batch_candidates = tree.search(
            points[probe_batch],
            sizes[probe_batch],
            threshold,
            labels,
            labels[probe_batch],
        )
        for i in np.flatnonzero(batch_candidates.sizes):
            probe = probe_batch[i]
            candidates = batch_candidates.row(i)
            if not len(candidates := candidates[labels[candidates] != labels[probe]]):
                continue
            probe_by_token[token_ids[sets.offsets[probe] : sets.offsets[probe + 1]]] = (
                probe
            )
            candidate_idx, token_idx = expand_counts(lengths[candidates])
            is_shared = Ragged.of_sizes(
                probe_by_token[
                    token_ids[sets.offsets[candidates][candidate_idx] + token_idx]
                ]
                == probe,
                lengths[candidates],
            )
            if len(
                matches := candidates[
                    meets_jaccard_threshold(
                        is_shared.sums(), sizes[candidates] + sizes[probe], threshold
                    )
                ]
            ):
                labels[np.isin(labels, labels[matches])] = labels[probe]
    return labels
