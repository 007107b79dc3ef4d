"""DartMinHash (Christiani, 2020): signatures whose per-coordinate collision rate is the weighted Jaccard similarity.

Each element has a weight-by-rank plane, populated by hashing with an average of one dart per unit area. A dart hits a
weighted set if it falls below its element's weight. Each dart maps to one signature coordinate, which keeps the hit
with the lowest rank. Darts are generated only up to a rank that is likely to fill all k coordinates, so the cost is
about k log k plus the number of elements, rather than their product.
"""

import math

import numpy as np

from pulseband.llm.batches import Ragged, expand_counts
from pulseband.llm.words import mix_hash64

_ELEMENT_BATCH_SIZE = 1 << 17

# The dart count per area is Poisson distributed with mean 1, and is looked up using 16 bits of the area's hash.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, fingerprint and rank of every dart below its element's weight and maximum rank.

    Region `r` starts at weight `2**r - 1`, has width `2**r`, and is split along the rank axis into unit areas.
    """
    element_idx, region = expand_counts(np.frexp(np.ceil(weights))[1])
    width = np.exp2(region)
    rank_limit = max_ranks[element_idx] * width
    weight_limit = (weights[element_idx] - (width - 1)) / width
    region_idx, level = expand_counts(np.ceil(rank_limit).astype(np.int64))
    area_hashes = mix_hash64(
        mix_hash64(elements[element_idx], region)[region_idx], level
    )
    area_idx, dart_idx = expand_counts(
        _DART_COUNT_LOOKUP.take(area_hashes.astype(np.uint16))
    )
    darts = mix_hash64(area_hashes[area_idx], dart_idx)
    region_idx = region_idx[area_idx]
    scaled_rank = level[area_idx] + (darts >> 32).astype(np.uint32) / 2**32
    hits = np.flatnonzero(
        (scaled_rank < rank_limit[region_idx])
        & (darts.astype(np.uint32) / 2**32 < weight_limit[region_idx])
    )
    return (
        element_idx[region_idx[hits]],
        mix_hash64(darts[hits]),
        scaled_rank[hits] / width[region_idx[hits]],
    )


def compute_signatures(sets: Ragged, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of `size` hashes per set of distinct elements with positive `weights`. Empty sets get zeros."""
    set_ids = sets.row_numbers()
    total_weights = np.bincount(set_ids, weights, len(sets.sizes))
    min_ranks = np.full(len(total_weights) * size, np.inf)
    signatures = np.zeros(len(total_weights) * size, np.uint64)
    pending = np.arange(len(set_ids))
    expected_hits = size * (math.log(size) + 2)
    while len(pending):
        for batch in np.array_split(pending, 1 + len(pending) // _ELEMENT_BATCH_SIZE):
            element_idx, darts, ranks = _generate_darts(
                sets.values[batch],
                weights[batch],
                expected_hits / total_weights[set_ids[batch]],
            )
            coordinates = set_ids[batch][element_idx] * size + (
                (darts >> 32) * size >> 32
            ).astype(np.int64)
            np.minimum.at(min_ranks, coordinates, ranks)
            is_min_rank = ranks == min_ranks[coordinates]
            signatures[coordinates[is_min_rank]] = darts[is_min_rank]
        is_incomplete = np.isinf(min_ranks).reshape(-1, size).any(axis=1)
        pending = pending[is_incomplete[set_ids[pending]]]
        expected_hits = 2 * expected_hits
    return signatures.reshape(-1, size)
