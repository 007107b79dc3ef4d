"""Compact windows (Peng, Wang and Deng, 2023): represent all subsequences that share a min-hash as one interval.

The root of a Cartesian tree is the smallest hash in a sequence, so it is the min-hash of every subsequence that
contains it. All other subsequences lie entirely in its left or right subtree. Pruning subtrees shorter than `width`
leaves about `2 / width` nodes per position.
"""

import numpy as np

# The low bits of each hash are replaced by its position, permuted so that ties still produce a balanced tree.
_POSITION_MASK = 0xFFFF
_PERMUTATION_MULTIPLIER = 40503
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, _POSITION_MASK + 1)


def compact_windows(
    hashes: np.ndarray, positions: np.ndarray, spans: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the subsequences of `width` hashes within each of `spans` (rows of start and end) by their min-hash.

    Returns each group's minimum and the first and last start of its subsequences, as indices into `hashes`. All trees
    are built together, level by level. `positions` must be consecutive within a span, which is at most 65,536 hashes.
    """
    sort_keys = hashes >> 16 << 16 | (
        positions * _PERMUTATION_MULTIPLIER & _POSITION_MASK
    ).astype(np.uint64)
    sort_keys = np.append(sort_keys, np.uint64(0))
    levels = [np.zeros((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        start, end = spans.T
        permuted_root = (
            np.minimum.reduceat(sort_keys, spans.ravel())[::2] & _POSITION_MASK
        ).astype(np.int64)
        root = start + (
            permuted_root * _INVERSE_MULTIPLIER - positions[start] & _POSITION_MASK
        )
        levels.append(
            [root, np.maximum(start, root - width + 1), np.minimum(root, end - width)]
        )
        spans = np.stack([start, root, root + 1, end], axis=1).reshape(-1, 2)
    return tuple(np.concatenate(levels, axis=1))


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals `[start, end)` that cover each of `size` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(ends, minlength=size)[:size]
    )
