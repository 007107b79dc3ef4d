"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal rows."""

from dataclasses import dataclass

import numpy as np


def _expected_path_length(n_samples: int) -> float:
    """Return the expected number of splits needed to isolate one of `n_samples` rows."""
    return 2 * sum(1 / i for i in range(2, n_samples + 1))


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, one per array row. Node `n` has children `2n` and `2n + 1`.

    An unsplit node has an infinite threshold (`cut`), so its rows reach its leftmost leaf, which stores its path length.
    """

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    usual_path: float

    @classmethod
    def grow(
        cls, training_data: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own subsample of `training_data`: normal rows with features between 0 and 1.

        Thresholds are drawn from the node's whole bounding box, not just the observed range of its rows. Otherwise a
        feature that is 0 in every normal row would never be split on, even though it is the most informative.
        """
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(training_data))
        n_leaves = 1 << max(subsample_size - 1, 1).bit_length()
        shape = trees, n_leaves
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            _expected_path_length(subsample_size),
        )

        def split_node(
            tree: int,
            node: int,
            samples: np.ndarray,
            lower: np.ndarray,
            upper: np.ndarray,
        ) -> None:
            if node >= n_leaves or len(samples) <= 1:
                leaf = (node << n_leaves.bit_length() - node.bit_length()) - n_leaves
                forest.path[tree, leaf] = (
                    node.bit_length() - 1 + _expected_path_length(len(samples))
                )
                return
            forest.feature[tree, node] = feature = rng.integers(len(lower))
            forest.cut[tree, node] = threshold = rng.uniform(
                lower[feature], upper[feature]
            )
            feature_mask = np.arange(len(lower)) == feature
            split_node(
                tree,
                2 * node,
                samples[samples[:, feature] <= threshold],
                lower,
                np.where(feature_mask, threshold, upper),
            )
            split_node(
                tree,
                2 * node + 1,
                samples[samples[:, feature] > threshold],
                np.where(feature_mask, threshold, lower),
                upper,
            )

        root_bounds = np.zeros(training_data.shape[1]), np.ones(training_data.shape[1])
        for tree_index in range(trees):
            split_node(
                tree_index,
                1,
                training_data[
                    rng.choice(len(training_data), subsample_size, replace=False)
                ],
                *root_bounds
            )
        return forest

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers, 0.5 or less for normal rows, and 0.5 if fit on under two rows."""
        if not self.usual_path:
            return np.full(len(samples), 0.5)
        n_trees, n_leaves = self.path.shape
        total_path_length = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, path_lengths in zip(
            self.feature, self.cut, self.path
        ):
            node = np.ones(len(samples), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    samples[row_indices, features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node - n_leaves]
        return 2 ** (-total_path_length / n_trees / self.usual_path)
