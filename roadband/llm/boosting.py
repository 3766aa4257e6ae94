"""Gradient-boosted oblivious trees for binary classification.

All nodes at a given depth of an oblivious tree use the same split, so evaluating a tree takes a few column comparisons
and one leaf lookup, which NumPy vectorizes over a whole batch.
"""

from dataclasses import asdict, dataclass

import numpy as np

from roadband.llm.arrays import sigmoid

NUM_BINS = 16

# Fraction of features sampled for each tree, so that the ensemble does not rely too heavily on any one feature.
FEATURE_FRACTION = 0.5

# Approximate number of examples used to find splits, sampled by gradient magnitude. Leaf values use all examples.
SPLIT_SAMPLE_SIZE = 8000


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A tree ensemble. At depth ``d``, tree ``t`` tests if feature ``features[t, d]`` exceeds ``thresholds[t, d]``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def save(self, path: str) -> None:
        """Write the trees to a new local file."""
        with open(path, "xb") as file:
            np.savez(file, **asdict(self))

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        with np.load(path) as arrays:
            return cls(**arrays)

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of each example, given a matrix of shape ``(num_features, num_examples)``."""
        logits = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(feature_matrix.shape[1], np.uint8)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
            logits += leaves[leaf_ids]
        return logits


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.2,
    l2_penalty: float = 2.0,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, choosing splits from per-feature quantile histograms."""
    bin_edges = [
        np.unique(np.quantile(column, np.linspace(0, 1, NUM_BINS)[:-1], method="lower"))
        for column in feature_matrix
    ]
    bin_edges = [
        np.union1d(edges, np.unique(column)[: NUM_BINS - 1 - len(edges)])
        for edges, column in zip(bin_edges, feature_matrix)
    ]
    bins = np.array(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, feature_matrix)
        ]
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    fitted_trees = []
    for _ in range(trees):
        predictions = sigmoid(log_odds)
        gradient, hessian = labels - predictions, predictions * (1 - predictions)
        sampled_features = rng.permutation(len(feature_matrix))[
            : max(1, round(FEATURE_FRACTION * len(feature_matrix)))
        ]
        sample_probs = np.minimum(
            SPLIT_SAMPLE_SIZE * np.abs(gradient) / max(np.abs(gradient).sum(), 1e-12), 1
        )
        sample_indices = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sampled_bins, weighted_stats = bins[np.ix_(sampled_features, sample_indices)], [
            stat[sample_indices] / sample_probs[sample_indices]
            for stat in (gradient, hessian)
        ]

        leaf_ids = np.zeros(len(labels), np.uint8)
        features = []
        thresholds = []
        for level in range(depth):
            leaf_offsets = leaf_ids[sample_indices].astype(np.int64) * NUM_BINS
            gains = np.array(
                [
                    _compute_split_gains(
                        leaf_offsets + feature_bins,
                        1 << level,
                        *weighted_stats,
                        l2_penalty
                    )
                    for feature_bins in sampled_bins
                ]
            )
            best_index, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            feature = sampled_features[best_index]
            split_bin = min(int(split_bin), len(bin_edges[feature]) - 1)
            leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
            features.append(feature)
            thresholds.append(bin_edges[feature][split_bin])
        leaf_values = (
            learning_rate
            * np.bincount(leaf_ids, gradient, 1 << depth)
            / (np.bincount(leaf_ids, hessian, 1 << depth) + l2_penalty)
        )
        log_odds += leaf_values[leaf_ids]
        fitted_trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _compute_split_gains(
    histogram_indices: np.ndarray,
    num_leaves: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return, for each bin, the gain from splitting every leaf after that bin."""
    left_sums = [
        np.bincount(histogram_indices, stat, num_leaves * NUM_BINS)
        .reshape(num_leaves, NUM_BINS)
        .cumsum(1)
        for stat in (gradient, hessian)
    ]
    right_sums = [sums[:, -1:] - sums for sums in left_sums]
    return sum(
        gradient_sum**2 / (hessian_sum + l2_penalty)
        for gradient_sum, hessian_sum in (left_sums, right_sums)
    ).sum(axis=0)
