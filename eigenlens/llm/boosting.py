"""Gradient-boosted trees for binary classification (Friedman, 2001), with isotonic calibration.

The trees are oblivious: all nodes at a level share the same split. Each tree is therefore a lookup table, and
scoring a batch takes one comparison per level.
"""

from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Oblivious trees, stored as a split feature and threshold per level plus each tree's leaf values."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds of each sample."""
        total = np.full(len(samples), self.bias)
        bit_weights = 1 << np.arange(self.features.shape[1])[::-1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves[(samples[:, features] > thresholds) @ bit_weights]
        return total


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between distinct values, so rare non-zero values get as many as common ones."""
    distinct = np.unique(values).astype(np.float64)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _N_BINS).round().astype(int)]


def _compute_split_gains(
    hist_indexes: np.ndarray, n_leaves: int, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the split gain at each threshold of one feature, summed over all leaves."""
    grad_sums, hess_sums = (
        np.bincount(hist_indexes, values, n_leaves * _N_BINS)
        .reshape(n_leaves, _N_BINS)
        .cumsum(axis=1)
        for values in (gradients, hessians)
    )
    left = grad_sums**2 / (hess_sums + _L2_PENALTY)
    right = (grad_sums[:, -1:] - grad_sums) ** 2 / (
        hess_sums[:, -1:] - hess_sums + _L2_PENALTY
    )
    return (left + right).sum(axis=0)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> TreeEnsemble:
    """Fit an ensemble by histogram-based Newton boosting of the logistic loss."""
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = [
        np.searchsorted(thresholds, column)
        for thresholds, column in zip(edges, samples.T)
    ]
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    trees = TreeEnsemble(
        bias,
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth)),
        np.zeros((n_trees, 1 << depth)),
    )
    margins = np.full(len(labels), bias)
    for tree in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians, leaf_ids = (
            labels - probs,
            probs * (1 - probs),
            np.zeros(len(labels), int),
        )
        for level in range(depth):
            gains = [
                _compute_split_gains(
                    leaf_ids * _N_BINS + column, 1 << level, gradients, hessians
                )
                for column in bins
            ]
            feature, split_bin = divmod(int(np.argmax(gains)), _N_BINS)
            trees.features[tree, level], trees.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, values, 1 << depth)
            for values in (gradients, hessians)
        )
        trees.leaves[tree] = learning_rate * grad_sums / (hess_sums + _L2_PENALTY)
        margins += trees.leaves[tree][leaf_ids]
    return trees


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators. Return each pool's mean margin and mean label."""
    distinct, pool_ids = np.unique(margins, return_inverse=True)
    pools: list[np.ndarray] = []
    for sums in np.column_stack(
        [
            np.bincount(pool_ids),
            np.bincount(pool_ids) * distinct,
            np.bincount(pool_ids, labels),
        ]
    ):
        while pools and pools[-1][2] * sums[0] >= sums[2] * pools[-1][0]:
            sums = sums + pools.pop()
        pools.append(sums)
    sizes, margin_sums, label_sums = np.array(pools or [(1, 0, 0)]).T
    return margin_sums / sizes, label_sums / sizes


@dataclass(frozen=True)
class Classifier:
    """One tree ensemble per cross-validation fold, with a calibration curve mapping margins to probabilities."""

    members: list[TreeEnsemble]
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, folds: np.ndarray, n_folds: int
    ) -> "Classifier":
        """Fit the ensembles and calibrate on out-of-fold margins. With no training data, the model predicts 0."""
        members, margins = [], np.zeros(len(labels))
        for fold in range(n_folds):
            held_out = folds == fold
            members.append(fit_trees(samples[~held_out], labels[~held_out]))
            margins[held_out] = members[-1].margins(samples[held_out])
        return cls(members, *fit_isotonic(margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return np.mean(
            [
                np.interp(trees.margins(samples), self.knots, self.chances)
                for trees in self.members
            ],
            axis=0,
        )
