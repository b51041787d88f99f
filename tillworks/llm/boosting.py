"""Gradient-boosted trees with isotonic calibration, for a dense in-memory sample.

Trees are grown level by level on binned features with second-order logistic loss (Friedman, 2001;
Chen and Guestrin, 2016). Their margins are converted to probabilities by isotonic regression
(Zadrozny and Elkan, 2002), which is fitted on out-of-fold predictions.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.ordinal import logistic

_NUM_BINS = 64


@dataclass(frozen=True)
class BoostingSettings:
    """Tree count, depth and regularization hyperparameters for each of the ``folds`` cross-fitted forests."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.25
    penalty: float = 2.0
    min_gain: float = 2.0
    folds: int = 3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        base_margin: float,
        settings: BoostingSettings,
    ) -> "Forest":
        """Fit trees sequentially from ``base_margin``, each on the residuals of the previous trees."""
        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(edges, column, "right")
                for edges, column in zip(bin_edges, samples.T)
            ],
            axis=1,
        )
        margins = np.full(len(samples), base_margin)
        trees = []
        for _ in range(settings.trees):
            probs = logistic(margins)
            features, splits, leaf_values, leaf_ids = _grow_tree(
                bins, labels - probs, probs * (1 - probs), settings
            )
            trees.append((features, bin_edges[features, splits], leaf_values))
            margins += leaf_values[leaf_ids]
        return cls(base_margin, *map(np.stack, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each sample."""
        row = np.arange(len(samples))[:, None]
        tree = np.arange(len(self.leaves))
        node = np.zeros((len(samples), len(tree)), np.int64)
        num_internal_nodes = self.features.shape[1]
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (samples[row, self.features[tree, node]] >= self.cuts[tree, node])
            )
        return self.base + self.leaves[tree, node - num_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class CalibratedForests:
    """Forests each fitted with one fold held out, and a monotonic map from their mean margin to a probability."""

    forests: list[Forest]
    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> "CalibratedForests":
        """Fit on samples with labels 0 and 1. With no training samples, every predicted probability is 0."""
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        fold_ids = np.empty(len(labels), np.int64)
        fold_ids[np.argsort(labels, kind="stable")] = (
            np.arange(len(labels)) % settings.folds
        )
        forests = []
        out_of_fold_margins = np.zeros(len(labels))
        for holdout_mask in (fold_ids == fold for fold in range(settings.folds)):
            forests.append(
                Forest.fit(
                    samples[~holdout_mask], labels[~holdout_mask], base_margin, settings
                )
            )
            out_of_fold_margins[holdout_mask] = forests[-1].margins(
                samples[holdout_mask]
            )
        return cls(forests, *fit_isotonic(out_of_fold_margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the calibrated probability of label 1 for each sample."""
        return np.interp(
            np.mean([forest.margins(samples) for forest in self.forests], axis=0),
            self.margins,
            self.chances,
        )


def fit_isotonic(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's mean value and mean label, both increasing."""
    if not len(values):
        return np.zeros(1), np.zeros(1)
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        (counts, distinct * counts, np.bincount(inverse, labels))
    ):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, value_sums, label_sums = np.array(pools).T
    return value_sums / sizes, label_sums / sizes


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles of those above the minimum, padded with infinity."""
    distinct = np.unique(column)
    edges = np.empty(0)
    if len(distinct) > 1:
        quantiles = np.quantile(
            column[column > distinct[0]],
            np.linspace(0, 1, _NUM_BINS - 1),
            method="lower",
        )
        upper_indices = np.searchsorted(distinct, np.unique(quantiles))
        edges = (distinct[upper_indices - 1] + distinct[upper_indices]) / 2
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple:
    """Grow a tree and return each internal node's feature and last left bin, the leaf values, and each row's leaf."""
    row = np.arange(len(bins))
    num_features = bins.shape[1]
    node, features, splits = np.zeros(len(bins), np.int64), [], []
    for num_nodes in 2 ** np.arange(settings.depth):
        hist_indices = (
            (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
        ).ravel()
        residual_sum, hessian_sum = (
            np.bincount(
                hist_indices,
                np.repeat(values, num_features),
                num_nodes * num_features * _NUM_BINS,
            )
            .reshape(num_nodes, num_features, _NUM_BINS)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        left_score = residual_sum**2 / (hessian_sum + settings.penalty)
        right_score = (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + settings.penalty
        )
        # Round so that ties go to the earlier feature regardless of floating-point summation order.
        gain = (
            (left_score + right_score - left_score[..., -1:])
            .reshape(num_nodes, -1)
            .round(6)
        )
        feature, split = np.divmod(gain.argmax(axis=1), _NUM_BINS)
        split[gain.max(axis=1) < settings.min_gain] = _NUM_BINS - 1
        features.append(feature)
        splits.append(split)
        node = 2 * node + (bins[row, feature[node]] > split[node])
    residual_sum, hessian_sum = (
        np.bincount(node, values, 2**settings.depth) for values in (residuals, hessians)
    )
    leaf_values = (
        settings.learning_rate * residual_sum / (hessian_sum + settings.penalty)
    )
    return np.concatenate(features), np.concatenate(splits), leaf_values, node
