"""Gradient-boosted trees for binary classification, with Platt scaling. The training set must fit in memory."""

from dataclasses import dataclass

import numpy as np

from candlemill.llm.ordinal import SparseMatrix, fit_cumulative_link, sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n branches to 2n + 2 above its split threshold, otherwise to 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's estimated log odds: the sum of its leaf values across trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(examples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(examples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def fit_boosted_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, finding splits level by level from gradient histograms."""
    n_features = examples.shape[1]
    n_internal = 2**depth - 1
    edges = np.array([_compute_bin_edges(values) for values in examples.T])
    bins = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, examples.T)
        ]
    )
    flat_bins = bins + _BINS * np.arange(n_features)
    split_shape = (n_trees, n_internal)
    model = BoostedTrees(
        np.zeros(split_shape, np.intp),
        np.zeros(split_shape),
        np.zeros((n_trees, 2**depth)),
    )
    margins = np.zeros(len(examples))
    for tree in range(n_trees):
        probs, nodes = sigmoid(margins), np.zeros(len(examples), np.intp)
        derivatives = labels - probs, probs * (1 - probs)
        for width in 2 ** np.arange(depth):
            hist_indices, shape = (
                flat_bins + nodes[:, None] * n_features * _BINS
            ).ravel(), (width, n_features, _BINS)
            neg_grad, hess = (
                np.bincount(hist_indices, np.repeat(values, n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for values in derivatives
            )
            gains = neg_grad**2 / (hess + l2_reg) + (
                neg_grad[..., -1:] - neg_grad
            ) ** 2 / (hess[..., -1:] - hess + l2_reg)
            feature, split_bin = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), _BINS
            )
            model.features[tree, width - 1 : 2 * width - 1] = feature
            model.cuts[tree, width - 1 : 2 * width - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                bins[np.arange(len(bins)), feature[nodes]] > split_bin[nodes]
            )
        neg_grad, hess = (
            np.bincount(nodes, values, 2**depth) for values in derivatives
        )
        model.leaves[tree] = learning_rate * neg_grad / (hess + l2_reg)
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins. Return the logistic slope and intercept that map them to probabilities."""
    if labels.all() or not labels.any():
        return 1.0, 0.0
    features = SparseMatrix(
        np.arange(len(margins)),
        np.zeros(len(margins), np.intp),
        margins,
        (len(margins), 1),
    )
    (slope,), (threshold,) = fit_cumulative_link(
        features, labels.astype(np.intp), penalty=1.0
    )
    return float(slope), float(-threshold)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, or quantiles if there are too many, padded with infinity."""
    distinct = np.unique(values)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= _BINS:
        edges = np.unique(np.quantile(values, np.arange(1, _BINS) / _BINS))
    return np.append(edges, np.full(_BINS - len(edges), np.inf))
