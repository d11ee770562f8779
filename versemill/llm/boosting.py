"""Histogram-based gradient-boosted trees for binary labels, fitted on a bounded sample and stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from versemill.llm.logistic import sigmoid

_BINS = 128
_L2 = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Nodes without a split use the maximum
    float64 as their threshold. The predicted log-odds are ``prior`` plus the sum of the sample's leaf values.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    @property
    def depth(self) -> int:
        """The number of decisions from a root to a leaf."""
        return self.leaves.shape[1].bit_length() - 1

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row. Traversal is vectorised over rows and trees, one level at a time."""
        tree_indices = np.arange(len(self.leaves))
        nodes = np.zeros((len(matrix), len(tree_indices)), np.intp)
        for _ in range(self.depth):
            values = np.take_along_axis(
                matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.prior + self.leaves[
            tree_indices, nodes - self.features.shape[1]
        ].sum(axis=1)


def fit_forest(
    matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit trees by Newton boosting on the log loss. With no training rows, the model always predicts 0.5."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    edges = np.array([_bin_edges(column) for column in matrix.T])
    bins = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, matrix.T)
        ]
    )
    features, split_bins = (
        np.zeros((num_trees, 2**depth - 1), np.intp) for _ in range(2)
    )
    leaves = np.zeros((num_trees, 2**depth))
    margins = np.full(len(labels), prior)
    for tree in range(num_trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, width, residuals, hessians
            )
            (
                features[tree, width - 1 : 2 * width - 1],
                split_bins[tree, width - 1 : 2 * width - 1],
            ) = (feature, split_bin)
            nodes = 2 * nodes + (
                bins[np.arange(len(bins)), feature[nodes]] > split_bin[nodes]
            )
        leaves[tree] = (
            learning_rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2)
        )
        margins += leaves[tree, nodes]
    return Forest(features, edges[features, split_bins], leaves, prior)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between distinct values, or between quantiles if there are too many values."""
    points = np.unique(values)
    if len(points) > _BINS:
        points = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
        )
    midpoints = (points[:-1] + points[1:]) / 2
    return np.append(
        midpoints, np.full(_BINS - len(midpoints), np.finfo(np.float64).max)
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-side bin for each of a level's ``width`` nodes. Ties go to the first."""
    num_features = bins.shape[1]
    flat_bins = (
        bins + _BINS * (num_features * nodes[:, None] + np.arange(num_features))
    ).ravel()
    cum_residuals, cum_hessians = (
        np.bincount(
            flat_bins, np.repeat(values, num_features), width * num_features * _BINS
        )
        .reshape(width, num_features, _BINS)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    left_scores = cum_residuals**2 / (cum_hessians + _L2)
    right_scores = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + _L2
    )
    gains = (left_scores + right_scores - left_scores[..., -1:]).reshape(width, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > _MIN_GAIN, split_bin, _BINS - 1)
