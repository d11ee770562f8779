"""Sparse logistic regression for training sets of bounded size."""

from dataclasses import dataclass

import numpy as np

# The first round adds up to _FIRST_FEATURES features to the active set, and the limit doubles each round.
_FIRST_FEATURES, _ROUNDS = 64, 8
_NUM_ITERATIONS = 120
_INITIAL_LEARNING_RATE = 0.5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of_ones(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "SparseMatrix":
        """Build a matrix with ones at the given coordinates."""
        return cls(
            np.asarray(rows, np.intp),
            np.asarray(columns, np.intp),
            np.ones(len(rows)),
            height,
            width,
        )

    def only_columns(self, column_mask: np.ndarray) -> "SparseMatrix":
        """Return the submatrix of columns selected by a boolean mask."""
        entry_mask = column_mask[self.columns]
        new_indices = column_mask.cumsum() - 1
        columns = new_indices[self.columns[entry_mask]]
        return SparseMatrix(
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
            self.height,
            int(column_mask.sum()),
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """Return a new matrix with a dense column appended."""
        rows = np.append(self.rows, np.arange(self.height))
        columns = np.append(self.columns, np.full(self.height, self.width))
        return SparseMatrix(
            rows, columns, np.append(self.values, values), self.height, self.width + 1
        )


@dataclass(frozen=True)
class LinearModel:
    """The weights and intercept of a logistic regression model."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        dot_products = np.bincount(
            features.rows,
            features.values * self.weights[features.columns],
            features.height,
        )
        return sigmoid(dot_products + self.intercept)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> LinearModel:
    """Fit a logistic regression by minimizing the sample-weighted log loss with L1 regularization.

    Model weights are constrained to be non-negative, so a feature can only be evidence for the positive class. With no
    training rows, the model predicts a low probability. Most weights end up zero, so features are added to an active
    set in rounds, steepest gradient first, until no remaining feature would reduce the loss.
    """
    positives = sample_weights @ labels
    negatives = sample_weights @ (1 - labels)
    model = LinearModel(
        np.zeros(features.width), float(np.log((positives + 0.01) / (negatives + 1)))
    )
    for round_index in range(_ROUNDS if positives and negatives else 0):
        gradient = (
            features.column_sums(
                sample_weights * (model.probabilities(features) - labels)
            )
            + l1_penalty
        )
        is_active = model.weights > 0
        candidates = np.flatnonzero(~is_active & (gradient < -0.1 * l1_penalty))
        if not len(candidates):
            break
        is_active[
            candidates[
                gradient[candidates].argsort(kind="stable")[
                    : _FIRST_FEATURES << round_index
                ]
            ]
        ] = True
        initial_params = np.append(model.weights[is_active], model.intercept)
        params = _run_projected_adam(
            features.only_columns(is_active),
            labels,
            sample_weights,
            l1_penalty,
            initial_params,
        )
        weights = np.zeros(features.width)
        weights[is_active] = params[:-1]
        model = LinearModel(weights, float(params[-1]))
    return model


def _run_projected_adam(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
    params: np.ndarray,
) -> np.ndarray:
    """Optimize ``params`` (weights, then intercept) using projected Adam with linear learning rate decay."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_NUM_ITERATIONS):
        errors = sample_weights * (
            LinearModel(params[:-1], params[-1]).probabilities(features) - labels
        )
        gradient = np.append(features.column_sums(errors) + l1_penalty, errors.sum())
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params = params - _INITIAL_LEARNING_RATE * (
            1 - step / _NUM_ITERATIONS
        ) * first_moment / (np.sqrt(second_moment) + 1e-9)
        params[:-1] = np.maximum(params[:-1], 0)
    return params
