"""Gradient-boosted trees over candidate features, calibrated and compiled to a SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import TrainingDataError
from tillwatch.llm.expressions import null_to_empty
from tillwatch.llm.personal_data.features import extract_features
from tillwatch.llm.personal_data.patterns import find_candidates

_N_TREES, _DEPTH, _RATE, _RIDGE = 40, 4, 0.3, 1.0
_MIN_GAIN = 0.1
_CALIBRATION_FOLDS = 4


class Split(NamedTuple):
    """An internal tree node. Feature values <= ``limit`` go to ``low``. Leaves are log-odds floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class SpanModel:
    """A calibrated tree ensemble that scores candidates as ``sigmoid(slope * sum(trees) + shift)``."""

    trees: tuple[Split | float, ...]
    slope: float
    shift: float

    def probabilities(self, features_col: str) -> Column:
        """Return one probability for each feature array in the named column."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node:.17e}"
            return f"if(f[{node.feature}] <= {node.limit}, {to_sql(node.low)}, {to_sql(node.high)})"

        log_odds = f"{to_sql(self.slope)} * ({' + '.join(map(to_sql, self.trees))}) + {to_sql(self.shift)}"
        return F.expr(f"transform({features_col}, f -> 1 / (1 + exp(-({log_odds}))))")


def fit_span_model(labelled_df: DataFrame, max_candidates: int = 50_000) -> SpanModel:
    """Train on ``text`` and its ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    Candidate generation and feature extraction run in Spark. A candidate is positive if a labelled
    span of the same kind contains it. A hash-based sample of at most ``max_candidates`` is collected
    to the driver. Three quarters of it train the trees, and the rest calibrate them (Platt 1999).
    """
    candidate = F.col("candidate")
    is_positive = F.exists(
        F.coalesce("spans", F.array()),
        lambda span: (span.kind == candidate.kind)
        & (span.start <= candidate.start)
        & (candidate.end <= span.end),
    )
    sample = (
        labelled_df.select(
            "spans",
            F.explode(find_candidates(null_to_empty("text"))).alias("candidate"),
        )
        .select(
            F.xxhash64(candidate).alias("draw"),
            is_positive.alias("label"),
            extract_features(candidate).alias("features"),
        )
        .orderBy("draw", "label")
        .limit(max_candidates)
        .collect()
    )
    if len({row.label for row in sample}) < 2:
        raise TrainingDataError(
            "The examples must give both right and wrong candidates."
        )
    hashes, labels, features = map(np.array, zip(*sample, strict=True))
    held_out = hashes % _CALIBRATION_FOLDS == 0

    trees, margins = [], np.zeros(len(labels))
    for _ in range(_N_TREES):
        probability = _sigmoid(margins[~held_out])
        grad_hess = np.stack(
            [probability - labels[~held_out], probability * (1 - probability)]
        )
        trees.append(_grow(features[~held_out], grad_hess, _DEPTH))
        margins += _predict_tree(trees[-1], features)
    return SpanModel(
        tuple(trees), *_fit_platt_scaling(margins[held_out], labels[held_out])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow(features: np.ndarray, grad_hess: np.ndarray, depth: int) -> Split | float:
    """Grow a tree greedily from the gradients and hessians, the two rows of ``grad_hess``."""

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _RIDGE)

    totals = grad_hess.sum(axis=1)
    if depth and len(features):
        n_features = features.shape[1]
        n_values = features.max() + 1
        bins = (features + np.arange(n_features) * n_values).ravel()
        histograms = [
            np.bincount(bins, stat.repeat(n_features), n_features * n_values)
            for stat in grad_hess
        ]
        low_sums = np.reshape(histograms, (2, n_features, n_values)).cumsum(axis=2)
        gains = (
            structure_score(low_sums)
            + structure_score(totals[:, None, None] - low_sums)
            - structure_score(totals)
        )
        if gains.max() > _MIN_GAIN:
            feature, threshold = divmod(int(gains.argmax()), int(n_values))
            is_low = features[:, feature] <= threshold
            children = (
                _grow(features[mask], grad_hess[:, mask], depth - 1)
                for mask in (is_low, ~is_low)
            )
            return Split(feature, threshold, *children)
    return float(-_RATE * totals[0] / (totals[1] + _RIDGE))


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    is_low = features[:, node.feature] <= node.limit
    return np.where(
        is_low, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and shift by Newton's method, regularized towards 1 and 0 to keep small samples stable."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])
    weights = np.zeros(2)
    for _ in range(50):
        probability = _sigmoid(weights @ inputs)
        hessian = (inputs * probability * (1 - probability)) @ inputs.T + np.eye(2)
        weights -= np.linalg.solve(
            hessian, inputs @ (probability - targets) + weights - prior
        )
    return float(weights[0]), float(weights[1])
