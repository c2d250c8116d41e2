"""One-class SVMs with an RBF kernel (Schölkopf et al. 2001), fitted on legitimate rows."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.models.base import SEED, Constants, Model, TrainingSet
from tillwatch.models.newton import (
    LossGradientHessian,
    minimise,
    weighted_logistic_loss,
)
from tillwatch.operators.ordering import select_first_n_rows, sample_exact_size
from tillwatch.operators.splits import TIME_ORDER_COLUMNS
from tillwatch.operators.vectors import (
    compute_block_count,
    to_arrow_array,
    to_matrix,
    with_kernel_column,
)
from tillwatch.runtime import checkpoint, collect_bounded

EXACT_FIT_ROWS = 10_000
MAX_SUPPORT_VECTORS = 100_000

_VIOLATORS_PER_PASS = 512
_DUAL_TOLERANCE = 1e-6


def _gram_matrix(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the pairwise RBF kernel with a matrix product, which is fast but not bit-exact."""
    exponents = (2 * gamma * a) @ b.T
    exponents -= gamma * np.square(a).sum(axis=1)[:, None]
    exponents -= gamma * np.square(b).sum(axis=1)
    return np.exp(exponents, out=exponents)


@dataclass(frozen=True)
class KernelModel(Model):
    """Fitted RBF kernel model.

    The raw score is the weighted sum of ``exp(-gamma * squared distance)`` over the support
    vectors in ``points``.
    """

    family = "radial_kernel"

    points: np.ndarray
    weights: np.ndarray
    gamma: float

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        return with_kernel_column(rows, output_col, self._similarity, chunk_rows=16)

    def _similarity(self, vectors: np.ndarray) -> np.ndarray:
        diffs = vectors[:, None, :] - self.points
        squared_distances = np.einsum("ijk,ijk->ij", diffs, diffs)
        return (np.exp(-self.gamma * squared_distances) * self.weights).sum(axis=1)

    def to_table(self, spark: SparkSession) -> DataFrame:
        point_ids = np.arange(len(self.points))
        return spark.createDataFrame(
            pa.table(
                {
                    "point_no": point_ids,
                    "coords": to_arrow_array(self.points),
                    "alpha": self.weights,
                }
            )
        )

    def constants(self) -> Constants:
        return {"gamma": self.gamma}

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "KernelModel":
        points = collect_bounded(
            table.select("point_no", "coords", "alpha"),
            MAX_SUPPORT_VECTORS,
            "The kernel model",
        ).sort_by("point_no")
        return cls(
            to_matrix(points["coords"]), points["alpha"].to_numpy(), constants["gamma"]
        )


@dataclass(frozen=True)
class OneClassSvm:
    """Exact one-class SVM fitted on the earliest ``max_rows`` legitimate rows."""

    max_rows: int = EXACT_FIT_ROWS

    def fit(self, training: TrainingSet) -> KernelModel:
        """Solve the dual problem, with nu derived from the fraud rate of the training split."""
        training.counts.require_both()
        n_rows = min(self.max_rows, training.counts.n_legitimate)
        rows = _repartition_and_checkpoint(
            select_first_n_rows(training.legitimate, TIME_ORDER_COLUMNS, self.max_rows),
            n_rows,
        )
        return _solve_dual(rows, training.counts.nu * n_rows, _compute_gamma(rows))


@dataclass(frozen=True)
class ReducedOneClassSvm:
    """Reduced-set one-class SVM fitted on all legitimate rows with a bounded set of basis points.

    The basis points are the support vectors of a uniform sample, since those lie in the outer
    region of the data, near the decision boundary. Their weights are then fitted on all rows by
    Newton's method in the primal (Chapelle 2007), with the hinge loss smoothed over a width of
    ``smoothing`` times the offset. Small datasets go through the same steps, so the score scale
    does not depend on the dataset size.
    """

    sample_rows: int = EXACT_FIT_ROWS
    smoothing: float = 0.02
    max_passes: int = 200
    seed: int = SEED

    def fit(self, training: TrainingSet) -> KernelModel:
        """Fit with the same rules for nu and gamma as :class:`OneClassSvm`."""
        training.counts.require_both()
        rows = training.legitimate
        n_rows = training.counts.n_legitimate
        nu = training.counts.nu
        n_sampled = min(self.sample_rows, n_rows)
        sample_df = _repartition_and_checkpoint(
            sample_exact_size(rows, n_rows, n_sampled, self.seed), n_sampled
        )
        initial_model = _solve_dual(sample_df, nu * n_sampled, _compute_gamma(rows))
        return self._refit(initial_model, rows, n_rows, nu)

    def _refit(
        self, start: KernelModel, rows: DataFrame, n_rows: int, nu: float
    ) -> KernelModel:
        """Minimise w'Kw/2 - offset + sum(hinge(offset - score)) / (nu * n_rows) in w and offset."""
        points = start.points
        gamma = start.gamma
        expected_outliers = nu * n_rows
        gram = np.pad(_gram_matrix(points, points, gamma), (0, 1))
        weights = np.append(start.weights / start.weights.sum(), 0.0)
        offset = (gram @ weights).max()
        offset_axis = np.eye(len(gram))[-1]
        smoothing_width = self.smoothing * offset

        def hinge_loss(vectors: np.ndarray, params: np.ndarray) -> LossGradientHessian:
            design_matrix = np.full((len(vectors), len(params)), 1 / smoothing_width)
            np.multiply(
                _gram_matrix(vectors, points, gamma),
                -1 / smoothing_width,
                out=design_matrix[:, :-1],
            )
            return weighted_logistic_loss(
                design_matrix, smoothing_width / expected_outliers, params
            )

        solution = minimise(
            rows,
            n_rows,
            hinge_loss,
            penalty=lambda params: (
                params @ gram @ params / 2 - params[-1],
                gram @ params - offset_axis,
                gram,
            ),
            start=weights + offset * offset_axis,
            max_passes=self.max_passes,
            tolerance=1e-3,
        )
        return KernelModel(points, solution[:-1], gamma)


def _repartition_and_checkpoint(rows: DataFrame, n_rows: int) -> DataFrame:
    return checkpoint(
        rows.select("txn_id", VECTOR_COLUMN).repartition(
            compute_block_count(n_rows), "txn_id"
        )
    )


def _compute_gamma(rows: DataFrame) -> float:
    """Return ``1 / (n_features * variance)`` over all feature values, or 1 if the variance is 0."""
    values_df = rows.select(F.posexplode(VECTOR_COLUMN).alias("feature_no", "value"))
    (scaled_variance,) = values_df.selectExpr(
        "(max(feature_no) + 1) * var_pop(value)"
    ).first()
    return 1 / scaled_variance if scaled_variance else 1.0


def _solve_dual(rows: DataFrame, total_weight: float, gamma: float) -> KernelModel:
    """Minimise a'Ka subject to the weights lying in [0, 1] and summing to ``total_weight``.

    Nearly all weights are 0 at the optimum, so the problem is solved on a working set only. Spark
    then scores every row, and the worst violators of the decision boundary are added to the
    working set. This repeats until no violators remain.
    """
    neg_squared_norm = F.expr(
        f"aggregate({VECTOR_COLUMN}, 0D, (total, value) -> total - value * value)"
    )
    working_set = _collect_lowest_scoring(
        rows.withColumn("score", neg_squared_norm), math.ceil(total_weight)
    )
    weights = np.clip(total_weight - np.arange(working_set.num_rows), 0, 1)
    tolerance = _DUAL_TOLERANCE * min(total_weight, 1)
    while True:
        points = to_matrix(working_set[VECTOR_COLUMN])
        gram = _gram_matrix(points, points, gamma)
        weights = _solve_smo(gram, weights, tolerance)
        is_support = weights > 0
        threshold = (gram @ weights)[is_support].max()
        working_set = working_set.filter(is_support)
        weights = weights[is_support]
        model = KernelModel(points[is_support], weights, gamma)

        outliers_df = model.score(rows, "score").where(
            F.col("score") < threshold - 2 * tolerance
        )
        violators = _collect_lowest_scoring(outliers_df, working_set.num_rows)
        violators = violators.filter(
            ~np.isin(violators["txn_id"], working_set["txn_id"])
        )
        if not violators.num_rows:
            return model
        working_set = pa.concat_tables([working_set, violators])
        weights = np.pad(weights, (0, violators.num_rows))


def _collect_lowest_scoring(scored_df: DataFrame, working_set_size: int) -> pa.Table:
    lowest_df = scored_df.orderBy("score", "txn_id").limit(
        working_set_size + _VIOLATORS_PER_PASS
    )
    return lowest_df.select("txn_id", VECTOR_COLUMN).toArrow()


def _solve_smo(gram: np.ndarray, weights: np.ndarray, tolerance: float) -> np.ndarray:
    """Run sequential minimal optimisation (Fan, Chen and Lin 2005).

    Updates one pair of weights at a time until no KKT violation exceeds ``tolerance``.
    """
    weights = weights.copy()
    scores = gram @ weights
    while True:
        up_idx = np.where(weights < 1, scores, np.inf).argmin()
        violations = np.where(weights > 0, scores - scores[up_idx], 0).clip(min=0)
        if violations.max() <= tolerance:
            return weights
        curvature = np.maximum(2 - 2 * gram[up_idx], 1e-12)
        down_idx = (violations**2 / curvature).argmax()
        step = min(
            violations[down_idx] / curvature[down_idx],
            1 - weights[up_idx],
            weights[down_idx],
        )
        weights[up_idx] += step
        weights[down_idx] -= step
        scores += step * (gram[up_idx] - gram[down_idx])
