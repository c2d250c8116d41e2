"""Class-balanced logistic regression, scored with a native column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.functions.numeric import double_literal_sql, sigmoid
from tillwatch.models.base import Constants, Model, TrainingSet
from tillwatch.models.newton import (
    LossGradientHessian,
    minimise,
    weighted_logistic_loss,
)
from tillwatch.operators.scaling import MAX_FEATURES
from tillwatch.runtime import collect_bounded, create_local_dataframe


@dataclass(frozen=True)
class LogisticModel(Model):
    """Fitted model with one coefficient per standardised feature and an intercept, in log-odds."""

    family = "linear"

    coefficients: tuple[float, ...]
    intercept: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (
            f"{double_literal_sql(coef)} * {VECTOR_COLUMN}[{i}]"
            for i, coef in enumerate(self.coefficients)
        )
        return df.withColumn(
            output_col, sigmoid(self.intercept + F.expr(" + ".join(terms)))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, enumerate(self.coefficients), "feature_no bigint, coef double"
        )

    def constants(self) -> Constants:
        return {"intercept": self.intercept}

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "LogisticModel":
        coef_table = collect_bounded(
            table.select("feature_no", "coef"), MAX_FEATURES, "The linear model"
        )
        return cls(
            tuple(coef_table.sort_by("feature_no")["coef"].to_pylist()),
            constants["intercept"],
        )


@dataclass(frozen=True)
class BalancedLogistic:
    """Learner that minimises the total class-weighted log loss plus ``l2 * ||coef||^2 / 2``."""

    l2: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def fit(self, training: TrainingSet) -> LogisticModel:
        """Fit by Newton's method, which needs far fewer passes than MLlib's L-BFGS here."""
        training.counts.require_both()
        class_weights = np.array(training.counts.balanced_weights)

        def log_loss(batch: np.ndarray, params: np.ndarray) -> LossGradientHessian:
            labels = batch[:, -1].astype(int)
            design_matrix = np.column_stack([batch[:, :-1], np.ones(len(batch))])
            return weighted_logistic_loss(
                design_matrix * (1 - 2 * labels)[:, None], class_weights[labels], params
            )

        ridge = np.diag([self.l2] * training.n_features + [0.0])
        *coefficients, intercept = minimise(
            training.rows.selectExpr(
                f"array_append({VECTOR_COLUMN}, double(is_fraud)) AS {VECTOR_COLUMN}"
            ),
            training.counts.n_rows,
            log_loss,
            penalty=lambda params: (params @ ridge @ params / 2, ridge @ params, ridge),
            start=np.zeros(len(ridge)),
            max_passes=self.max_iterations,
            tolerance=self.tolerance,
        ).tolist()
        return LogisticModel(tuple(coefficients), intercept)
