"""Standardise features with the statistics of the training split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN, quote_identifier
from tillwatch.functions.numeric import (
    all_finite,
    double_array,
    double_literal_sql,
    name_at,
)
from tillwatch.operators.features import resolve_feature_columns
from tillwatch.operators.fences import exclude_matching_rows
from tillwatch.operators.moments import compute_feature_moments
from tillwatch.operators.validation import build_validation_errors, reason
from tillwatch.runtime import collect_bounded, create_local_dataframe

MAX_FEATURES = 10_000


@dataclass(frozen=True)
class Scaler:
    """Ordered feature names with the mean and scale of each.

    An empty training set yields no statistics, so the scaler is unfitted and filters out all rows.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    is_fitted: bool = True

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler using :func:`compute_scaler_statistics`."""
        scaler = cls.from_table(compute_scaler_statistics(train_df, features))
        if scaler.features:
            return scaler
        return cls(
            tuple(features),
            (0.0,) * len(features),
            (1.0,) * len(features),
            is_fitted=False,
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> "Scaler":
        """Load a scaler from :meth:`to_table` or :func:`compute_scaler_statistics` output."""
        columns = ["feature", "feat_mean", "feat_scale"]
        stats = collect_bounded(
            stats_df.select("feature_no", *columns), MAX_FEATURES, "The scaler"
        )
        stats = stats.sort_by("feature_no")
        return cls(*(tuple(stats[column].to_pylist()) for column in columns))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaler's statistics with one row per feature."""
        return create_local_dataframe(
            spark,
            zip(self.features, range(len(self.features)), self.means, self.scales),
            "feature string, feature_no bigint, feat_mean double, feat_scale double",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the standardised feature vector. ``df`` must have a column for each feature."""
        return self._with_vector(df, self.features)

    def scorable(self, df: DataFrame) -> DataFrame:
        """Keep new rows whose supplied or derived features are all finite, and add their vector."""
        resolved_df, columns = resolve_feature_columns(df, self.features)
        vectors_df = self._with_vector(resolved_df.where(all_finite(columns)), columns)
        return vectors_df.selectExpr(*map(quote_identifier, df.columns), VECTOR_COLUMN)

    def unscorable(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`scorable` rejects, with a ``reason`` column."""
        resolved_df, columns = resolve_feature_columns(df, self.features)
        return (
            exclude_matching_rows(resolved_df, all_finite(columns))
            .withColumn(
                "reason",
                reason(build_validation_errors(self.features, double_array(columns))),
            )
            .drop(*set(resolved_df.columns) - set(df.columns))
        )

    def feature_columns(self) -> list[Column]:
        """Return expressions that unpack the vector into one column per feature."""
        return [
            F.expr(f"{VECTOR_COLUMN}[{index}] AS {quote_identifier(name)}")
            for index, name in enumerate(self.features)
        ]

    def _with_vector(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        scaled_exprs = (
            f"({quote_identifier(column)} - {double_literal_sql(mean)}) / {double_literal_sql(scale)}"
            for column, mean, scale in zip(columns, self.means, self.scales)
        )
        vector = F.expr(f"array({', '.join(scaled_exprs)})")
        return df.where(F.lit(self.is_fitted)).withColumn(VECTOR_COLUMN, vector)


def compute_scaler_statistics(
    train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean and scale (population standard deviation, or 1 if constant).

    MLlib's ``StandardScaler`` is not used because it divides by the sample standard deviation.
    """
    return compute_feature_moments(train_df, double_array(features)).select(
        name_at(features, "feature_no").alias("feature"),
        "feature_no",
        "n_rows",
        F.col("mean").alias("feat_mean"),
        F.when(F.col("std") > 0, F.col("std")).otherwise(1.0).alias("feat_scale"),
    )


def compute_feature_drift(
    standardised_df: DataFrame, features: Sequence[str], *group_keys: str
) -> DataFrame:
    """Compute each standardised feature's moments per group. Without drift, mean is 0 and std 1."""
    return compute_feature_moments(
        standardised_df, F.col(VECTOR_COLUMN), *group_keys
    ).select(
        *group_keys,
        name_at(features, "feature_no").alias("feature"),
        "n_rows",
        *(
            F.col(moment).alias(f"{moment}_z")
            for moment in ("mean", "std", "min", "max")
        ),
    )
