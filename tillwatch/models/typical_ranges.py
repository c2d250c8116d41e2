"""A simple detector in addition to the three standard ones, and an example of a custom model.

Subclass :class:`~tillwatch.models.base.Model`, write a learner that returns it, and pass that in a
:class:`~tillwatch.models.base.ModelSpec` to any training job. It is then fitted, scored,
normalised, evaluated, saved and loaded like the built-in models.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.functions.numeric import double_literal_sql
from tillwatch.models.base import Constants, Model, TrainingSet
from tillwatch.operators.moments import compute_feature_moments
from tillwatch.operators.scaling import MAX_FEATURES
from tillwatch.runtime import collect_bounded, create_local_dataframe


@dataclass(frozen=True)
class TypicalRangeModel(Model):
    """Model whose raw score is the negated sum of each feature's distance outside its range."""

    family = "typical_ranges"

    ranges: tuple[tuple[int, float, float], ...]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        distance_terms = (
            f"greatest({double_literal_sql(low)} - {VECTOR_COLUMN}[{i}], {VECTOR_COLUMN}[{i}] - {double_literal_sql(high)}, 0)"
            for i, low, high in self.ranges
        )
        return df.withColumn(output_col, -F.expr(" + ".join(distance_terms)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, self.ranges, "feature_no bigint, low double, high double"
        )

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "TypicalRangeModel":
        ranges = collect_bounded(
            table.select("feature_no", "low", "high"), MAX_FEATURES, "The ranges"
        )
        return cls(tuple(sorted(tuple(row.values()) for row in ranges.to_pylist())))


@dataclass(frozen=True)
class TypicalRanges:
    """Learner that sets each feature's range to its mean +/- ``deviations`` standard deviations."""

    deviations: float = 1.0

    def fit(self, training: TrainingSet) -> TypicalRangeModel:
        """Compute one range per feature from the legitimate training rows."""
        mean = F.col("mean")
        half_width = self.deviations * F.col("std")
        ranges_df = compute_feature_moments(
            training.legitimate, F.col(VECTOR_COLUMN)
        ).withColumns({"low": mean - half_width, "high": mean + half_width})
        return TypicalRangeModel.from_table(ranges_df, {})
