"""Class imbalance statistics and class weights for the training split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import TrainingDataError
from tillwatch.runtime import create_local_dataframe

MAX_NU = 0.1


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the two classes. Ratios with a zero denominator are ``None``."""

    n_legitimate: int
    n_frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        """Count the rows of each class in ``df``."""
        return cls(
            *df.selectExpr("count_if(is_fraud = 0)", "count_if(is_fraud = 1)").first()
        )

    @property
    def n_rows(self) -> int:
        """The total row count across both classes."""
        return self.n_legitimate + self.n_frauds

    @property
    def has_both(self) -> bool:
        """Whether both classes have at least one row."""
        return self.n_legitimate > 0 and self.n_frauds > 0

    @property
    def fraud_weight(self) -> float | None:
        """The ratio of legitimate rows to fraud rows."""
        return self.n_legitimate / self.n_frauds if self.n_frauds else None

    @property
    def contamination(self) -> float | None:
        """The fraction of rows that are frauds."""
        return self.n_frauds / self.n_rows if self.n_rows else None

    @property
    def nu(self) -> float | None:
        """The fraction of legitimate rows allowed outside a one-class decision boundary."""
        return min(2 * self.contamination, MAX_NU) if self.n_rows else None

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """The (legitimate, fraud) class weights that give each class half the total weight."""
        return tuple(
            self.n_rows / (2 * max(n, 1)) for n in (self.n_legitimate, self.n_frauds)
        )

    def balanced_weight(self) -> Column:
        """Return a column with each row's class weight from :attr:`balanced_weights`."""
        legitimate_weight, fraud_weight = self.balanced_weights
        return F.when(F.col("is_fraud") == 1, fraud_weight).otherwise(legitimate_weight)

    def require_both(self) -> None:
        """Raise ``TrainingDataError`` unless both classes are present."""
        if not self.has_both:
            raise TrainingDataError(
                "The training split needs both classes, but has"
                f" {self.n_legitimate} legitimate and {self.n_frauds} fraudulent rows."
            )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the counts and ratios as a single-row DataFrame."""
        return create_local_dataframe(
            spark,
            [
                (
                    self.n_legitimate,
                    self.n_frauds,
                    self.fraud_weight,
                    self.contamination,
                    self.nu,
                )
            ],
            "n_legitimate bigint, n_frauds bigint, fraud_weight double, contamination double,"
            " nu double",
        )
