"""Classification metrics and costs computed from the ``tp``, ``fp`` and ``fn`` columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ratio_or_zero


def precision() -> Column:
    """Return the fraction of flagged rows that are frauds, or 0 if nothing is flagged."""
    return ratio_or_zero(F.col("tp"), F.expr("tp + fp"))


def recall() -> Column:
    """Return the fraction of frauds that are flagged, or 0 if there are no frauds."""
    return ratio_or_zero(F.col("tp"), F.expr("tp + fn"))


def classification_metrics() -> dict[str, Column]:
    """Return the ``precision``, ``recall`` and ``f1`` expressions, keyed by column name."""
    precision_col, recall_col = precision(), recall()
    f1 = ratio_or_zero(2.0 * precision_col * recall_col, precision_col + recall_col)
    return {"precision": precision_col, "recall": recall_col, "f1": f1}


@dataclass(frozen=True)
class Costs:
    """Dollar cost of each outcome. Both true and false positives incur the review cost."""

    missed_fraud: int = 500
    review: int = 5
    wrong_decline: int = 50

    def total(self) -> Column:
        """Return the total cost for the confusion matrix counts."""
        tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
        return (
            self.missed_fraud * fn + self.review * (tp + fp) + self.wrong_decline * fp
        )


DEFAULT_COSTS = Costs()
