"""Exact precision-recall and ROC analysis for any number of models at once.

The input needs a finite ``score``, an ``is_fraud`` label of 0 or 1, and non-null grouping keys,
usually just ``model``. All exact metrics derive from the per-threshold counts in :class:`Steps`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numeric import round_score
from tillwatch.functions.outcomes import (
    DEFAULT_COSTS,
    Costs,
    precision,
    classification_metrics,
    recall,
)
from tillwatch.functions.verdicts import DEFAULT_THRESHOLD
from tillwatch.operators.lookup import LookupTable
from tillwatch.operators.ordering import with_running_sums
from tillwatch.runtime import checkpoint, get_target_parallelism

MODEL_GROUP_KEYS = ("model",)
METRICS = ("auprc", "roc_auc", "f1", "precision", "recall")
CAPACITIES_PER_MILLE = (1, 5, 10, 20, 50)

# Use more chunks than tasks so that hash partitioning balances the load.
_CHUNKS_PER_TASK = 4
_MAX_CHUNKS = 50_000
_SAMPLES_PER_CHUNK = 20
_MAX_BROADCAST_CUT_POINTS = 4_000_000


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``frauds`` and ``legitimate`` row counts."""
    return [
        F.expr("count_if(is_fraud = 1) AS frauds"),
        F.expr("count_if(is_fraud = 0) AS legitimate"),
    ]


@dataclass(frozen=True)
class ScoreChunks:
    """Score ranges, numbered in descending score order. ``splits`` holds negated scores."""

    splits: list[float]

    @classmethod
    def of(cls, df: DataFrame) -> "ScoreChunks":
        """Sample the scores to build chunks with roughly equal row counts."""
        n_chunks = min(
            _CHUNKS_PER_TASK * get_target_parallelism(df.sparkSession), _MAX_CHUNKS
        )
        fraction = min(_SAMPLES_PER_CHUNK * n_chunks / max(df.count(), 1), 1.0)
        sample = np.sort(
            df.sample(fraction, seed=0).select(0.0 - F.col("score")).toArrow()[0]
        )
        return cls(
            np.union1d(sample[::_SAMPLES_PER_CHUNK], [-np.inf, 0.0, np.inf]).tolist()
        )

    @property
    def count(self) -> int:
        """The number of chunks."""
        return len(self.splits) - 1

    def assign(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the chunk index of each value in ``score_col``."""
        bucketizer = Bucketizer(
            splits=self.splits, inputCol="_descending", outputCol=output_col
        )
        chunked_df = bucketizer.transform(
            df.withColumn("_descending", 0.0 - F.col(score_col))
        )
        return chunked_df.withColumn(output_col, F.col(output_col).cast("int")).drop(
            "_descending"
        )


def _average_precision() -> Column:
    return F.expr("try_divide(sum(frauds * (tp / (tp + fp))), sum(frauds))")


def _trapezoidal_pr_auc() -> Column:
    previous_precision = (
        "coalesce(try_divide(tp - frauds, tp + fp - frauds - legitimate), 1)"
    )
    mean_precision = f"(tp / (tp + fp) + {previous_precision}) / 2"
    return F.expr(f"try_divide(sum(frauds * {mean_precision}), sum(frauds))")


def _roc_auc() -> Column:
    concordant_pairs = "sum(legitimate * (tp - frauds / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(frauds)) * sum(legitimate))"
    )


def _confusion_count_aggregates(threshold: Column | float) -> list[Column]:
    is_flagged = F.col("score") >= threshold
    confusion_cells = {
        "tp": (is_flagged, "frauds"),
        "fp": (is_flagged, "legitimate"),
        "fn": (~is_flagged, "frauds"),
        "tn": (~is_flagged, "legitimate"),
    }
    return [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in confusion_cells.items()
    ]


@dataclass(frozen=True)
class Steps:
    """Confusion counts with one row per group and distinct score, so ties form a single step.

    ``frauds`` and ``legitimate`` count the rows with that score; ``tp``, ``fp``, ``fn`` and ``tn``
    are the confusion counts with that score as the threshold.
    """

    table: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, scores_df: DataFrame, keys: Sequence[str] = MODEL_GROUP_KEYS
    ) -> "Steps":
        """Count each class per score and compute running totals in descending score order.

        Ties are aggregated before the shuffle, and no window spans more than one chunk of a group.
        """
        counts_df = checkpoint(
            scores_df.groupBy(*keys, "score").agg(*class_count_aggregates())
        )
        chunked_df = ScoreChunks.of(counts_df).assign(counts_df, "score", "chunk")
        cumulative_df = with_running_sums(
            chunked_df,
            keys,
            "chunk",
            F.desc("score"),
            dict(tp="frauds", fp="legitimate"),
        )
        steps_df = cumulative_df.selectExpr(
            "*", "total_frauds - tp AS fn", "total_legitimate - fp AS tn"
        )
        return cls(steps_df, tuple(keys))

    def checkpoint(self) -> "Steps":
        """Materialise the steps so that several report tables can reuse them."""
        return Steps(checkpoint(self.table), self.keys)

    def where(self, condition: Column | str) -> "Steps":
        """Filter the groups by a condition on their keys."""
        return Steps(self.table.where(condition), self.keys)

    def summary(self) -> DataFrame:
        """Return each group's class counts, AUCs, and counts and metrics at the best threshold.

        The best threshold is the observed score with the highest F1, the lowest on ties. ``auprc``
        is the average precision; ``trapezoid_area`` interpolates between the steps instead.
        """
        candidate = F.struct(
            classification_metrics()["f1"],
            -F.col("score"),
            F.col("score").alias("threshold"),
            "tn",
            "fp",
            "fn",
            "tp",
        )
        best_fields = ("threshold", "tn", "fp", "fn", "tp")
        return (
            self._aggregate(
                _trapezoidal_pr_auc().alias("trapezoid_area"),
                F.max(candidate).alias("best"),
            )
            .withColumns({name: F.col("best")[name] for name in best_fields})
            .withColumns(classification_metrics())
            .drop("best")
        )

    def headline_metrics(self) -> DataFrame:
        """Return the row and fraud counts, rounded metrics and threshold from :meth:`summary`."""
        rounded_cols = (
            round_score(name).alias(name) for name in (*METRICS, "threshold")
        )
        return self.summary().select(*self.keys, "n_rows", "n_frauds", *rounded_cols)

    def outcomes(
        self, threshold: float = DEFAULT_THRESHOLD, costs: Costs = DEFAULT_COSTS
    ) -> DataFrame:
        """Return each group's class counts, AUCs, and confusion counts and cost at a threshold."""
        return (
            self._aggregate(*_confusion_count_aggregates(threshold))
            .withColumn("cost", costs.total())
            .drop("n_legitimate", "tn")
        )

    def within_capacity(
        self, capacities_per_mille: Sequence[int] = CAPACITIES_PER_MILLE
    ) -> DataFrame:
        """Return the lowest threshold that stays within each review capacity, per group.

        The threshold is null if even the highest score flags too many rows.
        """
        n_flagged = F.expr("tp + fp")
        n_rows = F.expr("total_frauds + total_legitimate")
        return (
            self._with_origin(self.table)
            .withColumn(
                "capacity_per_mille", F.explode(F.lit(list(capacities_per_mille)))
            )
            .where(1000 * n_flagged <= F.col("capacity_per_mille") * n_rows)
            .groupBy(*self.keys, "capacity_per_mille")
            .agg(
                F.max_by(F.struct("threshold", "tp", "fp", "fn"), n_flagged).alias(
                    "fullest"
                )
            )
            .select(*self.keys, "capacity_per_mille", "fullest.*")
            .withColumns(classification_metrics())
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return one point per step, plus a null-threshold endpoint at recall 0 and precision 1."""
        return self._with_origin(self.table).select(
            *self.keys,
            "tp",
            "fp",
            "threshold",
            F.when(F.col("threshold").isNull(), 1.0)
            .otherwise(precision())
            .alias("precision"),
            recall().alias("recall"),
            F.expr("total_frauds / (total_frauds + total_legitimate) AS baseline"),
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve from (0, 0), dropping intermediate points between equal steps."""
        chunk_keys = [*self.keys, "chunk"]
        step = F.struct("frauds", "legitimate")
        group_window = Window.partitionBy(*self.keys).orderBy("chunk")
        chunk_window = Window.partitionBy(*chunk_keys).orderBy(F.desc("score"))
        next_chunk_df = (
            self.table.groupBy(*chunk_keys)
            .agg(F.max_by(step, "score").alias("opening"))
            .select(
                *chunk_keys, F.lead("opening").over(group_window).alias("next_opening")
            )
        )
        filtered_df = (
            self.table.withColumn("next_step", F.lead(step).over(chunk_window))
            .join(next_chunk_df, chunk_keys)
            .where(
                self._is_first()
                | ~step.eqNullSafe(F.coalesce("next_step", "next_opening"))
            )
        )
        return self._with_origin(filtered_df).selectExpr(
            *self.keys,
            "tp",
            "fp",
            "threshold",
            "try_divide(tp, total_frauds) AS tpr",
            "try_divide(fp, total_legitimate) AS fpr",
        )

    def _aggregate(self, *extra_aggregates: Column) -> DataFrame:
        return self.table.groupBy(*self.keys).agg(
            F.expr("sum(frauds + legitimate) AS n_rows"),
            F.sum("frauds").alias("n_frauds"),
            F.sum("legitimate").alias("n_legitimate"),
            _average_precision().alias("auprc"),
            _roc_auc().alias("roc_auc"),
            *extra_aggregates,
        )

    @staticmethod
    def _is_first() -> Column:
        return F.expr("tp = frauds AND fp = legitimate")

    def _with_origin(self, steps_df: DataFrame) -> DataFrame:
        """Convert steps to curve points, adding an origin per group where nothing is flagged."""
        point = F.expr("struct(score AS threshold, tp, fp, fn)")
        origin = F.expr(
            "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp, tp + fn AS fn)"
        )
        points = F.when(self._is_first(), F.array(point, origin)).otherwise(
            F.array(point)
        )
        return steps_df.select(
            *self.keys, "total_frauds", "total_legitimate", F.inline(points)
        )


def tune_threshold_on_validation(scores_df: DataFrame) -> DataFrame:
    """Tune each model's threshold on the validation ``split`` and evaluate it on the test split.

    ``test_tuned_f1`` is the optimistic F1 that tuning directly on the test labels would report.
    """
    steps = Steps.of(scores_df, ("model", "split"))
    thresholds_df = (
        steps.where("split = 'validation'")
        .summary()
        .selectExpr("model", "threshold", "f1 AS validation_f1")
    )
    return (
        LookupTable(thresholds_df, MODEL_GROUP_KEYS)
        .attach(steps.where("split = 'test'").table, spread_by="score")
        .groupBy(*thresholds_df.columns)
        .agg(
            *_confusion_count_aggregates(F.col("threshold")),
            F.max(classification_metrics()["f1"]).alias("highest_f1"),
        )
        .withColumns({**classification_metrics(), "test_tuned_f1": F.col("highest_f1")})
        .drop("highest_f1")
    )


def estimate_auc_metrics(scores_df: DataFrame, resolution: int = 1024) -> DataFrame:
    """Estimate each model's ROC AUC and AUPRC from at most ``2 * resolution + 3`` buckets.

    Scores are bucketed at quantiles of the model's fraud scores. Scores equal to a cut point get
    their own bucket, so only about ``1 / resolution`` of the frauds lie strictly between two cut
    points, even with skewed or tied scores. That fraction bounds the error of both metrics.
    """
    quantiles = F.expr(
        f"array({', '.join(f'{i / resolution!r}D' for i in range(resolution + 1))})"
    )
    fraud_score = F.when(F.col("is_fraud") == 1, F.col("score"))
    scores_df = checkpoint(scores_df.select("model", "txn_id", "score", "is_fraud"))
    cut_points_df = scores_df.groupBy("model").agg(
        F.percentile_approx(fraud_score, quantiles, 10 * resolution).alias("cuts")
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range((resolution + 1).bit_length()))
    )
    binary_search = (
        f"aggregate(array({strides}), 0, (passed, stride) ->"
        " if(try_element_at(cuts, passed + stride) <= score, passed + stride, passed),"
        " passed -> 2 * passed + if(get(cuts, passed - 1) <=> score, 0, 1))"
    )
    descending_window = Window.partitionBy("model").orderBy(F.desc("counter"))
    return (
        LookupTable(
            cut_points_df,
            MODEL_GROUP_KEYS,
            broadcast_rows=_MAX_BROADCAST_CUT_POINTS // resolution,
        )
        .attach(scores_df, spread_by="txn_id")
        .groupBy("model", F.expr(binary_search).alias("counter"))
        .agg(*class_count_aggregates())
        .withColumn("tp", F.sum("frauds").over(descending_window))
        .withColumn("fp", F.sum("legitimate").over(descending_window))
        .groupBy("model")
        .agg(
            F.expr("sum(frauds + legitimate) AS n_rows"),
            F.sum("frauds").alias("n_frauds"),
            _roc_auc().alias("roc_auc"),
            _average_precision().alias("auprc"),
        )
    )
