"""Blend classifier and detector scores, and derive predictions and reports from the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import (
    CLASSIFIERS,
    DETECTORS,
    MAIN_CLASSIFIER,
    MAIN_DETECTOR,
    SCORE_NAMES,
)
from tillwatch.functions.numeric import round_score
from tillwatch.functions.verdicts import (
    CLASSIFIER_WEIGHT,
    DEFAULT_THRESHOLD,
    blend_scores,
    risk_band,
    verdict,
)
from tillwatch.operators.curves import Steps
from tillwatch.operators.normalising import normalise_per_batch
from tillwatch.operators.score_logs import pivot_scores, deduplicate_finite_scores
from tillwatch.runtime import create_local_dataframe

# Validation AUPRC values within this tolerance are treated as tied when choosing a blend weight.
WEIGHT_TIE_TOLERANCE = 1e-9


def with_ensemble(
    scored_df: DataFrame, weight: Column | float = CLASSIFIER_WEIGHT
) -> DataFrame:
    """Add ``ensemble``, the blend of the main classifier and the normalised main detector."""
    return scored_df.withColumn(
        "ensemble", blend_scores(F.col(MAIN_CLASSIFIER), F.col(MAIN_DETECTOR), weight)
    )


def with_prediction(
    scored_df: DataFrame, threshold: Column | float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``ensemble`` score and its ``prediction`` at the given threshold."""
    return with_ensemble(scored_df).withColumn(
        "prediction", verdict(F.col("ensemble"), threshold)
    )


def with_rounded_scores(
    scored_df: DataFrame, score_cols: Sequence[str] = SCORE_NAMES
) -> DataFrame:
    """Round the scores for display. Apply this last, as verdicts must use unrounded values."""
    return scored_df.withColumns({name: round_score(name) for name in score_cols})


def normalise_detector_log(detector_log: DataFrame) -> DataFrame:
    """Normalise raw scores per batch and model into ``score``. Duplicates are not removed."""
    raw_scores_df = detector_log.selectExpr(
        "txn_id", "model", "batch_id", "raw_score AS score"
    )
    return normalise_per_batch(
        raw_scores_df, ["score"], ["batch_id", "model"], "txn_id"
    )


def blend_main_models(classifier_log: DataFrame, detector_log: DataFrame) -> DataFrame:
    """Compute the ensemble score for transactions with a finite score from both main models."""
    model = F.col("model")
    classifier_df = deduplicate_finite_scores(
        classifier_log.where(model == MAIN_CLASSIFIER), "score"
    )
    detector_df = deduplicate_finite_scores(
        normalise_detector_log(detector_log.where(model == MAIN_DETECTOR)),
        "score",
        "batch_id",
    )
    return with_ensemble(
        classifier_df.selectExpr("txn_id", f"score AS {MAIN_CLASSIFIER}")
        .join(detector_df, "txn_id")
        .selectExpr("txn_id", "batch_id", MAIN_CLASSIFIER, f"score AS {MAIN_DETECTOR}")
    )


def blend_all_models(
    classifier_log: DataFrame,
    detector_log: DataFrame,
    weight: float = CLASSIFIER_WEIGHT,
) -> DataFrame:
    """Blend each transaction's mean fraud probability with its mean anomaly score.

    Models with no finite score for the transaction are excluded from the mean.
    """
    classifier_df = deduplicate_finite_scores(
        classifier_log, "score"
    ).withColumnRenamed("score", "probability")
    detector_df = deduplicate_finite_scores(
        normalise_detector_log(detector_log), "score"
    )
    return (
        classifier_df.unionByName(detector_df, allowMissingColumns=True)
        .groupBy("txn_id")
        .agg(
            F.count("probability").cast("int").alias("n_classifiers"),
            F.count("score").cast("int").alias("n_detectors"),
            F.avg("probability").alias("classifier_mean"),
            F.avg("score").alias("detector_mean"),
        )
        .where("n_classifiers > 0 AND n_detectors > 0")
        .withColumn(
            "blend",
            blend_scores(F.col("classifier_mean"), F.col("detector_mean"), weight),
        )
    )


def join_scores_to_transactions(
    history_df: DataFrame, classifier_log: DataFrame, detector_log: DataFrame
) -> DataFrame:
    """Return the transactions in either log, with their prediction and eight rounded scores."""
    columns = ["txn_id", "model", "score"]
    combined_log = classifier_log.select(columns).union(
        normalise_detector_log(detector_log).select(columns)
    )
    scores_df = pivot_scores(combined_log, CLASSIFIERS + DETECTORS)
    return history_df.join(with_rounded_scores(with_prediction(scores_df)), "txn_id")


def count_flagged(
    blended_df: DataFrame, threshold_pcts: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Count the transactions flagged by the ensemble per batch and threshold (in percent)."""
    threshold_counts = (
        F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count("*").alias("n_scored"),
            F.count_if(F.col("ensemble") >= threshold_pct / 100).alias("n_flagged"),
        )
        for threshold_pct in threshold_pcts
    )
    batch_counts_df = blended_df.groupBy("batch_id").agg(
        F.array(*threshold_counts).alias("entries")
    )
    return batch_counts_df.select("batch_id", F.inline("entries"))


def get_top_flagged_transactions(
    blended_df: DataFrame,
    limit_per_batch: int = 10,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each batch's top flagged transactions by ensemble score, with ``place`` and ``risk``.

    Spark applies the limit in each partition before the shuffle, so large batches shuffle few rows.
    """
    rank_window = Window.partitionBy("batch_id").orderBy(F.desc("ensemble"), "txn_id")
    return (
        blended_df.where(F.col("ensemble") >= threshold)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= limit_per_batch)
        .withColumn("risk", risk_band(F.col("ensemble")))
    )


def count_verdict_changes(
    labelled_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count rows and frauds for each combination of main classifier and ensemble verdicts.

    Where the two differ, the detector score changed the outcome.
    """
    return labelled_df.groupBy(
        verdict(F.col(MAIN_CLASSIFIER), threshold).alias("classifier_verdict"),
        verdict(F.col("ensemble"), threshold).alias("ensemble_verdict"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("is_fraud") == 1).alias("n_frauds"),
    )


def search_blend_weight(
    blended_df: DataFrame, weight_pcts: Sequence[int] = range(0, 101, 10)
) -> DataFrame:
    """Compute average precision per classifier weight on the validation and test ``split``.

    ``chosen`` marks the best weight on validation, the largest on ties. If the validation split
    contains no frauds, the default weight is chosen.
    """
    weight_pct = F.col("weight_pct")
    validation_auprc = F.col("validation_auprc")
    grid_df = blended_df.withColumn("weight_pct", F.explode(F.lit(list(weight_pcts))))
    scores_df = with_ensemble(grid_df, weight_pct / 100).withColumnRenamed(
        "ensemble", "score"
    )
    all_weights_df = create_local_dataframe(
        blended_df.sparkSession, zip(weight_pcts), "weight_pct int"
    )
    all_weights_window = Window.partitionBy()
    is_best = (
        validation_auprc
        >= F.max(validation_auprc).over(all_weights_window) - WEIGHT_TIE_TOLERANCE
    )
    best_weight_pct = F.max(F.when(F.col("is_best"), weight_pct)).over(
        all_weights_window
    )
    return (
        Steps.of(scores_df, ("weight_pct", "split"))
        .summary()
        .unionByName(all_weights_df, allowMissingColumns=True)
        .groupBy(weight_pct)
        .agg(
            F.expr(
                "max(auprc) FILTER (WHERE split = 'validation') AS validation_auprc"
            ),
            F.expr("max(auprc) FILTER (WHERE split = 'test') AS test_auprc"),
        )
        .withColumn("is_best", is_best)
        .withColumn(
            "chosen",
            weight_pct
            == F.coalesce(best_weight_pct, F.lit(round(100 * CLASSIFIER_WEIGHT))),
        )
        .drop("is_best")
    )
