"""Normalise, blend and threshold the model outputs in ``classifier_log`` and ``detector_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import CLASSIFIERS, DETECTORS
from tillwatch.functions.verdicts import risk_band, verdict
from tillwatch.operators import ensembles
from tillwatch.operators.normalising import normalise_by_validation
from tillwatch.operators.score_logs import deduplicate_finite_scores, get_valid_labels
from tillwatch.queries.history import load_split_rows
from tillwatch.sources.tables import read_table


def read_score_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the classifier log and the detector log."""
    return (
        read_table(spark, data_dir, "classifier_log"),
        read_table(spark, data_dir, "detector_log"),
    )


def load_holdout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``txn_id``, ``split`` and ``is_fraud`` for the validation and test splits."""
    return load_split_rows(spark, data_dir, "validation", "test").select(
        "txn_id", "split", "is_fraud"
    )


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw detector outputs to anomaly scores from 0 to 1 within each batch."""
    return ensembles.normalise_detector_log(
        read_table(spark, data_dir, "detector_log")
    ).distinct()


def normalize_scores_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the test split's detector outputs using each model's validation range."""
    score_log_df = deduplicate_finite_scores(
        read_table(spark, data_dir, "detector_log"), "raw_score"
    )
    return normalise_by_validation(
        score_log_df.join(load_holdout_labels(spark, data_dir), "txn_id")
    )


def blend_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the main classifier and normalised isolation forest scores with 70/30 weights."""
    return ensembles.blend_main_models(*read_score_logs(spark, data_dir))


def blend_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the mean classifier score and mean normalised detector score with 70/30 weights."""
    return ensembles.blend_all_models(*read_score_logs(spark, data_dir))


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search eleven blend weights on the validation split and report on the test split."""
    labels_df = load_holdout_labels(spark, data_dir)
    return ensembles.search_blend_weight(
        blend_pair(spark, data_dir).join(labels_df, "txn_id")
    )


def ensemble_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count main classifier verdicts changed by the detector, and the frauds among them."""
    labels_df = get_valid_labels(read_table(spark, data_dir, "card_txns"))
    return ensembles.count_verdict_changes(
        blend_pair(spark, data_dir).join(labels_df, "txn_id")
    )


def flag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a prediction and a risk band to each deduplicated classifier score."""
    score_log_df = read_table(spark, data_dir, "classifier_log").select(
        "txn_id", "model", "score"
    )
    return score_log_df.dropDuplicates(["txn_id", "model"]).withColumns(
        {"prediction": verdict(F.col("score")), "risk": risk_band(F.col("score"))}
    )


def flagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions flagged by the ensemble per batch at each supported threshold."""
    return ensembles.count_flagged(blend_pair(spark, data_dir))


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged transaction with its prediction and eight rounded scores, ensemble first."""
    history_df = read_table(spark, data_dir, "card_txns").select(
        "txn_id", "time_sec", "amount", "is_fraud"
    )
    return ensembles.join_scores_to_transactions(
        history_df, *read_score_logs(spark, data_dir)
    ).select(
        *history_df.columns,
        "prediction",
        "ensemble",
        *reversed(CLASSIFIERS),
        *DETECTORS
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring flagged transactions per batch, with their amounts."""
    amounts_df = read_table(spark, data_dir, "card_txns").select("txn_id", "amount")
    queue_df = ensembles.get_top_flagged_transactions(blend_pair(spark, data_dir)).join(
        amounts_df, "txn_id", "left"
    )
    return queue_df.select("batch_id", "place", "txn_id", "ensemble", "risk", "amount")
