"""Evaluate logged model scores against the labels in ``card_txns``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import thresholds
from tillwatch.operators.curves import (
    Steps,
    estimate_auc_metrics,
    tune_threshold_on_validation,
)
from tillwatch.operators.score_logs import (
    deduplicate_finite_scores,
    get_valid_labels,
    join_scores_to_labels,
)
from tillwatch.operators.significance import compare_roc_auc
from tillwatch.plans.reports import calibrate_log, evaluate_logs
from tillwatch.queries.blending import read_score_logs, load_holdout_labels
from tillwatch.runtime import new_work_dir
from tillwatch.sources.tables import read_table


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    log_df = read_table(spark, data_dir, "classifier_log")
    return join_scores_to_labels(
        log_df, read_table(spark, data_dir, "card_txns"), *extra_columns
    )


def _load_curve_steps(spark: SparkSession, data_dir: str) -> Steps:
    return Steps.of(_load_labelled_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve, with the fraud rate as the baseline."""
    return _load_curve_steps(spark, data_dir).precision_recall_curve()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return _load_curve_steps(spark, data_dir).roc_curve()


def pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision and trapezoidal PR AUC."""
    summary_df = _load_curve_steps(spark, data_dir).summary()
    return summary_df.selectExpr(
        "model", "n_rows", "n_frauds", "auprc AS average_precision", "trapezoid_area"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return (
        _load_curve_steps(spark, data_dir)
        .summary()
        .select("model", "n_frauds", "n_legitimate", "roc_auc")
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision from about 2,000 counters."""
    return estimate_auc_metrics(_load_labelled_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed score that maximises each model's F1 when used as the threshold."""
    return (
        _load_curve_steps(spark, data_dir).summary().select("model", "threshold", "f1")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its F1-optimal threshold."""
    return (
        _load_curve_steps(spark, data_dir)
        .summary()
        .select("model", "threshold", "tn", "fp", "fn", "tp")
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded metrics per model: AUPRC, ROC AUC, and F1, precision and recall at best F1."""
    return (
        _load_curve_steps(spark, data_dir).headline_metrics().drop("n_rows", "n_frauds")
    )


def metrics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC metrics, confusion counts and cost per batch and model."""
    return Steps.of(
        _load_labelled_scores(spark, data_dir, "batch_id"), ("batch_id", "model")
    ).outcomes()


def validation_tuned_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics at a threshold tuned on the validation split."""
    scores_df = deduplicate_finite_scores(
        read_table(spark, data_dir, "classifier_log"), "score"
    )
    return tune_threshold_on_validation(
        scores_df.join(load_holdout_labels(spark, data_dir), "txn_id")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at 200 evenly spaced thresholds."""
    return thresholds.compute_metrics_by_threshold(
        _load_labelled_scores(spark, data_dir)
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cost at 100 evenly spaced thresholds.

    The cost covers missed frauds, manual reviews and false declines.
    """
    return thresholds.compute_cost_by_threshold(_load_labelled_scores(spark, data_dir))


def amount_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost curve, charging each missed fraud its amount instead of a flat rate."""
    scores_df = deduplicate_finite_scores(
        read_table(spark, data_dir, "classifier_log"), "score"
    )
    labels_df = get_valid_labels(read_table(spark, data_dir, "card_txns"), "amount")
    return thresholds.compute_amount_cost_by_threshold(
        scores_df.join(labels_df, "txn_id")
    )


def min_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost threshold for each model."""
    return thresholds.select_min_cost_thresholds(cost_curve(spark, data_dir))


def capacity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's threshold and metrics at review capacities of 0.1% to 5% of rows."""
    return _load_curve_steps(spark, data_dir).within_capacity()


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actual frauds in each model's low, medium and high risk bands."""
    return thresholds.summarise_risk_bands(_load_labelled_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate test scores to fraud probabilities using a mapping fitted on the validation split."""
    log_df, history_df = (
        read_table(spark, data_dir, name) for name in ("classifier_log", "card_txns")
    )
    return calibrate_log(log_df, history_df, new_work_dir(spark, "calibration"))


def model_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ROC AUC differences with standard errors and 95% confidence intervals."""
    return compare_roc_auc(_load_labelled_scores(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curve, confusion and cost tables for eight scores and compare them on five metrics."""
    history_df = read_table(spark, data_dir, "card_txns")
    return evaluate_logs(
        *read_score_logs(spark, data_dir), history_df, new_work_dir(spark, "evaluation")
    )
