"""Report jobs. Each writes a directory of Parquet tables, which a rerun overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import CLASSIFIERS, DETECTORS, MAIN_MODELS, SCORE_NAMES
from tillwatch.models.boosting import LEAFWISE, BoostedModel, Boosting
from tillwatch.models.shapley import with_shapley_values
from tillwatch.operators import attribution, profiling, thresholds
from tillwatch.operators.calibration import calibrate, fit_isotonic_mapping
from tillwatch.operators.curves import METRICS, Steps
from tillwatch.operators.ensembles import with_ensemble
from tillwatch.operators.normalising import normalise_globally
from tillwatch.operators.score_logs import (
    pivot_scores,
    deduplicate_finite_scores,
    get_valid_labels,
    unpivot_scores,
)
from tillwatch.operators.splits import split_by_time
from tillwatch.operators.validation import filter_valid_rows
from tillwatch.plans.preparation import PreparedHistory
from tillwatch.runtime import checkpoint, run_concurrently
from tillwatch.sources.tables import write_and_read, write_tables

# Models included in the confusion matrices and in the threshold analysis, respectively.
CONFUSION_MODELS = (*MAIN_MODELS, "ensemble")
THRESHOLD_MODELS = (*CONFUSION_MODELS, "boost_depthwise")


def write_profile(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Profile labelled history in four scans and return the columns most correlated with fraud.

    The first scan computes the moments. The histograms, correlation matrix and scatter points
    then take one scan each and run concurrently.
    """
    valid_df = filter_valid_rows(history_df)
    moments = profiling.ClassMoments.of(valid_df)
    correlations = moments.label_correlations()
    top_correlated_df = profiling.strongest_correlations(correlations)

    def write_histograms() -> None:
        bins = dict.fromkeys(profiling.DENSITY_FEATURES, profiling.DENSITY_BINS)
        histograms_df = checkpoint(
            moments.histograms({**bins, "capped_amount": profiling.AMOUNT_BINS})
        )
        is_amount = F.col("feature") == "capped_amount"
        amounts_df = histograms_df.where(is_amount).drop("feature", "density")
        write_tables(
            output_dir,
            {
                "amount_histogram": amounts_df,
                "feature_density": histograms_df.where(~is_amount),
            },
        )

    def write_correlation_matrix() -> None:
        matrix_df = profiling.pairwise_correlations(valid_df, correlations)
        write_tables(output_dir, {"correlation_matrix": matrix_df})

    other_tables = {
        "class_distribution": moments.shares(),
        "amount_time_points": profiling.amount_against_time(valid_df),
        "top_correlated": top_correlated_df,
    }
    run_concurrently(
        history_df.sparkSession,
        write_histograms,
        write_correlation_matrix,
        lambda: write_tables(output_dir, other_tables),
    )
    return top_correlated_df


def write_evaluation(
    scored_df: DataFrame, score_cols: Sequence[str], output_dir: str
) -> DataFrame:
    """Evaluate ``score_cols`` against ``is_fraud`` and return one row of metrics per score."""
    long_df = unpivot_scores(scored_df, score_cols, "is_fraud")
    steps = Steps.of(long_df, ("model", "model_no")).checkpoint()
    sweep_scores_df = long_df.where(F.col("model").isin(*THRESHOLD_MODELS))
    cost_curves_df = thresholds.compute_cost_by_threshold(sweep_scores_df)
    confusion_df = steps.where(F.col("model").isin(*CONFUSION_MODELS)).summary()
    write_tables(
        output_dir,
        {
            "metrics": steps.headline_metrics(),
            "pr_curves": steps.precision_recall_curve(),
            "roc_curves": steps.roc_curve(),
            "confusion_matrices": confusion_df.select(
                "model", "threshold", "tn", "fp", "fn", "tp"
            ),
            "threshold_sweeps": thresholds.compute_metrics_by_threshold(
                sweep_scores_df
            ),
            "cost_curves": cost_curves_df,
            "cheapest_thresholds": thresholds.select_min_cost_thresholds(
                cost_curves_df
            ),
        },
    )
    return scored_df.sparkSession.read.parquet(f"{output_dir}/metrics")


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot the result of :func:`write_evaluation` to one row per model and metric."""
    long_df = metrics_df.unpivot(
        ["model", "model_no", "n_rows"], list(METRICS), "metric", "metric_value"
    )
    return long_df.select("model", "metric", "model_no", "metric_value", "n_rows")


def get_complete_scores(
    classifier_log_df: DataFrame, detector_log_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the label and all eight scores for each transaction scored by every model.

    Detector scores are normalised globally over these transactions.
    """
    score_log_df = classifier_log_df.select("txn_id", "model", "score").union(
        detector_log_df.select("txn_id", "model", "raw_score")
    )
    outputs_df = pivot_scores(score_log_df, CLASSIFIERS + DETECTORS).dropna()
    labelled_df = checkpoint(outputs_df.join(get_valid_labels(history_df), "txn_id"))
    return with_ensemble(normalise_globally(labelled_df, DETECTORS))


def evaluate_logs(
    classifier_log_df: DataFrame,
    detector_log_df: DataFrame,
    history_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Evaluate and compare the logged model outputs and their ensemble on the same transactions."""
    scored_df = get_complete_scores(classifier_log_df, detector_log_df, history_df)
    return unpivot_metrics(write_evaluation(scored_df, SCORE_NAMES, output_dir))


def calibrate_log(
    classifier_log_df: DataFrame, history_df: DataFrame, output_dir: str
) -> DataFrame:
    """Fit isotonic calibration per model on the validation split and apply it to the test split.

    Writes ``mapping`` and ``calibrated``, and returns ``calibrated``. The mapping can be reused on
    later, unlabelled scores.
    """
    labels_df = split_by_time(filter_valid_rows(history_df)).narrow_rows(
        "validation", "test"
    )
    labelled_df = deduplicate_finite_scores(classifier_log_df, "score").join(
        labels_df, "txn_id"
    )
    labelled_df = checkpoint(
        labelled_df.select("txn_id", "model", "is_fraud", "score", "split")
    )
    mapping_df = write_and_read(
        fit_isotonic_mapping(labelled_df.where("split = 'validation'")),
        f"{output_dir}/mapping",
    )
    test_df = labelled_df.where("split = 'test'").drop("split")
    return write_and_read(calibrate(test_df, mapping_df), f"{output_dir}/calibrated")


def write_explanations(
    vectors_df: DataFrame, model: BoostedModel, features: Sequence[str], output_dir: str
) -> DataFrame:
    """Write Shapley attributions for labelled rows and return one row per transaction and feature.

    The waterfall table covers the earliest fraud, and is empty if there are no frauds.
    """
    attributions_df = write_and_read(
        with_shapley_values(model.with_log_odds(vectors_df), model),
        f"{output_dir}/attributions",
    )
    importance_df = write_and_read(
        attribution.importance(attributions_df, features),
        f"{output_dir}/shapley_importance",
    )
    earliest_fraud_df = (
        attributions_df.where("is_fraud = 1").orderBy("time_sec", "txn_id").limit(1)
    )
    write_tables(
        output_dir,
        {
            "shapley_summary": attribution.summary_points(
                attributions_df, features, importance_df
            ),
            "shapley_waterfall": attribution.waterfalls(earliest_fraud_df, features),
        },
    )
    return attribution.row_per_feature(attributions_df, features)


def fit_and_explain(
    history_df: DataFrame, output_dir: str, learner: Boosting = LEAFWISE
) -> DataFrame:
    """Fit a boosted model on the training split and explain every test prediction."""
    prepared = PreparedHistory.of(history_df)
    model = learner.fit(prepared.training_set())
    return write_explanations(
        prepared.held_out("test"), model, prepared.scaler.features, output_dir
    )
