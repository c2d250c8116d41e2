"""Fit classifiers on the historical training split, individually or in the full training job."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import CLASSIFIERS, SCORE_NAMES
from tillwatch.models.base import CLASSIFIER, DETECTOR, ModelSpec
from tillwatch.models.boosting import LEAFWISE
from tillwatch.models.logistic import BalancedLogistic
from tillwatch.models.mllib import MLlibClassifier
from tillwatch.models.standard import standard_models
from tillwatch.models.typical_ranges import TypicalRanges
from tillwatch.operators.curves import METRICS, Steps
from tillwatch.operators.score_logs import unpivot_scores
from tillwatch.plans.backtest import backtest
from tillwatch.plans.promotion import retrain_and_compare
from tillwatch.plans.scoring import write_upload_predictions
from tillwatch.plans.training import fit_and_score, train_and_report, train_and_save
from tillwatch.plans.tuning import tune_classifier
from tillwatch.queries.history import load_prepared_history
from tillwatch.runtime import new_work_dir, create_local_dataframe
from tillwatch.sources.bundle_tables import read_bundle_tables
from tillwatch.sources.bundles import read_bundle
from tillwatch.sources.tables import read_table


def _fit_and_score_holdout(
    spark: SparkSession, data_dir: str, *model_names: str
) -> DataFrame:
    return fit_and_score(
        load_prepared_history(spark, data_dir),
        standard_models(*model_names),
        "validation",
        "test",
    )


def _fit_and_score_holdout_single(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    return _fit_and_score_holdout(spark, data_dir, model_name).withColumnRenamed(
        model_name, "score"
    )


def logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test scores for class-balanced logistic regression."""
    return _fit_and_score_holdout_single(spark, data_dir, "logistic")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test scores for a class-balanced random forest."""
    return _fit_and_score_holdout_single(spark, data_dir, "random_forest")


def boost_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test scores for depth-wise boosted trees."""
    return _fit_and_score_holdout_single(spark, data_dir, "boost_depthwise")


def boost_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test scores for leaf-wise boosted trees, the main classifier."""
    return _fit_and_score_holdout_single(spark, data_dir, "boost_leafwise")


def supervised_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test scores for all four classifiers, one column per model."""
    return _fit_and_score_holdout(spark, data_dir, *CLASSIFIERS)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's coefficient for each standardised feature, and its intercept."""
    prepared = load_prepared_history(spark, data_dir)
    model = BalancedLogistic().fit(prepared.training_set())
    terms = [
        *zip(prepared.scaler.features, model.coefficients),
        ("intercept", model.intercept),
    ]
    return create_local_dataframe(spark, terms, "term string, coefficient double")


def logistic_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the earliest 70% of the data and evaluate on the latest 15%."""
    prepared = load_prepared_history(spark, data_dir)
    training_set = prepared.training_set()
    scores_df = (
        BalancedLogistic().fit(training_set).score(prepared.vectors("test"), "score")
    )
    scores_df = scores_df.withColumn(
        "train_rows", F.lit(training_set.counts.n_rows).cast("bigint")
    )
    metrics_df = Steps.of(scores_df, ["train_rows"]).headline_metrics()
    return metrics_df.selectExpr(
        "train_rows",
        "n_rows AS test_rows",
        "n_frauds AS test_frauds",
        *METRICS,
        "threshold"
    )


def boost_leafwise_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main classifier and return its trees as a node table."""
    return LEAFWISE.fit(load_prepared_history(spark, data_dir).training_set()).to_table(
        spark
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest logistic regression on four consecutive folds, each a fifth of the history."""
    return backtest(read_table(spark, data_dir, "card_txns"))


def custom_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a custom classifier and a custom detector alongside two built-in models.

    Return one row per test transaction and model, with the score and the model's AUPRC and
    ROC AUC on the test split.
    """
    naive_bayes = MLlibClassifier(NaiveBayes(modelType="gaussian", weightCol="weight"))
    specs = (
        *standard_models("logistic", "isolation_forest"),
        ModelSpec("naive_bayes", "Naive Bayes", CLASSIFIER, naive_bayes),
        ModelSpec("typical_ranges", "Typical Ranges", DETECTOR, TypicalRanges()),
    )
    wide_df = fit_and_score(load_prepared_history(spark, data_dir), specs, "test")
    scores_df = unpivot_scores(
        wide_df, [spec.name for spec in specs], "txn_id", "is_fraud"
    )
    model_metrics_df = Steps.of(scores_df).summary().select("model", "auprc", "roc_auc")
    return scores_df.join(F.broadcast(model_metrics_df), "model").select(
        "txn_id", "model", "model_no", "is_fraud", "score", "auprc", "roc_auc"
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return test metrics for the seven models and the ensemble."""
    history_df = read_table(spark, data_dir, "card_txns")
    return train_and_report(history_df, new_work_dir(spark, "training")).selectExpr(
        "model",
        "model_no",
        "n_rows AS test_rows",
        "n_frauds AS test_frauds",
        *METRICS,
        "threshold"
    )


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a bundle, then reload it from the saved files and score the uploads."""
    bundle_path = train_and_save(
        read_table(spark, data_dir, "card_txns"), new_work_dir(spark, "training")
    )
    predictions_df = write_upload_predictions(
        read_table(spark, data_dir, "upload_txns"),
        read_bundle(spark, bundle_path),
        new_work_dir(spark, "scoring"),
        rounded=False,
    )
    return predictions_df.select("txn_id", "upload_id", *SCORE_NAMES, "prediction")


def tune_main_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation scores for nine sizes of the main classifier, marking the selected one."""
    history_df = read_table(spark, data_dir, "card_txns")
    return tune_classifier(history_df, new_work_dir(spark, "tuning"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored and a retrained bundle on labelled uploads and report which to serve."""
    return retrain_and_compare(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "upload_txns").drop("memo", "received_at"),
        read_bundle_tables(spark, data_dir),
        new_work_dir(spark, "promotion"),
    )
