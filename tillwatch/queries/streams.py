"""Run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.columns import MAIN_MODELS
from tillwatch.runtime import new_work_dir
from tillwatch.sources.bundle_tables import read_bundle_tables
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming import files, monitors, verdicts


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per request, normalising the detector score by its stored range."""
    output_dir = new_work_dir(spark, "verdicts")
    bundle = read_bundle_tables(spark, data_dir, MAIN_MODELS)
    request_stream = stream_table(spark, data_dir, "score_requests")
    verdicts.start_verdicts(request_stream, bundle, output_dir).awaitTermination()
    return verdicts.read_verdicts(spark, output_dir)


def stream_latest_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's latest verdict and its counts of valid and flagged requests."""
    output_dir = new_work_dir(spark, "sessions")
    bundle = read_bundle_tables(spark, data_dir, MAIN_MODELS)
    request_stream = stream_table(spark, data_dir, "score_requests")
    verdicts.start_session_verdicts(
        request_stream, bundle, output_dir
    ).awaitTermination()
    return verdicts.session_table(output_dir).read(spark)


def stream_replace_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions for the latest accepted CSV file per file name."""
    output_dir = new_work_dir(spark, "files")
    bundle = read_bundle_tables(spark, data_dir, MAIN_MODELS)
    file_stream = stream_table(spark, data_dir, "csv_files")
    files.start_file_predictions(file_stream, bundle, output_dir).awaitTermination()
    return files.prediction_table(output_dir).read(spark)


def stream_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged and risk band counts per model and hour."""
    output_dir = new_work_dir(spark, "risk")
    monitors.start_risk_counts(
        stream_table(spark, data_dir, "classifier_log"), output_dir
    ).awaitTermination()
    return monitors.risk_table(output_dir).read(spark)


def stream_confusion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix counts and cumulative cost."""
    output_dir = new_work_dir(spark, "outcomes")
    log_stream = stream_table(spark, data_dir, "classifier_log")
    monitors.start_outcomes(
        log_stream, read_table(spark, data_dir, "card_txns"), output_dir
    ).awaitTermination()
    return monitors.outcome_table(output_dir).read(spark)
