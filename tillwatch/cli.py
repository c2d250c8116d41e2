"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import MAIN_MODELS
from tillwatch.errors import TillwatchError
from tillwatch.functions.verdicts import DEFAULT_THRESHOLD, require_valid_threshold
from tillwatch.models.standard import LARGE_HISTORY_MODELS, STANDARD_MODELS
from tillwatch.plans import reports, scoring, training
from tillwatch.plans.backtest import backtest
from tillwatch.plans.intake import load_training_files
from tillwatch.plans.preparation import quarantine_history, write_splits
from tillwatch.plans.promotion import retrain_and_compare
from tillwatch.plans.tuning import tune_classifier
from tillwatch.runtime import build_session, create_local_dataframe
from tillwatch.sources.bundle_tables import read_bundle_tables
from tillwatch.sources.bundles import list_artifacts, read_bundle, write_bundle
from tillwatch.sources.tables import stream_files, write_and_read
from tillwatch.streaming import files, monitors, verdicts

MAX_DISPLAY_ROWS = 40


def _read_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the labelled table, using ``row_pos`` as ``txn_id`` for ID-less ``load-csv`` output."""
    history = spark.read.parquet(options.history)
    if "txn_id" not in history.columns and "row_pos" in history.columns:
        return history.withColumn("txn_id", F.col("row_pos"))
    return history


def _resolve_csv_source(spark: SparkSession, options: Namespace) -> DataFrame | str:
    return spark.read.parquet(options.files) if options.as_table else options.files


def load_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load labelled CSV files into the training table OUT/training_rows."""
    source = _resolve_csv_source(spark, options)
    loaded_df = load_training_files(spark, source, options.out, options.extra_feature)
    return loaded_df.groupBy("is_fraud").count().orderBy("is_fraud")


def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate a labelled history and write valid and quarantined rows to separate tables."""
    problems_df = quarantine_history(_read_history(spark, options), options.out).select(
        F.inline("problems")
    )
    return (
        problems_df.groupBy("column_name", "problem").count().orderBy(F.desc("count"))
    )


def profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write data profiling tables for a labelled history."""
    return reports.write_profile(_read_history(spark, options), options.out).orderBy(
        "place"
    )


def split(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the standardised train, validation and test splits, and the scaler."""
    return (
        write_splits(_read_history(spark, options), options.out)
        .groupBy("split")
        .count()
    )


def train(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Fit, evaluate and explain seven models and save them to OUT/bundle; resumes if stopped."""
    specs = LARGE_HISTORY_MODELS if options.large else STANDARD_MODELS
    if options.no_reports:
        training.train_and_save(_read_history(spark, options), options.out, specs)
        return None
    metrics = training.train_and_report(
        _read_history(spark, options), options.out, specs
    )
    return metrics.orderBy("model_no")


def tune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune the main classifier's size on the validation split and save the best model."""
    tune_classifier(_read_history(spark, options), options.out)
    return spark.read.parquet(f"{options.out}/candidates").orderBy(
        "max_leaves", "rounds"
    )


def retrain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Retrain, compare with BUNDLE on labelled uploads and save the lower-cost bundle to OUT."""
    champion = read_bundle(spark, options.bundle)
    uploads = spark.read.parquet(options.uploads)
    specs = LARGE_HISTORY_MODELS if options.large else STANDARD_MODELS
    comparison = retrain_and_compare(
        _read_history(spark, options), uploads, champion, options.out, specs
    )
    return comparison.orderBy("model_no", "bundle")


def explain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit only the main classifier and compute Shapley values for its test predictions."""
    reports.fit_and_explain(_read_history(spark, options), options.out)
    return spark.read.parquet(f"{options.out}/shapley_importance").orderBy("place")


def import_bundle(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import models from a directory of the four bundle tables and save the bundle to OUT."""
    write_bundle(spark, read_bundle_tables(spark, options.tables), options.out)
    return list_artifacts(spark, options.out)


def run_backtest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backtest model quality on consecutive time-ordered folds of a history."""
    folds = backtest(_read_history(spark, options))
    return write_and_read(folds, f"{options.out}/folds").orderBy("fold")


def evaluate_logs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write curve, confusion matrix and cost tables for logged model outputs."""
    logs = map(spark.read.parquet, (options.classifier_log, options.detector_log))
    comparison = reports.evaluate_logs(
        *logs, _read_history(spark, options), options.out
    )
    return comparison.orderBy("model_no", "metric")


def calibrate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Calibrate each classifier's logged scores against observed fraud rates."""
    log_df = spark.read.parquet(options.classifier_log)
    calibrated_df = reports.calibrate_log(
        log_df, _read_history(spark, options), options.out
    )
    return (
        calibrated_df.groupBy("model")
        .avg("score", "calibrated", "is_fraud")
        .orderBy("model")
    )


def score_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score CSV files and write each with its predictions to OUT/prediction_files."""
    bundle = read_bundle(spark, options.bundle)
    source = _resolve_csv_source(spark, options)
    scoring.write_file_predictions(
        spark, source, bundle, options.out, options.threshold
    )
    return spark.read.parquet(f"{options.out}/file_report").orderBy("file_id")


def score_uploads(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score a table of uploaded transactions and write the results to OUT/predictions."""
    bundle = read_bundle(spark, options.bundle)
    uploads = spark.read.parquet(options.uploads)
    scoring.write_upload_predictions(uploads, bundle, options.out, options.threshold)
    return spark.read.parquet(f"{options.out}/upload_report").orderBy("upload_id")


def export_uploads(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score a table of uploaded transactions and export CSV files to OUT/predictions_csv."""
    bundle = read_bundle(spark, options.bundle)
    uploads = spark.read.parquet(options.uploads)
    exported_df = scoring.export_upload_predictions(
        uploads, bundle, options.out, options.threshold
    )
    return exported_df.groupBy("prediction").count()


def score_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a verdict and per-model scores for each single-transaction request."""
    bundle = read_bundle(spark, options.bundle)
    requests = spark.read.parquet(options.requests)
    return scoring.write_scorecards(requests, bundle, options.out).orderBy(
        "request_id", "model_no"
    )


def score_one(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the verdict and per-model scores for one transaction given as JSON."""
    request_df = create_local_dataframe(
        spark,
        [(1, options.threshold, options.payload)],
        "request_id bigint, threshold double, payload string",
    )
    scorecard = scoring.write_scorecards(
        request_df, read_bundle(spark, options.bundle), options.out
    )
    if scorecard.isEmpty():
        rejected = spark.read.parquet(f"{options.out}/set_aside").first()
        raise TillwatchError(f"The transaction cannot be scored: {rejected.reason}")
    return scorecard.orderBy("model_no")


def stream_verdicts(spark: SparkSession, options: Namespace) -> None:
    """Score a stream of requests and write a verdict for each."""
    bundle = read_bundle(spark, options.bundle, MAIN_MODELS)
    requests = stream_files(spark, options.requests, "score_requests")
    verdicts.start_verdicts(
        requests, bundle, options.out, options.interval
    ).awaitTermination()


def stream_sessions(spark: SparkSession, options: Namespace) -> None:
    """Maintain the latest verdict per session from a stream of requests."""
    bundle = read_bundle(spark, options.bundle, MAIN_MODELS)
    requests = stream_files(spark, options.requests, "score_requests")
    verdicts.start_session_verdicts(
        requests, bundle, options.out, options.interval
    ).awaitTermination()


def stream_csv(spark: SparkSession, options: Namespace) -> None:
    """Score CSV contents streamed from a table, overwriting the predictions of resent files."""
    bundle = read_bundle(spark, options.bundle, MAIN_MODELS)
    csv_stream = stream_files(spark, options.files, "csv_files")
    files.start_file_predictions(
        csv_stream, bundle, options.out, options.interval
    ).awaitTermination()


def stream_risk(spark: SparkSession, options: Namespace) -> None:
    """Maintain hourly flagged and risk band counts per model from the classifier log stream."""
    log_stream = stream_files(spark, options.classifier_log, "classifier_log")
    monitors.start_risk_counts(
        log_stream, options.out, options.interval, options.threshold
    ).awaitTermination()


def stream_outcomes(spark: SparkSession, options: Namespace) -> None:
    """Maintain confusion matrix counts and cost per model from the classifier log stream."""
    log_stream = stream_files(spark, options.classifier_log, "classifier_log")
    history = _read_history(spark, options)
    monitors.start_outcomes(
        log_stream, history, options.out, options.interval, options.threshold
    ).awaitTermination()


def _parse_threshold(text: str) -> float:
    try:
        require_valid_threshold(float(text))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
    return float(text)


_OPTIONS = {
    "--history": dict(required=True, help="Parquet table of labelled transactions"),
    "--uploads": dict(required=True, help="Parquet table of transactions to score"),
    "--requests": dict(required=True, help="Parquet table of JSON requests"),
    "--payload": dict(
        required=True, help="JSON with Time, Amount and V1 to V28; absent means 0"
    ),
    "--files": dict(
        required=True, help="folder of CSV files, or Parquet table of CSV texts"
    ),
    "--classifier-log": dict(
        required=True, help="Parquet table of logged fraud probabilities"
    ),
    "--detector-log": dict(
        required=True, help="Parquet table of logged raw detector scores"
    ),
    "--bundle": dict(required=True, help="folder of a saved model bundle"),
    "--tables": dict(
        required=True, help="folder of bundle_models and the tables beside it"
    ),
    "--out": dict(
        required=True, help="folder for the job's tables; a rerun replaces them"
    ),
    "--as-table": dict(
        action="store_true", help="FILES is a Parquet table, not a folder of CSV"
    ),
    "--extra-feature": dict(
        action="append", default=[], help="a further CSV column to learn from"
    ),
    "--large": dict(
        action="store_true", help="use the variants meant for very large histories"
    ),
    "--no-reports": dict(action="store_true", help="only fit and save the bundle"),
    "--threshold": dict(
        type=_parse_threshold, default=DEFAULT_THRESHOLD, help="from 0.1 to 0.9"
    ),
    "--interval": dict(help="such as '30 seconds'; without it, catch up and stop"),
}

_COMMANDS = {
    "load-csv": (load_csv, "--files --as-table --extra-feature"),
    "validate": (validate, "--history"),
    "profile": (profile, "--history"),
    "split": (split, "--history"),
    "train": (train, "--history --large --no-reports"),
    "tune": (tune, "--history"),
    "retrain": (retrain, "--history --uploads --bundle --large"),
    "explain": (explain, "--history"),
    "import-bundle": (import_bundle, "--tables"),
    "backtest": (run_backtest, "--history"),
    "evaluate-logs": (evaluate_logs, "--classifier-log --detector-log --history"),
    "calibrate": (calibrate, "--classifier-log --history"),
    "score-csv": (score_csv, "--files --as-table --bundle --threshold"),
    "score-uploads": (score_uploads, "--uploads --bundle --threshold"),
    "export-uploads": (export_uploads, "--uploads --bundle --threshold"),
    "score-requests": (score_requests, "--requests --bundle"),
    "score-one": (score_one, "--payload --bundle --threshold"),
    "stream-verdicts": (stream_verdicts, "--requests --bundle --interval"),
    "stream-sessions": (stream_sessions, "--requests --bundle --interval"),
    "stream-csv": (stream_csv, "--files --bundle --interval"),
    "stream-risk": (stream_risk, "--classifier-log --threshold --interval"),
    "stream-outcomes": (
        stream_outcomes,
        "--classifier-log --history --threshold --interval",
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillwatch", description="Card-fraud analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in (*flags.split(), "--out"):
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, show the first rows of its summary and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        summary = options.job(
            SparkSession.getActiveSession() or build_session(), options
        )
    except TillwatchError as error:
        print(f"tillwatch: {error}", file=sys.stderr)
        return 1
    if summary is not None:
        summary.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
