"""Score uploads, files and requests with the stored model bundle, and save and load that bundle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import CLASSIFIERS, DETECTORS, SCORE_NAMES
from tillwatch.operators.scaling import compute_feature_drift
from tillwatch.plans import scoring
from tillwatch.runtime import new_work_dir
from tillwatch.sources.bundle_tables import read_bundle_tables, read_scaler_table
from tillwatch.sources.bundles import list_artifacts, read_bundle, write_bundle
from tillwatch.sources.tables import read_table


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``upload_txns`` table."""
    return read_table(spark, data_dir, "upload_txns")


def _score_with_stored_bundle(
    spark: SparkSession, data_dir: str, model_names: Sequence[str]
) -> DataFrame:
    bundle = read_bundle_tables(spark, data_dir, model_names)
    vectors_df = scoring.build_upload_vectors(read_uploads(spark, data_dir), bundle)
    return bundle.outputs(vectors_df).select("txn_id", "upload_id", *model_names)


def stored_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four stored classifiers' fraud probabilities for each uploaded transaction."""
    return _score_with_stored_bundle(spark, data_dir, CLASSIFIERS)


def stored_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stored detectors' raw anomaly scores for each uploaded transaction."""
    return _score_with_stored_bundle(spark, data_dir, DETECTORS)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return eight rounded scores and a prediction for each uploaded transaction."""
    predictions_df = scoring.write_upload_predictions(
        read_uploads(spark, data_dir),
        read_bundle_tables(spark, data_dir),
        new_work_dir(spark, "scoring"),
    )
    return predictions_df.select(
        "txn_id", "upload_id", "amount", "memo", *SCORE_NAMES, "prediction"
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored uploads as CSV and return the rows read back from the files."""
    return scoring.export_upload_predictions(
        read_uploads(spark, data_dir),
        read_bundle_tables(spark, data_dir),
        new_work_dir(spark, "export"),
    )


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score the uploaded CSV files, then write each one out with its predictions."""
    return scoring.write_file_predictions(
        spark,
        read_table(spark, data_dir, "csv_files"),
        read_bundle_tables(spark, data_dir),
        new_work_dir(spark, "files"),
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a prediction and per-model scores and risk bands for each valid request."""
    return scoring.write_scorecards(
        read_table(spark, data_dir, "score_requests"),
        read_bundle_tables(spark, data_dir),
        new_work_dir(spark, "scorecards"),
    )


def evaluate_stored_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored models and their ensemble on the labelled uploads."""
    uploads_df = read_uploads(spark, data_dir).drop("memo", "received_at")
    return scoring.evaluate_on_uploads(uploads_df, read_bundle_tables(spark, data_dir))


def upload_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in the uploads relative to the stored bundle's training data."""
    scaler = read_scaler_table(spark, data_dir)
    vectors_df = scaler.scorable(
        read_uploads(spark, data_dir).dropDuplicates(["txn_id"])
    )
    with_date_df = vectors_df.withColumn(
        "received_on", F.col("received_at").cast("date")
    )
    return compute_feature_drift(with_date_df, scaler.features, "received_on")


def _save_bundle_copy(spark: SparkSession, data_dir: str) -> str:
    bundle_dir = new_work_dir(spark, "bundle")
    write_bundle(spark, read_bundle_tables(spark, data_dir), bundle_dir)
    return bundle_dir


def save_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored bundle as nine artifacts and list the contents of the output directory."""
    return list_artifacts(spark, _save_bundle_copy(spark, data_dir))


def load_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a saved copy of the bundle and summarise each model's outputs on the uploads."""
    bundle = read_bundle(
        spark, _save_bundle_copy(spark, data_dir), CLASSIFIERS + DETECTORS
    )
    summary_structs = (
        F.struct(
            F.lit(member.name).alias("model"),
            F.lit(member.model_no).alias("model_no"),
            F.lit(member.kind).alias("model_kind"),
            F.count("*").alias("n_scored"),
            F.min(member.name).alias("min_output"),
            F.avg(member.name).alias("mean_output"),
            F.max(member.name).alias("max_output"),
        )
        for member in bundle.members
    )
    outputs_df = bundle.outputs(
        scoring.build_upload_vectors(read_uploads(spark, data_dir), bundle)
    )
    return outputs_df.agg(F.array(*summary_structs).alias("summaries")).select(
        F.inline("summaries")
    )
