"""Ingest and validate incoming data: CSV files, JSON requests and uploaded rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import DERIVED_FEATURES, RAW_FEATURES, external_name
from tillwatch.functions.numeric import string_array
from tillwatch.operators.copies import deduplicate_and_repartition
from tillwatch.operators.features import fill_derived_features
from tillwatch.plans.intake import load_training_files
from tillwatch.runtime import new_work_dir
from tillwatch.sources.bundle_tables import read_scaler_table
from tillwatch.sources.csv_files.headers import (
    validate_file_headers,
    get_header_features,
)
from tillwatch.sources.csv_files.pieces import read_chunks_from_table
from tillwatch.sources.csv_files.records import parse_typed_records
from tillwatch.sources.requests import REQUEST_VALUE_COLUMNS, parse_requests
from tillwatch.sources.tables import read_table


def _read_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_chunks_from_table(read_table(spark, data_dir, "csv_files"))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files into typed records, mapping columns by header name."""
    return parse_typed_records(
        _read_csv_chunks(spark, data_dir), [*RAW_FEATURES, "is_fraud"]
    ).selectExpr(
        "file_id", "row_no", "well_formed", *RAW_FEATURES, "is_fraud AS class_value"
    )


def load_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid labelled records from all CSV files into one time-ordered training table."""
    files_df = read_table(spark, data_dir, "csv_files")
    return load_training_files(spark, files_df, new_work_dir(spark, "intake"))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered features from each training file's header, with their index in the bundle."""
    bundle_features = string_array(
        map(external_name, read_scaler_table(spark, data_dir).features)
    )
    position = F.nullifzero(F.array_position(bundle_features, F.col("feature"))).cast(
        "int"
    )
    return get_header_features(_read_csv_chunks(spark, data_dir)).withColumn(
        "bundle_feature_no", position - 1
    )


def require_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file provides every feature of the stored bundle and list any missing ones."""
    header_checks_df = validate_file_headers(
        _read_csv_chunks(spark, data_dir), read_scaler_table(spark, data_dir).features
    )
    return header_checks_df.select(
        "file_id", "accepted", "n_missing", "missing", "has_label", "n_records"
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse single-transaction requests, returning status and, if valid, values."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return parse_requests(
        deduplicate_and_repartition(requests_df, "request_id")
    ).selectExpr(
        "request_id", "session_id", "status", "threshold", *REQUEST_VALUE_COLUMNS
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the two derived features for each uploaded row and flag those the sender supplied."""
    supplied_flags = {
        f"{name}_supplied": F.col(name).isNotNull() for name in DERIVED_FEATURES
    }
    filled_df = fill_derived_features(
        read_table(spark, data_dir, "upload_txns").withColumns(supplied_flags)
    )
    return filled_df.select(
        "txn_id", "upload_id", *DERIVED_FEATURES, *supplied_flags
    ).dropDuplicates(["txn_id"])
