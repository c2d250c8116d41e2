"""Ingest labelled CSV files into a typed, time-ordered training table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import DERIVED_FEATURES, RAW_FEATURES, quote_identifier
from tillwatch.operators.features import derive_features
from tillwatch.operators.ordering import with_row_position
from tillwatch.operators.validation import filter_invalid_rows, filter_valid_rows
from tillwatch.runtime import checkpoint
from tillwatch.sources.csv_files.headers import (
    validate_file_headers,
    filter_accepted_chunks,
)
from tillwatch.sources.csv_files.pieces import read_chunks
from tillwatch.sources.csv_files.records import parse_typed_records
from tillwatch.sources.tables import write_and_read, write_tables


def get_rejected_files(file_status_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason and missing columns."""
    reason = F.coalesce("problem", F.lit("missing columns")).alias("reason")
    return file_status_df.where("NOT accepted").select(
        "file_id", "file_name", "missing", "n_records", reason
    )


def select_bad_records(invalid_df: DataFrame) -> DataFrame:
    """Select the file ID, record number, rejection reason and raw text of invalid records."""
    reason = F.when(F.col("well_formed"), F.col("reason")).otherwise(
        "wrong number of fields"
    )
    return invalid_df.select("file_id", "row_no", reason.alias("reason"), "record")


def load_training_files(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Write ``training_rows``, ``refused_files`` and ``bad_records``; return ``training_rows``.

    ``source`` is a DataFrame of CSV file contents or a directory of CSV files. ``row_pos`` numbers
    the valid records in time order. Columns in ``extra_features`` are required and retained; other
    extra columns are dropped. A rerun overwrites all three tables.
    """
    chunks_df = read_chunks(spark, source)
    measure_cols = [*RAW_FEATURES, *extra_features]
    required_cols = [*measure_cols, "is_fraud"]
    records_df = checkpoint(
        parse_typed_records(
            filter_accepted_chunks(chunks_df, required_cols), required_cols
        ).drop("threshold", "supplied")
    )
    write_tables(
        output_dir,
        {
            "refused_files": get_rejected_files(
                validate_file_headers(chunks_df, required_cols)
            ),
            "bad_records": select_bad_records(filter_invalid_rows(records_df)),
        },
    )
    ordered_df = with_row_position(
        filter_valid_rows(records_df).drop("record"), ["time_sec", "file_id", "row_no"]
    )
    training_df = derive_features(ordered_df).selectExpr(
        "file_id",
        "row_no",
        "row_pos",
        *map(quote_identifier, measure_cols),
        "int(is_fraud) AS is_fraud",
        *DERIVED_FEATURES,
    )
    return write_and_read(training_df, f"{output_dir}/training_rows")
