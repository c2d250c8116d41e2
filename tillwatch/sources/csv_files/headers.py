"""Parse CSV headers and validate them against the required columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import DERIVED_FEATURES, external_name
from tillwatch.functions.numeric import string_array
from tillwatch.operators.features import FEATURE_DERIVATIONS
from tillwatch.operators.fences import with_column_evaluated_once
from tillwatch.sources.csv_files.text import split_fields


def with_header(pieces: DataFrame) -> DataFrame:
    """Add ``header``, an array of the file's column names, which is empty for an empty file."""
    column_names = F.coalesce(split_fields(F.col("header_line")), F.array())
    return with_column_evaluated_once(pieces, "header", column_names)


def get_file_headers(pieces: DataFrame) -> DataFrame:
    """Return one row per file, with its column names in ``header``."""
    return with_header(pieces.where("first_row_no = 1").drop("first_row_no", "records"))


def missing_header_columns(columns: Sequence[str]) -> Column:
    """Return the CSV names of the ``columns`` that are neither in ``header`` nor derivable."""
    header = F.col("header")
    derivable_names = (
        F.when(F.array_contains(header, external_name(source)), name)
        for name, (source, _) in FEATURE_DERIVATIONS.items()
    )
    required_names = string_array(map(external_name, columns))
    return F.array_except(required_names, F.concat(header, F.array(*derivable_names)))


def validate_file_headers(pieces: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return one row per file listing its missing columns; it is ``accepted`` if there are none."""
    missing_columns = F.col("absent")
    return (
        get_file_headers(pieces)
        .withColumn("absent", missing_header_columns(required))
        .withColumns(
            {
                "accepted": F.size(missing_columns) == 0,
                "n_missing": F.size(missing_columns),
                "missing": F.array_join(missing_columns, ","),
                "has_label": F.array_contains("header", external_name("is_fraud")),
            }
        )
        .drop("header", "absent")
    )


def filter_accepted_chunks(pieces: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep only the chunks of files that :func:`validate_file_headers` accepts."""
    return (
        with_header(pieces)
        .where(F.size(missing_header_columns(required)) == 0)
        .drop("header")
    )


def get_header_features(pieces: DataFrame) -> DataFrame:
    """Return each file's ordered training features, treating any extra column as a feature.

    Files missing the time, amount or label column cannot be used for training and yield no rows.
    """
    non_feature_names = string_array(
        map(external_name, ("time_sec", "amount", "is_fraud"))
    )
    features = F.array_except(
        F.concat("header", string_array(DERIVED_FEATURES)), non_feature_names
    )
    return (
        get_file_headers(pieces)
        .where(F.size(F.array_except(non_feature_names, "header")) == 0)
        .select("file_id", F.posexplode(features).alias("feature_no", "feature"))
    )
