"""Parse CSV records into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import DERIVED_FEATURES, external_name, quote_identifier
from tillwatch.functions.numeric import finite_or_null, string_array
from tillwatch.operators.features import FEATURE_DERIVATIONS
from tillwatch.operators.fences import with_column_evaluated_once
from tillwatch.sources.csv_files.headers import filter_accepted_chunks, with_header
from tillwatch.sources.csv_files.text import (
    is_number,
    is_plain_numeric_record,
    split_fields,
)


def parse_typed_records(pieces: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, with ``columns`` resolved by CSV name and cast to double.

    A value is null if its column is missing or its text is not a finite decimal number. All values
    are null unless the record is ``well_formed``, i.e. has as many fields as the header. ``record``
    holds the raw text, and ``supplied`` lists the derived features that the file already provides.
    """

    def parse_number_at(position: Column) -> Column:
        field = F.get("fields", position - 1)
        is_parseable = F.col("well_formed") & (F.col("is_plain") | is_number(field))
        return F.when(is_parseable, field.try_cast("double"))

    csv_names = string_array(map(external_name, columns))
    positions = F.transform(
        csv_names, lambda name: F.array_position("header", name).cast("int")
    )
    layout = F.struct(
        F.size("header").alias("n_fields"),
        positions.alias("positions"),
        F.array_intersect(string_array(DERIVED_FEATURES), "header").alias("supplied"),
    )
    records_df = with_column_evaluated_once(
        with_header(pieces), "layout", layout
    ).selectExpr(
        "file_id",
        "file_name",
        "threshold",
        "first_row_no",
        "layout",
        "posexplode(records) AS (offset, record)",
    )
    records_df = with_column_evaluated_once(
        records_df, "fields", split_fields(F.col("record"))
    )
    records_df = with_column_evaluated_once(
        records_df, "is_plain", is_plain_numeric_record(F.col("record"))
    )
    records_df = records_df.withColumn(
        "well_formed", F.expr("size(fields) = layout.n_fields")
    )
    numbers = F.transform(
        F.transform("layout.positions", parse_number_at), finite_or_null
    )
    return with_column_evaluated_once(records_df, "numbers", numbers).selectExpr(
        "file_id",
        "first_row_no + offset AS row_no",
        "well_formed",
        *(
            f"numbers[{i}] AS {quote_identifier(column)}"
            for i, column in enumerate(columns)
        ),
        "file_name",
        "threshold",
        "record",
        "layout.supplied",
    )


def parse_feature_records(pieces: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply :func:`parse_typed_records` to the files that provide or can derive all ``features``.

    If a file has its own column for a derived feature, that column is used as is, including nulls.
    The feature is computed only for files without the column.
    """
    source_columns = [source for source, _ in FEATURE_DERIVATIONS.values()]
    columns = list(dict.fromkeys([*features, *DERIVED_FEATURES, *source_columns]))
    derived_columns = {
        name: F.when(F.array_contains("supplied", name), F.col(name)).otherwise(
            derive(F.col(source))
        )
        for name, (source, derive) in FEATURE_DERIVATIONS.items()
    }
    records_df = parse_typed_records(filter_accepted_chunks(pieces, features), columns)
    return records_df.withColumns(derived_columns).drop(*source_columns)
