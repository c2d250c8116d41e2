"""Validate labelled transaction history for training and report errors for invalid rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwatch.columns import DERIVED_FEATURES, RAW_FEATURES
from tillwatch.errors import MissingColumnsError
from tillwatch.functions.numeric import all_finite, double_array, is_finite, name_at
from tillwatch.operators.fences import exclude_matching_rows

# Identifier, ordering and label columns, which are never used as features.
NON_FEATURE_COLUMNS = (
    "txn_id",
    "batch_id",
    "upload_id",
    "file_id",
    "row_no",
    "row_pos",
    "is_fraud",
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a single ``MissingColumnsError`` listing all missing columns, if there are any."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise MissingColumnsError(missing)


def require_history_columns(history_df: DataFrame) -> None:
    """Raise ``MissingColumnsError`` unless the ID, raw feature and label columns are present."""
    require_columns(history_df, ["txn_id", *RAW_FEATURES, "is_fraud"])


def get_measure_columns(history_df: DataFrame) -> list[str]:
    """Return the raw feature columns and any extra numeric columns, in schema order."""
    require_columns(history_df, [*RAW_FEATURES, "is_fraud"])
    return [
        field.name
        for field in history_df.schema
        if field.name in RAW_FEATURES
        or (
            isinstance(field.dataType, NumericType)
            and field.name not in NON_FEATURE_COLUMNS + DERIVED_FEATURES
        )
    ]


def _is_valid_row(history_df: DataFrame) -> Column:
    return all_finite(get_measure_columns(history_df)) & F.expr(
        "amount > -1 AND is_fraud IN (0, 1)"
    )


def filter_valid_rows(history_df: DataFrame) -> DataFrame:
    """Return rows with finite measures, an amount above -1 and a label of 0 or 1."""
    return history_df.where(_is_valid_row(history_df))


def build_validation_errors(
    columns: Sequence[str],
    values: Column,
    in_range: Callable[[Column, Column], Column] | None = None,
) -> Column:
    """Build an array of ``(column_name, problem)`` structs, one per invalid element of ``values``.

    ``problem`` is ``missing``, ``not_finite`` or, when ``in_range(name, value)`` is false,
    ``out_of_range``.
    """

    def validate_value(value: Column, index: Column) -> Column:
        name = name_at(columns, index)
        error_type = F.when(value.isNull(), "missing").when(
            ~is_finite(value), "not_finite"
        )
        if in_range:
            error_type = error_type.when(~in_range(name, value), "out_of_range")
        return F.struct(name.alias("column_name"), error_type.alias("problem"))

    return F.filter(
        F.transform(values, validate_value), lambda result: result.problem.isNotNull()
    )


def reason(errors: Column) -> Column:
    """Format :func:`build_validation_errors` output, e.g. ``v3: missing; amount: not_finite``."""
    messages = F.transform(
        errors, lambda error: F.concat_ws(": ", error.column_name, error.problem)
    )
    return F.array_join(messages, "; ")


def _in_training_range(name: Column, value: Column) -> Column:
    return F.when(name == "amount", value > -1).when(
        name == "is_fraud", value.isin(0, 1)
    )


def filter_invalid_rows(history_df: DataFrame) -> DataFrame:
    """Return the rows :func:`filter_valid_rows` rejects, with ``problems`` and ``reason`` added."""
    checked_cols = [*get_measure_columns(history_df), "is_fraud"]
    return (
        exclude_matching_rows(history_df, _is_valid_row(history_df))
        .withColumn(
            "problems",
            build_validation_errors(
                checked_cols, double_array(checked_cols), _in_training_range
            ),
        )
        .withColumn("reason", reason(F.col("problems")))
    )
