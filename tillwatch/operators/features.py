"""Derive and select model input features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import DERIVED_FEATURES
from tillwatch.errors import MissingColumnsError
from tillwatch.functions.features import log_amount, time_hour
from tillwatch.operators.validation import get_measure_columns

# Maps each derived feature to its source column and transform function.
FEATURE_DERIVATIONS = {
    "log_amount": ("amount", log_amount),
    "time_hour": ("time_sec", time_hour),
}


def derive_features(df: DataFrame) -> DataFrame:
    """Compute ``log_amount`` and ``time_hour`` for training, overwriting any supplied values."""
    return df.withColumns(
        {
            name: transform(F.col(source_col))
            for name, (source_col, transform) in FEATURE_DERIVATIONS.items()
        }
    )


def _build_feature_expressions(columns: Sequence[str]) -> dict[str, Column]:
    expressions = {}
    for name, (source_col, transform) in FEATURE_DERIVATIONS.items():
        if source_col in columns:
            derived = transform(F.col(source_col))
            expressions[name] = (
                F.coalesce(name, derived) if name in columns else derived
            )
    return expressions


def fill_derived_features(df: DataFrame) -> DataFrame:
    """Fill in missing ``log_amount`` and ``time_hour`` for scoring, keeping any supplied values."""
    return df.withColumns(_build_feature_expressions(df.columns))


def resolve_feature_columns(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with derived features in new columns, and the column name for each feature.

    Raises a single ``MissingColumnsError`` listing all features neither present nor derivable.
    """
    columns = df.columns
    expressions = _build_feature_expressions(columns)
    if missing := [
        name for name in features if name not in columns and name not in expressions
    ]:
        raise MissingColumnsError(missing)
    resolved_df = df.withColumns(
        {f"_{name}": expression for name, expression in expressions.items()}
    )
    return resolved_df, [
        f"_{name}" if name in expressions else name for name in features
    ]


def get_training_features(history_df: DataFrame) -> list[str]:
    """Return the training feature names in schema order, including any extra numeric columns.

    ``time_sec`` and ``amount`` are used only through the two features derived from them.
    """
    eligible_cols = {*get_measure_columns(history_df), *DERIVED_FEATURES} - {
        "time_sec",
        "amount",
    }
    return [
        name
        for name in dict.fromkeys([*history_df.columns, *DERIVED_FEATURES])
        if name in eligible_cols
    ]
