"""Optimisation barriers that stop Catalyst from duplicating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a projected expression into each term of a filter, which would
    reparse a record for every field tested. Filters on a generator's output cannot be pushed down,
    so the value is wrapped in a one-element array and exploded.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def exclude_matching_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false or null, the complement of ``df.where``.

    A negated conjunction is a single predicate over many columns. Constraint propagation would
    duplicate it for every combination of those columns' downstream aliases, so it is evaluated
    through :func:`with_column_evaluated_once`.
    """
    return (
        with_column_evaluated_once(df, "_kept", condition)
        .where("_kept IS NOT TRUE")
        .drop("_kept")
    )
