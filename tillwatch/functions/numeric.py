"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.columns import quote_identifier


def double_literal_sql(value: float) -> str:
    """Return an exact SQL double literal; a bare ``0.7`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < float("inf")


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where all of the given columns are finite."""
    return F.expr(
        " AND ".join(
            f"abs({quote_identifier(column)}) < double('inf')" for column in columns
        )
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into a single ``array<double>``."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(column)})' for column in columns)})"
    )


def string_array(names: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal from one or more names."""
    escaped = (name.replace("\\", "\\\\").replace("'", "\\'") for name in names)
    return F.expr("array('" + "', '".join(escaped) + "')")


def name_at(names: Iterable[str], index: Column | str) -> Column:
    """Return the name at a zero-based index."""
    return F.get(string_array(names), index)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def round_score(value: Column | str) -> Column:
    """Round half to even at four decimal places, using floating-point arithmetic.

    ``round`` and ``bround`` convert to decimal and break some ties differently.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value * 10000.0) / 10000.0


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def uniform_bin_edge(
    index: Column, low: Column, high: Column, n_bins: Column | int
) -> Column:
    """Return edge ``index`` of equal-width bins over ``[low, high]``; the last edge is ``high``."""
    return F.when(index == n_bins, high).otherwise(
        low + index * ((high - low) / n_bins)
    )


def uniform_bin_index(
    value: Column, low: Column, high: Column, n_bins: Column | int
) -> Column:
    """Return the bin index of a value in ``[low, high]``. Only the last bin is right-inclusive.

    Floating-point division can be off by one bin for a value on an edge, so the estimated index
    is checked against the actual edges.
    """
    width = (high - low) / n_bins
    estimate = F.least(F.try_divide(value - low, width), F.lit(n_bins - 1.0)).cast(
        "int"
    )
    return (
        F.when(value < low + estimate * width, F.greatest(estimate - 1, F.lit(0)))
        .when(
            value >= low + (estimate + 1) * width,
            F.least(estimate + 1, F.lit(n_bins - 1)),
        )
        .otherwise(estimate)
    )
