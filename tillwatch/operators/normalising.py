"""Normalise raw detector outputs, each on its own scale, to anomaly scores from 0 to 1."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import quote_identifier
from tillwatch.functions.numeric import finite_or_null
from tillwatch.functions.verdicts import anomaly_score, fitted_anomaly_score
from tillwatch.operators.lookup import LookupTable

Range = tuple[float | None, float | None]


def _finite_range_aggregate(column: str) -> Column:
    finite = finite_or_null(F.col(column))
    return F.struct(F.min(finite).alias("low"), F.max(finite).alias("high")).alias(
        column
    )


def compute_finite_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Return the minimum and maximum finite value of each column."""
    if not columns:
        return {}
    return dict(
        zip(columns, map(tuple, df.agg(*map(_finite_range_aggregate, columns)).first()))
    )


def _rescale(
    df: DataFrame, ranges: Mapping[str, Range], scale_fn: Callable[..., Column]
) -> DataFrame:
    return df.withColumns(
        {
            column: scale_fn(
                F.col(column), *(F.lit(bound).cast("double") for bound in bounds)
            )
            for column, bounds in ranges.items()
        }
    )


def normalise_globally(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalise each column over all rows as one batch. ``df`` is read twice."""
    return _rescale(df, compute_finite_ranges(df, columns), anomaly_score)


def normalise_by_ranges(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Normalise each column by a previously fitted range, so rows are scored independently."""
    return _rescale(df, ranges, fitted_anomaly_score)


def normalise_per_batch(
    df: DataFrame, columns: Sequence[str], batch_keys: Sequence[str], row_key: str
) -> DataFrame:
    """Normalise each column within each ``batch_keys`` group. ``df`` is read twice.

    The ranges are aggregated and joined back, as a window would send a large batch to one task.
    """
    ranges_df = df.groupBy(*batch_keys).agg(
        F.struct(*map(_finite_range_aggregate, columns)).alias("_ranges")
    )
    bounds = F.col("_ranges")
    return (
        LookupTable(ranges_df, batch_keys)
        .attach(df, spread_by=row_key)
        .withColumns(
            {c: anomaly_score(F.col(c), bounds[c].low, bounds[c].high) for c in columns}
        )
        .select(*map(quote_identifier, df.columns))
    )


def normalise_by_validation(log_df: DataFrame) -> DataFrame:
    """Score the test ``split`` of a detector log by each model's range on the validation split."""
    raw_score = F.col("raw_score")
    raw_min = F.col("raw_min")
    raw_max = F.col("raw_max")
    ranges_df = (
        log_df.where("split = 'validation'")
        .groupBy("model")
        .agg(F.min(raw_score).alias("raw_min"), F.max(raw_score).alias("raw_max"))
    )
    test_df = LookupTable(ranges_df, ["model"]).attach(
        log_df.where("split = 'test'"), spread_by="txn_id"
    )
    return test_df.select(
        "txn_id",
        "model",
        raw_min,
        raw_max,
        fitted_anomaly_score(raw_score, raw_min, raw_max).alias("score"),
        (~raw_score.between(raw_min, raw_max)).alias("out_of_range"),
    )
