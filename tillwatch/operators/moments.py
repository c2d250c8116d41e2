"""Compute summary statistics for many columns in a single scan."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_feature_moments(
    df: DataFrame, feature_array: Column, *keys: str
) -> DataFrame:
    """Compute summary statistics per ``keys`` and ``feature_no`` for an array of finite values.

    Returns ``n_rows``, ``mean``, the population standard deviation ``std``, ``min`` and ``max``.
    Constant features get their exact mean and a ``std`` of 0, free of floating-point error.
    """
    metrics = ("mean", "variance", "min", "max")
    summary = Summarizer.metrics("count", *metrics).summary(
        array_to_vector(feature_array)
    )
    feature_stats = F.arrays_zip(
        *(vector_to_array(F.col(f"summary.{m}")).alias(m) for m in metrics)
    )
    # Group by a constant so that empty input yields no rows; a global aggregation would fail.
    return (
        df.groupBy(*keys, F.lit(True))
        .agg(summary.alias("summary"))
        .select(
            *keys, F.col("summary.count").alias("n_rows"), F.posexplode(feature_stats)
        )
        .selectExpr(
            *keys,
            "pos AS feature_no",
            "n_rows",
            "if(col.min = col.max, col.min, col.mean) AS mean",
            "if(col.min = col.max, 0, sqrt(col.variance * (n_rows - 1) / n_rows)) AS std",
            "col.min",
            "col.max",
        )
    )
