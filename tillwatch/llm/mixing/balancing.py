"""Entropy balancing (Hainmueller 2012) of sampling rates under a word count target per source.

Among all rates between 0 and the copy limit that meet each source's target, those closest to 1 in
relative entropy are ``min(exp(tilt * size), limit)``, with one tilt parameter per source. They
affect as few documents as possible, so most up- or downsampling applies to long documents. The
tilts minimise the convex dual, whose gradient is each source's expected word count minus its target
and whose Hessian is diagonal.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import ConvergenceError
from tillwatch.llm.mixing.targets import SourceJoiner
from tillwatch.runtime import checkpoint

_MAX_ITERATIONS = 200
_TOLERATED_WORDS, _TOLERATED_SHARE = 0.05, 1e-6


def expected_copies(max_copies: int) -> Column:
    """Return a document's expected copy count, given its ``size`` and its source's ``tilt``."""
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def solve_tilts(
    histogram: DataFrame, sources: DataFrame, per_source: SourceJoiner, max_copies: int
) -> DataFrame:
    """Solve the dual by Newton's method; return ``source_size``, ``target``, ``tilt`` per source.

    Each iteration aggregates the gradient and Hessian over ``histogram``, which holds ``n_docs``
    per source and size. Falls back to bisection when a step would leave the root's bracket.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    words = F.col("words")
    growth = F.coalesce(F.try_divide(target, "source_size"), F.lit(1.0))
    log_growth = F.log(F.greatest(growth, F.lit(1e-300)))
    max_tilt = math.log(max_copies) + 1
    state_df = sources.select(
        "source_key",
        "source_size",
        "target",
        F.when(growth >= max_copies, max_tilt)
        .when(growth == 0, log_growth)
        .otherwise(log_growth * F.col("n_docs") / F.greatest("source_size", "n_docs"))
        .alias("tilt"),
        F.least(log_growth, F.lit(0.0)).alias("low"),
        F.when(growth > 1, max_tilt).otherwise(0.0).alias("high"),
    )

    expected_words = expected_copies(max_copies) * F.col("size") * F.col("n_docs")
    slope = F.when(
        expected_copies(max_copies) < max_copies, expected_words * F.col("size")
    )
    is_converged = F.abs(words - target) <= _TOLERATED_WORDS + _TOLERATED_SHARE * target
    low = F.when(words < target, tilt).otherwise(F.col("low"))
    high = F.when(words > target, tilt).otherwise(F.col("high"))
    # Take Newton steps on the log of the expected word count, which is nearly linear in the tilt.
    newton = tilt + F.log(F.try_divide(target, words)) * F.try_divide(words, "hessian")
    next_tilt = F.when(is_converged, tilt).when(
        (low < newton) & (newton < high), newton
    )

    for _ in range(_MAX_ITERATIONS):
        totals_df = checkpoint(
            per_source.attach(histogram, state_df, "size")
            .groupBy(state_df.columns)
            .agg(
                _fixed_point_sum(expected_words).alias("words"),
                _fixed_point_sum(slope).alias("hessian"),
            )
        )
        if totals_df.where(~is_converged).isEmpty():
            return totals_df.select("source_key", "source_size", "target", "tilt")
        state_df = totals_df.withColumns(
            {"tilt": next_tilt.otherwise((low + high) / 2), "low": low, "high": high}
        ).select(state_df.columns)
    raise ConvergenceError(
        f"The mix was not balanced after {_MAX_ITERATIONS} iterations."
    )


def _fixed_point_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")
