"""Calibrate scores to probabilities that match observed fraud rates, using isotonic regression.

Models fitted on balanced classes overestimate the probability of fraud. A calibration *mapping*
corrects this with one piecewise linear function per model. Its segments cover the whole score range
and interpolate from ``from_value`` at ``from_score`` to ``to_value`` at ``to_score``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ratio_or_zero
from tillwatch.operators.curves import ScoreChunks
from tillwatch.operators.lookup import LookupTable
from tillwatch.runtime import checkpoint, ship_package

_POOLS = "model string, chunk int, low double, high double, frauds long, n_rows long"
_MAPPING = "model string, from_score double, to_score double, from_value double, to_value double"
_FAN_IN = 32


def fit_isotonic_mapping(scores_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression of ``is_fraud`` on ``score`` for each ``model``.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. It is
    therefore run within each chunk of the score range first, and then on progressively larger
    groups of adjacent chunks.
    """
    ship_package(scores_df.sparkSession)
    counts_df = checkpoint(
        scores_df.groupBy("model", "score").agg(
            F.expr("count_if(is_fraud = 1) AS frauds"), F.expr("count(*) AS n_rows")
        )
    )
    chunks = ScoreChunks.of(counts_df)
    pools_df = chunks.assign(counts_df, "score", "chunk").selectExpr(
        "model", "chunk", "score AS low", "score AS high", "frauds", "n_rows"
    )
    n_chunks = chunks.count
    while n_chunks > 1:
        pools_df = pools_df.groupBy("model", "chunk").applyInArrow(
            _pool_adjacent_violators, _POOLS
        )
        pools_df = pools_df.withColumn("chunk", F.expr(f"int(chunk div {_FAN_IN})"))
        n_chunks = -(-n_chunks // _FAN_IN)
    return pools_df.groupBy("model").applyInArrow(
        _build_interpolation_segments, _MAPPING
    )


def calibrate(scores_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column to the finite scores of the models in a stored mapping."""
    chunks = ScoreChunks.of(mapping_df.select(F.col("from_score").alias("score")))
    chunk_ranges_df = chunks.assign(
        chunks.assign(mapping_df, "to_score", "first"), "from_score", "last"
    )
    chunk_segments_df = chunk_ranges_df.select(
        *mapping_df.columns, F.expr("explode(sequence(first, last)) AS chunk")
    )

    # Halve the scores before subtracting so that very large values do not overflow.
    fraction = ratio_or_zero(
        *(
            F.expr(f"{col_name} / 2 - from_score / 2")
            for col_name in ("score", "to_score")
        )
    )
    value_delta = F.col("to_value") - F.col("from_value")
    calibrated = F.least(
        F.col("from_value") + F.when(value_delta > 0, fraction * value_delta),
        F.col("to_value"),
    )
    return (
        LookupTable(chunk_segments_df, ["model", "chunk"])
        .attach(chunks.assign(scores_df, "score", "chunk"), spread_by="txn_id")
        .where("from_score <= score AND score < to_score")
        .select(*scores_df.columns, calibrated.alias("calibrated"))
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent score ranges until their fraud rates are strictly increasing."""
    columns = ["low", "high", "frauds", "n_rows"]
    stack = []
    for low, high, frauds, n_rows in zip(
        *pools.sort_by("low").select(columns).to_pydict().values()
    ):
        while stack and stack[-1][2] * n_rows >= frauds * stack[-1][3]:
            low, _, prev_frauds, prev_rows = stack.pop()
            frauds = frauds + prev_frauds
            n_rows = n_rows + prev_rows
        stack.append((low, high, frauds, n_rows))
    group_keys = {name: pools[name][: len(stack)] for name in ("model", "chunk")}
    return pa.table({**group_keys, **dict(zip(columns, zip(*stack)))})


def _build_interpolation_segments(pools: pa.Table) -> pa.Table:
    """Build segments that are constant within pools and beyond both ends, and linear in between."""
    pools = _pool_adjacent_violators(pools)
    knots = np.r_[
        -np.inf, np.column_stack([pools["low"], pools["high"]]).ravel(), np.inf
    ]
    values = np.pad(np.divide(pools["frauds"], pools["n_rows"]).repeat(2), 1, "edge")
    segments = {
        "model": pa.repeat(pools["model"][0], len(knots) - 1),
        "from_score": knots[:-1],
        "to_score": knots[1:],
        "from_value": values[:-1],
        "to_value": values[1:],
    }
    return pa.table(segments).filter(knots[:-1] < knots[1:])
