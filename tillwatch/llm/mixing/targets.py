"""Compute target word counts per source. Sources stay in a DataFrame, so their number is unbounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.tables import skew_join
from tillwatch.operators.lookup import BROADCAST_ROWS
from tillwatch.operators.ordering import with_row_position


def source_key(source: Column | str) -> Column:
    """Return a non-null join key that sorts sources by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("a"), source), F.lit("b"))


class SourceJoiner:
    """Joins per-source lookup tables to a DataFrame, broadcasting them if there are few sources."""

    def __init__(self, n_sources: int):
        self._are_few = n_sources <= BROADCAST_ROWS

    def attach(self, df: DataFrame, lookup_df: DataFrame, spread_by: str) -> DataFrame:
        """Inner join on ``source_key``, using ``spread_by`` to salt the rows of skewed sources."""
        if self._are_few:
            return df.join(F.broadcast(lookup_df), "source_key")
        return skew_join(df, lookup_df, ["source_key"], spread_by)


def cycling_weights(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_position(
        docs.select("source").distinct(), [source_key("source")], "position"
    )
    weight_index = (F.col("position") % len(weights)).cast("int")
    return sources.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def with_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add a ``target`` column that allocates the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_copies`` times its source's size. The excess is redistributed
    among uncapped sources until none exceeds its cap; any remainder is left unallocated.
    """
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") - F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = remaining_words / uncapped_weight
