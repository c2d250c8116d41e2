"""Split transactions chronologically, so models are evaluated on data later than they train on."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import SPLITS
from tillwatch.functions.numeric import name_at
from tillwatch.operators.ordering import (
    select_keys_at_ranks,
    sorts_before,
    with_row_position,
)
from tillwatch.runtime import checkpoint, create_local_dataframe

TIME_ORDER_COLUMNS = ("time_sec", "txn_id")

# Cumulative row fractions at which the train and validation splits end.
TRAIN_END_FRACTION = 0.70
VALIDATION_END_FRACTION = 0.85


def compute_split_boundaries(n_rows: int) -> list[int]:
    """Return the positions of the first validation row and the first test row."""
    return [
        int(n_rows * fraction)
        for fraction in (TRAIN_END_FRACTION, VALIDATION_END_FRACTION)
    ]


def with_time_position(df: DataFrame, output_column: str = "row_pos") -> DataFrame:
    """Number all rows from 0 in time order. Rows with a null or NaN time come last."""
    time_or_null = F.nanvl("time_sec", F.lit(None))
    return with_row_position(
        df, [time_or_null.asc_nulls_last(), "txn_id"], output_column
    )


def with_position_and_split(valid_df: DataFrame) -> DataFrame:
    """Add ``row_pos`` and ``split``. :func:`split_by_time` is cheaper if only the split matters."""
    numbered_df = with_time_position(valid_df)
    train_end, validation_end = compute_split_boundaries(numbered_df.count())
    position = F.col("row_pos")
    split_idx = (
        F.when(position < train_end, 0).when(position < validation_end, 1).otherwise(2)
    )
    return numbered_df.withColumn("split", name_at(SPLITS, split_idx))


def materialise_timeline(valid_df: DataFrame) -> DataFrame:
    """Checkpoint the id, time, amount and label of each row.

    Validating a row reads all of its columns. Consumers that need only these four can read this
    narrow table instead of rescanning the history.
    """
    return checkpoint(valid_df.select("txn_id", "time_sec", "amount", "is_fraud"))


@dataclass(frozen=True)
class Periods:
    """Consecutive time periods. ``starts`` holds the first key of every period after the first."""

    starts: tuple[tuple[float, int], ...]

    @classmethod
    def cut(
        cls, timeline_df: DataFrame, boundaries_fn: Callable[[int], list[int]]
    ) -> "Periods":
        """Split at the positions ``boundaries_fn(n_rows)``, using selection to avoid a shuffle."""
        keys_df = timeline_df.select(*TIME_ORDER_COLUMNS)
        n_rows = keys_df.count()
        positions = boundaries_fn(n_rows)
        starts = select_keys_at_ranks(
            keys_df, n_rows, [pos for pos in positions if pos < n_rows]
        )
        sentinel_starts = [(float("inf"), 0)] * (len(positions) - len(starts))
        return cls((*starts, *sentinel_starts))

    def before(self, period: int) -> Column:
        """Return a predicate for rows in any period before ``period``."""
        if period == 0 or period > len(self.starts):
            return F.lit(period > 0)
        return sorts_before(TIME_ORDER_COLUMNS, self.starts[period - 1])

    def within(self, period: int) -> Column:
        """Return a predicate for rows in ``period``."""
        return self.before(period + 1) & ~self.before(period)

    def number(self) -> Column:
        """Return each row's zero-based period index."""
        indicators = (
            F.when(sorts_before(TIME_ORDER_COLUMNS, start), 0).otherwise(1)
            for start in self.starts
        )
        return reduce(operator.add, indicators)


@dataclass(frozen=True)
class TimeSplits:
    """A transaction history and the two boundary keys of its train, validation and test splits."""

    usable: DataFrame
    timeline: DataFrame
    periods: Periods

    def rows(self, *splits: str) -> DataFrame:
        """Return the rows of the named splits (all by default), with a ``split`` column.

        The filter is on time, so a table clustered by time can skip the other splits' files.
        """
        return self._select(self.usable, splits)

    def narrow_rows(self, *splits: str) -> DataFrame:
        """Return :meth:`rows` with only the columns of :func:`materialise_timeline`."""
        return self._select(self.timeline, splits)

    def _select(self, df: DataFrame, splits: Sequence[str]) -> DataFrame:
        if splits:
            predicates = (self.periods.within(SPLITS.index(split)) for split in splits)
            df = df.where(reduce(operator.or_, predicates))
        return df.withColumn("split", name_at(SPLITS, self.periods.number()))


def split_by_time(valid_df: DataFrame) -> TimeSplits:
    """Split valid rows by count: the earliest 70% train, the next 15% validation, the rest test."""
    timeline_df = materialise_timeline(valid_df)
    return TimeSplits(
        valid_df, timeline_df, Periods.cut(timeline_df, compute_split_boundaries)
    )


def summarise_splits(df: DataFrame) -> DataFrame:
    """Return the row count, fraud count and time range of each ``split``."""
    return df.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("is_fraud") == 1).alias("n_frauds"),
        F.min("time_sec").alias("first_time"),
        F.max("time_sec").alias("last_time"),
    )


def estimate_split_cutoffs(
    valid_df: DataFrame, relative_error: float = 0.00025
) -> DataFrame:
    """Estimate the two cutoff times with approximate quantiles, with exact row counts at each.

    A cutoff's rank is off by at most ``relative_error`` times the row count.
    """
    time = F.col("time_sec")
    cutoff_fractions = {
        "train_end": TRAIN_END_FRACTION,
        "validation_end": VALIDATION_END_FRACTION,
    }
    times_df = checkpoint(valid_df.select(time))
    n_rows, records = times_df.count(), []
    if n_rows:
        cutoffs = times_df.approxQuantile(
            "time_sec", list(cutoff_fractions.values()), relative_error
        )
        counts = times_df.agg(
            *(
                F.array(F.count_if(time < cutoff), F.count_if(time <= cutoff))
                for cutoff in cutoffs
            )
        ).first()
        records = [
            (name, fraction, n_rows, cutoff, *row_counts)
            for (name, fraction), cutoff, row_counts in zip(
                cutoff_fractions.items(), cutoffs, counts
            )
        ]
    return create_local_dataframe(
        valid_df.sparkSession,
        records,
        "cut_name string, share double, n_rows bigint, cut_time double,"
        " rows_before bigint, rows_through bigint",
    )
