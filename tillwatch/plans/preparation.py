"""Prepare standardised train, validation and test splits from raw labelled history."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.models.base import TrainingSet
from tillwatch.operators.features import derive_features, get_training_features
from tillwatch.operators.imbalance import ClassCounts
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.splits import TimeSplits, split_by_time
from tillwatch.operators.validation import (
    require_history_columns,
    filter_invalid_rows,
    filter_valid_rows,
)
from tillwatch.operators.vectors import compute_block_count
from tillwatch.runtime import run_concurrently
from tillwatch.sources.tables import write_and_read, write_tables


@dataclass(frozen=True)
class PreparedHistory:
    """Time-based splits of the transaction history and the scaler fitted on the training split."""

    splits: TimeSplits
    scaler: Scaler

    @classmethod
    def of(cls, history_df: DataFrame) -> "PreparedHistory":
        """Filter to valid rows, split them by time, select the features and fit the scaler."""
        require_history_columns(history_df)
        valid_df = derive_features(filter_valid_rows(history_df))
        splits = split_by_time(valid_df)
        return cls(
            splits, Scaler.fit(splits.rows("train"), get_training_features(valid_df))
        )

    def vectors(self, *splits: str) -> DataFrame:
        """Return standardised feature vectors for the given splits (all splits by default).

        Each row also has ``txn_id``, ``time_sec``, ``split`` and ``is_fraud``.
        """
        standardised_df = self.scaler.transform(self.splits.rows(*splits))
        return standardised_df.select(
            "txn_id", "time_sec", "split", "is_fraud", VECTOR_COLUMN
        )

    def held_out(self, *splits: str) -> DataFrame:
        """Return :meth:`vectors` repartitioned evenly across all cores for scoring.

        The partition count is based on the row count to avoid skew: the latest rows are
        concentrated in a few files, however many files the history has.
        """
        vectors_df = self.vectors(*splits)
        n_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
        partitions_per_core = math.ceil(
            compute_block_count(self.splits.narrow_rows(*splits).count()) / n_cores
        )
        return vectors_df.repartition(
            n_cores * partitions_per_core, F.xxhash64("txn_id")
        )

    def table(self, *splits: str) -> DataFrame:
        """Return the given splits with one column per standardised feature."""
        return self.vectors(*splits).select(
            "txn_id", "split", "is_fraud", *self.scaler.feature_columns()
        )

    def training_set(self) -> TrainingSet:
        """Return the training split as a :class:`TrainingSet`."""
        return TrainingSet.of(
            self.vectors("train"), ClassCounts.of(self.splits.narrow_rows("train"))
        )


def quarantine_history(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows to ``usable`` and the rest to ``quarantined``; return ``quarantined``."""
    require_history_columns(history_df)
    write_tables(
        output_dir,
        {
            "usable": filter_valid_rows(history_df),
            "quarantined": filter_invalid_rows(history_df),
        },
    )
    return history_df.sparkSession.read.parquet(f"{output_dir}/quarantined")


def write_splits(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the standardised ``splits``, the ``scaler`` with the feature order, and ``set_aside``.

    Invalid rows go to ``set_aside``. Returns the ``splits`` table, which is partitioned by split.
    """
    prepared = PreparedHistory.of(history_df)
    scaler_df = prepared.scaler.to_table(history_df.sparkSession).coalesce(1)
    splits_df, _ = run_concurrently(
        history_df.sparkSession,
        lambda: write_and_read(
            prepared.table(), f"{output_dir}/splits", partition_by="split"
        ),
        lambda: write_tables(
            output_dir,
            {"set_aside": filter_invalid_rows(history_df), "scaler": scaler_df},
        ),
    )
    return splits_df
