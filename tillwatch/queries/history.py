"""Validate, sort, split and standardise the labelled transaction history in ``card_txns``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.columns import FEATURES
from tillwatch.models.base import SEED
from tillwatch.models.svm import EXACT_FIT_ROWS
from tillwatch.operators import splits
from tillwatch.operators.attribution import SAMPLE_SIZE
from tillwatch.operators.features import derive_features
from tillwatch.operators.imbalance import ClassCounts
from tillwatch.operators.ordering import select_first_n_rows, sample_exact_size
from tillwatch.operators.scaling import compute_feature_drift, compute_scaler_statistics
from tillwatch.operators.validation import filter_valid_rows
from tillwatch.plans.preparation import (
    PreparedHistory,
    quarantine_history,
    write_splits,
)
from tillwatch.runtime import new_work_dir
from tillwatch.sources.tables import read_table


def load_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history rows that are valid for training."""
    return filter_valid_rows(read_table(spark, data_dir, "card_txns"))


def load_split_rows(spark: SparkSession, data_dir: str, *split_names: str) -> DataFrame:
    """Load ID, time, amount, label and ``split`` for valid rows in the given splits (default: all)."""
    return splits.split_by_time(load_valid_history(spark, data_dir)).narrow_rows(
        *split_names
    )


def load_prepared_history(spark: SparkSession, data_dir: str) -> PreparedHistory:
    """Load the history split by time, with a scaler fitted on the training split."""
    return PreparedHistory.of(read_table(spark, data_dir, "card_txns"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail validation and return one row per invalid value."""
    history_df = read_table(spark, data_dir, "card_txns")
    quarantined_df = quarantine_history(history_df, new_work_dir(spark, "validation"))
    violations_df = quarantined_df.select("txn_id", "batch_id", F.inline("problems"))
    return violations_df.select("txn_id", "column_name", "batch_id", "problem")


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction's exact position in time order, including invalid rows."""
    history_df = read_table(spark, data_dir, "card_txns")
    return splits.with_time_position(history_df.select("txn_id", "time_sec"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row a time-ordered position and split: 70% train, 15% validation, 15% test."""
    valid_df = load_valid_history(spark, data_dir)
    return splits.with_position_and_split(
        valid_df.select("txn_id", "time_sec", "is_fraud")
    )


def approx_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the two split cutoff times from a sketch, with exact row counts before each."""
    return splits.estimate_split_cutoffs(load_valid_history(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud count and time range of each split."""
    return splits.summarise_splits(load_split_rows(spark, data_dir))


def earliest_normal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 10,000 legitimate training rows, used to fit the exact one-class SVM."""
    legitimate_df = load_split_rows(spark, data_dir, "train").where("is_fraud = 0")
    earliest_df = select_first_n_rows(
        legitimate_df, splits.TIME_ORDER_COLUMNS, EXACT_FIT_ROWS
    )
    # The unpartitioned window runs in a single task, but its input is already limited to 10,000 rows.
    row_number = F.row_number().over(Window.orderBy(*splits.TIME_ORDER_COLUMNS))
    return earliest_df.select("txn_id", row_number.alias("place"), "time_sec", "amount")


def sample_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample 500 test rows uniformly without replacement and number them in time order."""
    test_df = load_split_rows(spark, data_dir, "test").select(
        "txn_id", "time_sec", "is_fraud"
    )
    indexed_df = splits.with_time_position(test_df, "test_pos")
    sample_df = sample_exact_size(indexed_df, indexed_df.count(), SAMPLE_SIZE, seed)
    sample_no = F.row_number().over(Window.orderBy("test_pos"))
    return sample_df.select(
        sample_no.alias("sample_no"), "txn_id", "test_pos", "time_sec", "is_fraud"
    )


def imbalance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training class counts and the derived fraud weight, contamination and nu."""
    return ClassCounts.of(load_split_rows(spark, data_dir, "train")).to_table(spark)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training sample weights that give both classes the same total weight."""
    train_df = load_split_rows(spark, data_dir, "train")
    return train_df.select(
        "txn_id", "is_fraud", ClassCounts.of(train_df).balanced_weight().alias("weight")
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and population standard deviation on the training split."""
    train_df = splits.split_by_time(load_valid_history(spark, data_dir)).rows("train")
    return compute_scaler_statistics(derive_features(train_df), FEATURES)


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all three splits, standardised with the training split's statistics."""
    return write_splits(
        read_table(spark, data_dir, "card_txns"), new_work_dir(spark, "splits")
    )


def legitimate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised legitimate training rows used to fit the anomaly detectors."""
    train_df = load_prepared_history(spark, data_dir).table("train")
    return train_df.where("is_fraud = 0").drop("split", "is_fraud")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the scorable uploaded rows with the training split's statistics."""
    scaler = load_prepared_history(spark, data_dir).scaler
    uploads_df = read_table(spark, data_dir, "upload_txns").dropDuplicates(["txn_id"])
    return scaler.scorable(uploads_df).select(
        "txn_id", "upload_id", *scaler.feature_columns()
    )


def split_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure standardised feature drift in the validation and test splits relative to training."""
    prepared = load_prepared_history(spark, data_dir)
    return compute_feature_drift(
        prepared.vectors("validation", "test"), prepared.scaler.features, "split"
    )
