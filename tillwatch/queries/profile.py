"""Profile the labelled transaction history in ``card_txns``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profiling
from tillwatch.plans.reports import write_profile
from tillwatch.queries.history import load_valid_history
from tillwatch.runtime import new_work_dir
from tillwatch.sources.tables import read_table


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fraud rate of the full history, including invalid rows."""
    return profiling.summarise_history(read_table(spark, data_dir, "card_txns"))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fraud rate of each batch, alongside the overall values."""
    return profiling.summarise_batches(read_table(spark, data_dir, "card_txns"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of legitimate and fraudulent transactions."""
    return profiling.class_shares(load_valid_history(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram per class of amounts capped at 500."""
    return profiling.amount_histograms(load_valid_history(spark, data_dir))


def amount_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed hours and capped amount of each valid transaction."""
    return profiling.amount_against_time(load_valid_history(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, fraud rate and mean capped amounts by hour of day."""
    return profiling.hourly_profile(load_valid_history(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin density histograms per class for ten discriminative components."""
    return profiling.class_histograms(load_valid_history(spark, data_dir))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's signed correlation with the fraud label, ranked by absolute value."""
    correlations_df = profiling.label_correlations(load_valid_history(spark, data_dir))
    return correlations_df.select("feature", "correlation", "place")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the label and the 15 columns most correlated with it."""
    valid_df = load_valid_history(spark, data_dir)
    return profiling.pairwise_correlations(
        valid_df, profiling.label_correlations(valid_df)
    )


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profile tables and return the 15 columns most correlated with the fraud label."""
    return write_profile(
        read_table(spark, data_dir, "card_txns"), new_work_dir(spark, "profile")
    )
