"""Clean, label and reshape model output logs, which may contain duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import is_finite


def deduplicate_finite_scores(
    log_df: DataFrame, score_column: str, *extra_columns: str
) -> DataFrame:
    """Return the distinct transaction and model rows that have a finite ``score_column``."""
    return (
        log_df.where(is_finite(score_column))
        .select("txn_id", "model", score_column, *extra_columns)
        .distinct()
    )


def get_valid_labels(history_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``txn_id``, ``is_fraud`` and ``extra_columns`` for transactions labelled 0 or 1."""
    return history_df.where("is_fraud IN (0, 1)").select(
        "txn_id", "is_fraud", *extra_columns
    )


def join_scores_to_labels(
    classifier_log_df: DataFrame, history_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join the deduplicated finite scores to the valid labels on ``txn_id``."""
    return deduplicate_finite_scores(classifier_log_df, "score", *extra_columns).join(
        get_valid_labels(history_df), "txn_id"
    )


def pivot_scores(
    scores_df: DataFrame, models: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Pivot to one row per transaction, with a column per model for its finite ``score`` or null.

    The same aggregation also deduplicates the rows.
    """
    score = F.col("score")
    return scores_df.groupBy("txn_id", *extra_columns).agg(
        *(
            F.max(F.when((F.col("model") == m) & is_finite(score), score)).alias(m)
            for m in models
        )
    )


def unpivot_scores(
    wide_df: DataFrame, models: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the per-model score columns to ``model`` and ``score`` rows, keeping finite scores.

    ``model_no`` is the model's one-based position in ``models``.
    """
    score_structs = (
        F.struct(
            F.lit(name).alias("model"),
            F.lit(model_no).alias("model_no"),
            F.col(name).alias("score"),
        )
        for model_no, name in enumerate(models, start=1)
    )
    return wide_df.select(*id_columns, F.inline(F.array(*score_structs))).where(
        is_finite("score")
    )
