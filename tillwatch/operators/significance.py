"""Test whether two models' ROC AUCs differ significantly (DeLong et al. 1988)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.curves import Steps
from tillwatch.operators.lookup import LookupTable
from tillwatch.runtime import checkpoint

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

_MODEL_PAIR_KEYS = ("model_a", "model_b")
_PAIR_SIDE_KEYS = (*_MODEL_PAIR_KEYS, "side")


def compare_roc_auc(scores_df: DataFrame) -> DataFrame:
    """Compute each model pair's AUC difference and its standard error on shared transactions.

    ``scores_df`` has one row per ``txn_id`` and ``model``, with a ``score`` and ``is_fraud``. A
    row's *placement value* is the fraction of the opposite class that a model ranks it correctly
    against. The standard error is derived from the per-row differences between the two models'
    placement values.
    """
    model_a_df, model_b_df = (
        scores_df.selectExpr(
            "txn_id", "is_fraud", f"model AS model_{side}", f"score AS score_{side}"
        )
        for side in "ab"
    )
    paired_df = checkpoint(
        model_a_df.join(model_b_df, ["txn_id", "is_fraud"]).where("model_a < model_b")
    )
    stacked_df = paired_df.selectExpr(
        "*", "stack(2, 'a', score_a, 'b', score_b) AS (side, score)"
    )
    steps = Steps.of(stacked_df, _PAIR_SIDE_KEYS).checkpoint()
    auc_lookup = LookupTable(
        steps.summary().select(*_PAIR_SIDE_KEYS, "roc_auc"), _PAIR_SIDE_KEYS
    )

    # Each class's mean placement value equals the AUC, so the deviations need no second pass.
    deviations_df = auc_lookup.attach(steps.table, spread_by="score").selectExpr(
        *_PAIR_SIDE_KEYS,
        "score",
        "roc_auc",
        "array(try_divide(tp - frauds / 2, total_frauds) - roc_auc,"
        " try_divide(tn + legitimate / 2, total_legitimate) - roc_auc) AS by_class",
    )
    for side in "ab":
        side_df = deviations_df.where(F.col("side") == side).selectExpr(
            *_MODEL_PAIR_KEYS,
            f"score AS score_{side}",
            f"roc_auc AS auc_{side}",
            f"by_class AS of_{side}",
        )
        paired_df = LookupTable(side_df, [*_MODEL_PAIR_KEYS, f"score_{side}"]).attach(
            paired_df, spread_by="txn_id"
        )

    squared_diff_sql = "pow(of_a[is_fraud] - of_b[is_fraud], 2)"
    margin = Z_95 * F.col("std_error")
    return (
        paired_df.groupBy(*_MODEL_PAIR_KEYS, "auc_a", "auc_b", "is_fraud")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"try_divide(sum({squared_diff_sql}), count(*) - 1) / count(*) AS variance"
            ),
        )
        .groupBy(*_MODEL_PAIR_KEYS)
        .agg(
            F.expr("sum(n_rows * is_fraud) AS n_frauds"),
            F.expr("sum(n_rows * (1 - is_fraud)) AS n_legitimate"),
            F.expr("max(auc_a) AS auc_a"),
            F.expr("max(auc_b) AS auc_b"),
            F.expr("max(auc_a - auc_b) AS difference"),
            F.expr("if(count(variance) = 2, sqrt(sum(variance)), NULL) AS std_error"),
        )
        .withColumn("ci_low", F.col("difference") - margin)
        .withColumn("ci_high", F.col("difference") + margin)
    )
