"""Per-model confusion counts, classification metrics and costs over a fixed threshold grid."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numeric import uniform_bin_index, uniform_bin_edge, is_finite
from tillwatch.functions.outcomes import DEFAULT_COSTS, Costs, classification_metrics
from tillwatch.functions.verdicts import risk_band
from tillwatch.operators.curves import class_count_aggregates

# Threshold grid bounds, and the number of thresholds in a metric sweep and in a cost curve.
GRID_START = 0.01
GRID_END = 0.99
SWEEP_POINTS = 200
COST_POINTS = 100


def compute_grid_confusion_counts(
    scores_df: DataFrame, n_thresholds: int, **fn_values: Column
) -> DataFrame:
    """Compute ``tp``, ``fp`` and ``fn`` per model at each grid threshold in a single pass.

    Each row is binned under the highest threshold that flags it (-1 if none does). Empty bins are
    zero-filled to give ``n_thresholds + 1`` rows per model, then summed cumulatively in descending
    threshold order. Each column in ``fn_values`` is summed over the false negatives and returned
    under its keyword name.
    """
    score, grid_no = F.col("score"), F.col("grid_no")
    grid = (F.lit(GRID_START), F.lit(GRID_END), n_thresholds - 1)
    bin_index = (
        F.when(score < GRID_START, -1)
        .when(score >= GRID_END, n_thresholds - 1)
        .otherwise(uniform_bin_index(score, *grid))
    )
    cumulative_window = Window.partitionBy("model").orderBy(grid_no.desc())
    lower_bins_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    bin_totals = F.try_element_at("tallies", grid_no)
    n_frauds = F.zeroifnull(bin_totals.frauds)
    n_legitimate = F.zeroifnull(bin_totals.legitimate)
    fraud_sums = (
        F.sum(F.when(F.col("is_fraud") == 1, v)).alias(name)
        for name, v in fn_values.items()
    )
    map_entry = F.struct("grid_no", F.struct("frauds", "legitimate", *fn_values))
    return (
        scores_df.groupBy("model", bin_index.alias("grid_no"))
        .agg(*class_count_aggregates(), *fraud_sums)
        .groupBy("model")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("tallies"))
        .withColumn("grid_no", F.expr(f"explode(sequence(-1, {n_thresholds - 1}))"))
        .select(
            "model",
            "grid_no",
            uniform_bin_edge(grid_no, *grid).alias("threshold"),
            F.sum(n_frauds).over(cumulative_window).alias("tp"),
            F.sum(n_legitimate).over(cumulative_window).alias("fp"),
            F.sum(n_frauds).over(lower_bins_window).alias("fn"),
            *(
                F.sum(F.zeroifnull(bin_totals[name]))
                .over(lower_bins_window)
                .alias(name)
                for name in fn_values
            ),
        )
        .where(grid_no >= 0)
    )


def compute_metrics_by_threshold(
    scores_df: DataFrame, n_thresholds: int = SWEEP_POINTS
) -> DataFrame:
    """Compute precision, recall and F1 per model and threshold; all are 0 if nothing is flagged."""
    return compute_grid_confusion_counts(scores_df, n_thresholds).withColumns(
        classification_metrics()
    )


def compute_cost_by_threshold(
    scores_df: DataFrame, costs: Costs = DEFAULT_COSTS, n_thresholds: int = COST_POINTS
) -> DataFrame:
    """Compute the total cost per model and threshold."""
    return compute_grid_confusion_counts(scores_df, n_thresholds).withColumn(
        "cost", costs.total()
    )


def compute_amount_cost_by_threshold(
    scores_df: DataFrame, costs: Costs = DEFAULT_COSTS, n_thresholds: int = COST_POINTS
) -> DataFrame:
    """Like :func:`compute_cost_by_threshold`, but a missed fraud costs its ``amount``, floored at 0.

    Null or non-finite amounts fall back to the flat ``costs.missed_fraud``.
    """
    amount = F.col("amount")
    loss = F.when(is_finite(amount), F.greatest(amount, F.lit(0.0))).otherwise(
        costs.missed_fraud
    )
    cost = F.col("missed_loss") + replace(costs, missed_fraud=0).total()
    return compute_grid_confusion_counts(
        scores_df, n_thresholds, missed_loss=loss
    ).withColumn("cost", cost)


def select_min_cost_thresholds(cost_curves_df: DataFrame) -> DataFrame:
    """Select each model's minimum-cost row from :func:`compute_cost_by_threshold` output.

    Ties are broken by the lowest threshold.
    """
    return (
        cost_curves_df.groupBy("model")
        .agg(F.min(F.struct("cost", "grid_no", "threshold")).alias("best"))
        .select("model", "best.grid_no", "best.threshold", "best.cost")
        .withColumn("cost_thousands", F.col("cost") / 1000)
    )


def summarise_risk_bands(scores_df: DataFrame) -> DataFrame:
    """Compute the mean score and observed fraud rate per model and risk band.

    Models fitted on balanced classes overestimate fraud probability; this measures by how much.
    """
    n_frauds = F.count_if(F.col("is_fraud") == 1)
    return scores_df.groupBy("model", risk_band(F.col("score")).alias("risk")).agg(
        F.count("*").alias("n_rows"),
        n_frauds.alias("n_frauds"),
        F.avg("score").alias("mean_score"),
        (n_frauds / F.count("*")).alias("fraud_share"),
    )
