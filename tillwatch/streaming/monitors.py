"""Monitor classifiers from their score log. Duplicate log rows are counted once."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.numeric import is_finite
from tillwatch.functions.outcomes import DEFAULT_COSTS, Costs
from tillwatch.functions.verdicts import DEFAULT_THRESHOLD, risk_band
from tillwatch.operators.copies import deduplicate_stream
from tillwatch.operators.score_logs import get_valid_labels
from tillwatch.streaming.keyed_table import KeyedTable
from tillwatch.streaming.running import start

_OUTCOME_COLUMNS = ("tn", "fp", "fn", "tp", "n_unlabelled")
_ID_BUCKETS = 4096
_MAX_ID_RANGES = 32


def _deduplicate_scores(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    scores_df = log_df.where(is_finite("score")).select(
        "txn_id", "model", "score", *extra_columns
    )
    return deduplicate_stream(scores_df, "txn_id", "model")


def risk_table(output_dir: str) -> KeyedTable:
    """Return the table of total, flagged and risk-band score counts per model and clock hour."""
    return KeyedTable(
        f"{output_dir}/risk_counts",
        "model string, hour_start timestamp_ntz, n_scored bigint, n_flagged bigint,"
        " n_low bigint, n_medium bigint, n_high bigint",
        ("model", "hour_start"),
    )


def start_risk_counts(
    log_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Start a query that updates :func:`risk_table`. Late scores update their event-time hour."""
    score = F.col("score")
    # date_trunc would convert through the session time zone and shift hours at DST transitions.
    hour_start = F.expr(
        "timestampadd(HOUR, hour(scored_at), CAST(date(scored_at) AS timestamp_ntz))"
    )
    counts_df = (
        _deduplicate_scores(log_df.where("scored_at IS NOT NULL"), "scored_at")
        .groupBy("model", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(score >= threshold).alias("n_flagged"),
            *(
                F.count_if(risk_band(score) == b).alias(f"n_{b}")
                for b in ("low", "medium", "high")
            ),
        )
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        risk_table(output_dir).upsert
    )
    return start(log_df.sparkSession, writer, output_dir, interval)


def outcome_table(output_dir: str) -> KeyedTable:
    """Return the table of per-model confusion counts, unlabelled counts and cumulative cost."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _OUTCOME_COLUMNS)
    return KeyedTable(
        f"{output_dir}/outcomes", f"model string, {counts_ddl}, cost bigint", ("model",)
    )


def compute_id_ranges(df: DataFrame) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover every ``txn_id``, split at the widest gaps."""
    min_max_aggs = F.min("txn_id"), F.max("txn_id")
    min_id, max_id = df.agg(*min_max_aggs).first()
    if min_id is None:
        return []
    bucket = F.expr(f"txn_id div {(max_id - min_id) // _ID_BUCKETS + 1}")
    _, lows, highs = zip(*sorted(df.groupBy(bucket).agg(*min_max_aggs).collect()))
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    splits = sorted(
        i for i in indices_by_gap[: _MAX_ID_RANGES - 1] if lows[i] > highs[i - 1] + 1
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in zip([0, *splits], [*splits, len(lows)])
    ]


def _in_id_ranges(ranges: list[tuple[int, int]]) -> Column:
    return reduce(
        operator.or_,
        (F.col("txn_id").between(*bounds) for bounds in ranges),
        F.lit(False),
    )


def start_outcomes(
    log_df: DataFrame,
    history_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    costs: Costs = DEFAULT_COSTS,
) -> StreamingQuery:
    """Start a query that updates :func:`outcome_table` with labels from the static ``history_df``.

    IDs are assigned in arrival order, so each micro-batch reads only the labels within its own
    ID ranges instead of joining the full history.
    """
    table = outcome_table(output_dir)
    flagged = F.col("score") >= threshold
    fraud = F.col("is_fraud") == 1
    conditions = (
        ~flagged & ~fraud,
        flagged & ~fraud,
        ~flagged & fraud,
        flagged & fraud,
        fraud.isNull(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            labels_df = get_valid_labels(history_df).where(
                _in_id_ranges(compute_id_ranges(batch_df))
            )
            labelled_df = batch_df.join(labels_df, "txn_id", "left")
            batch_counts_df = labelled_df.groupBy("model").agg(
                *(
                    F.count_if(cond).alias(name)
                    for name, cond in zip(_OUTCOME_COLUMNS, conditions)
                )
            )
            totals_df = (
                batch_counts_df.unionByName(
                    table.read(batch_df.sparkSession, batch_id).drop("cost")
                )
                .groupBy("model")
                .agg(*(F.sum(name).alias(name) for name in _OUTCOME_COLUMNS))
            )
            table.upsert(totals_df.withColumn("cost", costs.total()), batch_id)
        finally:
            batch_df.unpersist()

    scores_df = _deduplicate_scores(log_df)
    return start(
        log_df.sparkSession,
        scores_df.writeStream.foreachBatch(process_batch),
        output_dir,
        interval,
    )
