"""Round sampling rates to integer copy counts so that each source meets its word count target."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let
from tillwatch.llm.mixing.targets import SourceJoiner
from tillwatch.llm.tables import materialize_to_parquet
from tillwatch.operators.lookup import LookupTable
from tillwatch.operators.ordering import hash_to_uniform, with_running_sums
from tillwatch.runtime import checkpoint, get_target_parallelism

_MAX_FINAL_ROUNDING_STEPS = 512
_SHORTFALL_TOLERANCE = 0.005


@dataclass(frozen=True)
class Rounding:
    """Fitted rounding: per-source cutoffs (``cuts``) and per-document corrections (``further``).

    As in Pareto order sampling (Rosén 1997), documents are ranked by a hash weighted by the odds of
    their rate's fractional part, and rounded up in that order until the word budget runs out. If a
    source's shortfall exceeds the tolerance, it is corrected across all its documents, going beyond
    the floor or ceiling of their rates if necessary. Any remaining budget is filled with the
    next-ranked documents that are small enough.
    """

    cuts: DataFrame
    further: LookupTable
    per_source: SourceJoiner
    max_copies: int
    seed: int

    @classmethod
    def fit(
        cls, rates_df: DataFrame, per_source: SourceJoiner, max_copies: int, seed: int
    ) -> "Rounding":
        """Fit cutoffs and corrections on one row per ``document``, with ``words`` and ``target``."""
        words = F.col("words")
        base_copies = F.col("whole")
        can_round_up = F.col("may_grow")
        prioritised_df = _with_rounding_priority(
            rates_df, max_copies, seed
        ).withColumns(
            {
                # The log-odds of a uniform draw have a density of at most 1/4, so each chunk is
                # smaller than one task's share of the rows.
                "chunk": F.floor(
                    F.col("ticket.position")
                    * get_target_parallelism(rates_df.sparkSession)
                ),
                "sure": base_copies * words,
                "offered": F.when(can_round_up, words).otherwise(0),
                "queues": can_round_up.cast("int"),
            }
        )
        cumulative_df = with_running_sums(
            prioritised_df,
            ["source_key"],
            "chunk",
            "ticket",
            {"sure_so_far": "sure", "offered_so_far": "offered", "turn": "queues"},
        )
        fits = can_round_up & (
            F.col("total_sure") + F.col("offered_so_far") <= F.round("target")
        )
        rounded_df = checkpoint(
            cumulative_df.select(
                "source_key",
                "target",
                "words",
                "whole",
                "chunk",
                "ticket",
                (base_copies + fits.cast("long")).alias("copies"),
                F.when(can_round_up, F.col("turn")).alias("turn"),
                (can_round_up & ~fits).alias("is_waiting"),
            )
        )
        cutoffs_df = checkpoint(
            rounded_df.groupBy("source_key").agg(
                _remaining_budget(),
                F.min(F.when(F.col("is_waiting"), F.struct("turn", "ticket"))).alias(
                    "cut"
                ),
            )
        )
        allocated_df = per_source.attach(rounded_df, cutoffs_df, "ticket").withColumn(
            "at_cut", F.col("copies")
        )
        shortfall_df = allocated_df.where(_exceeds_tolerance(F.col("room")))
        if not shortfall_df.isEmpty():
            corrected_df = _correct_shortfalls(shortfall_df, per_source, max_copies)
            allocated_df = allocated_df.where(
                ~_exceeds_tolerance(F.col("room"))
            ).unionByName(corrected_df)
        corrections_df = (
            allocated_df.where("copies != at_cut")
            .selectExpr("ticket.document", "copies - at_cut AS change")
            .unionByName(
                _select_remainder_documents(allocated_df).withColumn("change", F.lit(1))
            )
            .groupBy("document")
            .agg(F.sum("change").alias("n_further"))
        )
        return cls(
            cutoffs_df,
            LookupTable(corrections_df, ["document"]),
            per_source,
            max_copies,
            seed,
        )

    def with_copies(self, rates_df: DataFrame) -> DataFrame:
        """Add ``copies`` to rows with a ``source_key``, ``document``, ``size`` and ``rate``."""
        prioritised_df = _with_rounding_priority(rates_df, self.max_copies, self.seed)
        joined_df = self.per_source.attach(prioritised_df, self.cuts, "document")
        copies_sql = "whole + int(may_grow AND (cut IS NULL OR ticket < cut.ticket))"
        return self.further.attach(joined_df, spread_by="document", how="left").select(
            *rates_df.columns,
            (F.expr(copies_sql) + F.zeroifnull("n_further")).alias("copies"),
        )


def _with_rounding_priority(
    rates_df: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add ``whole`` (floor of the rate), ``may_grow`` (can round up) and ``ticket`` (sort key)."""
    has_words = F.col("size") > 0
    base_copies = F.when(has_words, F.floor("rate")).otherwise(0)
    priority = _log_odds(hash_to_uniform(seed, "document")) - _log_odds(
        F.col("rate") % 1
    )
    return rates_df.withColumns(
        {
            "whole": base_copies,
            "may_grow": has_words & (base_copies < max_copies),
            "ticket": F.struct(priority.alias("position"), "document"),
        }
    )


def _exceeds_tolerance(gap: Column) -> Column:
    return gap > _SHORTFALL_TOLERANCE * F.col("target")


def _correct_shortfalls(
    shortfall_df: DataFrame, per_source: SourceJoiner, max_copies: int
) -> DataFrame:
    """Update ``copies`` and the remaining budget (``room``) for sources well below their target.

    If no more documents fit a source's budget, add a copy of its shortest eligible document and
    remove copies to compensate. The swap is kept only if it ends at least as close to the target.
    """
    budget, copies = F.col("room"), F.col("copies")
    filled_df = _adjust_copies(shortfall_df, 1, per_source, max_copies)
    unresolved_df = filled_df.where(_exceeds_tolerance(budget))
    if unresolved_df.isEmpty():
        return filled_df

    can_add_copy = (F.col("words") > 0) & (copies < max_copies)
    shortest_df = unresolved_df.groupBy("source_key").agg(
        F.min(F.when(can_add_copy, F.struct("words", "ticket"))).alias("shortest")
    )
    over_budget_df = per_source.attach(
        unresolved_df, checkpoint(shortest_df), "ticket"
    ).withColumns(
        {
            "before": F.struct(copies, budget),
            "copies": F.expr("copies + int(ticket <=> shortest.ticket)"),
            "room": budget - F.zeroifnull("shortest.words"),
        }
    )
    is_closer = F.abs(budget) <= F.col("before.room")
    best = F.when(is_closer, F.struct(copies, budget)).otherwise(F.col("before"))
    swapped_df = _adjust_copies(over_budget_df, -1, per_source, max_copies).withColumns(
        {"copies": best.copies, "room": best.room}
    )
    return filled_df.where(~_exceeds_tolerance(budget)).unionByName(
        swapped_df.select(filled_df.columns)
    )


def _adjust_copies(
    df: DataFrame, step: int, per_source: SourceJoiner, max_copies: int
) -> DataFrame:
    """Add (``step`` 1) or remove (-1) copies until each source is within tolerance or none fit.

    Each pass ranks the documents that fit, those closest to their rates first, and adjusts at least
    the first one per source. Counts go beyond the floor or ceiling of a rate only if the tolerance
    cannot be met otherwise.
    """
    words = F.col("words")
    copies = F.col("copies")
    base_copies = F.col("whole")
    gap = step * F.col("room")
    fits = words.between(1, F.round(gap)) & (copies + step).between(0, max_copies)
    is_candidate = _exceeds_tolerance(gap) & fits
    deviation = copies - base_copies if step > 0 else base_copies + 1 - copies
    ranking_columns = {
        "stretch": F.struct(
            deviation.alias("beyond"), (step * F.col("chunk")).alias("chunk")
        ),
        "place": F.struct(
            (step * F.col("ticket.position")).alias("position"), "ticket.document"
        ),
        "within": F.when(deviation <= 0, words).otherwise(0),
    }
    is_allowed = (deviation <= 0) | _exceeds_tolerance(gap - F.col("total_within"))
    should_adjust = is_allowed & (F.col("words_so_far") <= F.round(gap))

    while not df.where(is_candidate).isEmpty():
        cumulative_df = with_running_sums(
            df.where(is_candidate).withColumns(ranking_columns),
            ["source_key"],
            "stretch",
            "place",
            {"words_so_far": "words", "within_so_far": "within"},
        )
        adjusted_df = cumulative_df.withColumn(
            "copies", copies + step * should_adjust.cast("int")
        ).select(df.columns)
        materialized_df = materialize_to_parquet(
            adjusted_df.unionByName(df.where(~is_candidate)).drop("room"), "copies"
        )
        budgets_df = checkpoint(
            materialized_df.groupBy("source_key").agg(_remaining_budget())
        )
        df = per_source.attach(materialized_df, budgets_df, "ticket")
    return df


def _remaining_budget() -> Column:
    return (F.first("target") - F.sum(F.col("copies") * F.col("words"))).alias("room")


def _select_remainder_documents(allocated_df: DataFrame) -> DataFrame:
    """Greedily select documents to fill each source's remaining budget.

    Takes the documents that fit, then at most one that overshoots by no more than the gap it fills.
    """
    candidate = F.struct(F.col("turn").alias("place"), "words", "ticket.document")
    candidates_df = (
        allocated_df.where(
            f"is_waiting AND copies = whole AND turn - cut.turn < {_MAX_FINAL_ROUNDING_STEPS}"
        )
        .where("words < 2 * room")
        .groupBy("source_key", "room")
        .agg(F.sort_array(F.collect_list(candidate)).alias("queue"))
    )

    def fill_budget(initial_state: Column, budget_factor: int) -> Column:
        def add_if_fits(acc: Column, doc: Column) -> Column:
            fits = (doc.words <= budget_factor * acc.room) & ~F.array_contains(
                acc.taken, doc.place
            )
            updated = _rounding_state(
                acc.room - doc.words, F.array_append(acc.taken, doc.place)
            )
            return F.when(fits, updated).otherwise(acc)

        return F.aggregate("queue", initial_state, add_if_fits)

    def get_documents(ranks: Column) -> Column:
        return F.filter(
            "queue", lambda doc: F.array_contains(ranks, doc.place)
        ).document

    final_state = fill_budget(
        fill_budget(_rounding_state(F.col("room"), F.slice("queue.place", 1, 0)), 1), 2
    )
    return candidates_df.select(
        F.explode(let(final_state.taken, get_documents)).alias("document")
    )


def _rounding_state(budget: Column, selected_ranks: Column) -> Column:
    return F.struct(budget.alias("room"), selected_ranks.alias("taken"))


def _log_odds(probability: Column) -> Column:
    clamped = F.least(F.greatest(probability, F.lit(1e-12)), F.lit(1 - 1e-12))
    return F.log(clamped / (1 - clamped))
