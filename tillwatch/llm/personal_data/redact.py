"""Detect and redact PII spans in a single scan, using only column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let, exclusive_scan
from tillwatch.llm.personal_data.features import extract_features
from tillwatch.llm.personal_data.model import SpanModel
from tillwatch.llm.personal_data.patterns import (
    PREFILTER_PATTERN,
    find_candidates,
    find_rule_matches,
)
from tillwatch.llm.tables import wrap_in_row_struct
from tillwatch.operators.fences import with_column_evaluated_once

_OUTPUT_COLUMNS = ("spans", "redacted_text")


def find_personal_data(
    docs: DataFrame, model: SpanModel, miss_cost: float = 2.0
) -> DataFrame:
    """Add ``spans`` and ``redacted_text``, replacing any existing columns with those names.

    Each span has a ``kind``, ``start`` and ``end`` in code points, a ``probability`` and ``by_rule``.
    Strict rule matches are always included. A candidate is included if no other span contains it
    and its calibrated probability is at least ``1 / (1 + miss_cost)``. This threshold minimizes the
    expected cost when a false negative costs ``miss_cost`` times as much as a false positive. Spans
    are sorted by position, and overlapping spans share a single mask such as ``<EMAIL>``.

    Each result depends only on the row's full text, so duplicate rows get identical results and
    other columns may be null. Null or empty text has no spans and is returned unchanged. Empty
    input produces an empty DataFrame.
    """
    text = F.col("row.text")
    prefiltered_text = F.when(text.rlike(PREFILTER_PATTERN), text).otherwise("")
    df = with_column_evaluated_once(
        wrap_in_row_struct(docs, _OUTPUT_COLUMNS), "searched", prefiltered_text
    )
    df = with_column_evaluated_once(
        df, "candidates", find_candidates(F.col("searched"))
    )
    df = df.withColumn("features", F.transform("candidates", extract_features))

    rule_spans = F.transform(
        find_rule_matches(F.col("searched")),
        lambda match: _make_span(match, F.lit(1.0), True),
    )
    candidate_spans = F.zip_with(
        "candidates",
        model.probabilities("features"),
        lambda candidate, p: _make_span(candidate, p, False),
    )
    accepted_spans = F.filter(
        candidate_spans, lambda span: span.probability >= 1 / (1 + miss_cost)
    )
    df = with_column_evaluated_once(
        df, "spans", _drop_contained_spans(F.concat(rule_spans, accepted_spans))
    )
    return df.select(
        "row.*", "spans", _mask_spans(text, F.col("spans")).alias("redacted_text")
    )


def _make_span(occurrence: Column, probability: Column, by_rule: bool) -> Column:
    return F.struct(
        *(occurrence[name].alias(name) for name in ("kind", "start", "end")),
        probability.alias("probability"),
        F.lit(by_rule).alias("by_rule"),
    )


def _max_preceding_ends(spans: Column) -> Column:
    """For each span, return the maximum end offset of the preceding spans."""
    return exclusive_scan(spans.end, F.greatest)


def _drop_contained_spans(spans: Column) -> Column:
    """Sort spans by start and drop candidates that are contained in an earlier span.

    Ties are broken in favour of longer spans, then rule matches, then higher probability.
    """

    def sort_key(span: Column) -> Column:
        return F.struct(
            span.start, -span.end, ~span.by_rule, -span.probability, span.alias("span")
        )

    return let(
        F.sort_array(F.transform(spans, sort_key)).span,
        lambda sorted_spans: let(
            _max_preceding_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, index: span.by_rule | (span.end > max_ends[index]),
            ),
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans with masks.

    The text is sliced as a character array because each ``substring`` call would rescan it.
    """

    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def gap_and_mask(span: Column, index: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            gap = slice_text(max_ends[index], span.start)
            return F.when(span.start >= max_ends[index], F.concat(gap, mask))

        suffix = slice_text(F.array_max(spans.end), F.size(characters))
        return F.concat_ws("", F.transform(spans, gap_and_mask), suffix)

    masked = let(
        F.split(text, ""),
        lambda characters: let(
            _max_preceding_ends(spans),
            lambda max_ends: build_masked_text(characters, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
