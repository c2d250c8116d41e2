"""Deduplicate runs of lines across the corpus using only built-in DataFrame functions."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    null_to_empty,
    exclusive_scan,
)
from tillwatch.llm.tables import wrap_in_row_struct, skew_join
from tillwatch.operators.fences import with_column_evaluated_once
from tillwatch.runtime import checkpoint, get_target_parallelism

_COPIES_PER_SALT = 128


def split_into_chunks(text: Column, rolling_lines: int) -> Column:
    """Split a text into an array of content-defined chunks, each an array of lines.

    A chunk ends at each local minimum of a rolling hash over the last ``rolling_lines`` lines, so
    an edit only moves nearby boundaries. Chunks average three lines, and have at least two unless
    the text itself is shorter.
    """

    def rolling_hashes(hashes: Column) -> Column:
        return F.transform(
            hashes,
            lambda _, i: F.xxhash64(
                *(F.get(hashes, i - lag) for lag in range(rolling_lines))
            ),
        )

    def find_boundaries(rolling: Column) -> Column:
        candidates = F.transform(index_range(F.size(rolling) - 3), lambda i: i + 2)
        ends = F.filter(
            candidates, lambda i: rolling[i - 1] < F.least(rolling[i - 2], rolling[i])
        )
        return F.concat(F.array(F.lit(0)), ends, F.array(F.size(rolling)))

    def chunk_lines(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return let(
            let(let(hashes, rolling_hashes), find_boundaries),
            lambda bounds: F.transform(
                index_range(F.size(bounds) - 1),
                lambda i: F.slice(lines, bounds[i] + 1, bounds[i + 1] - bounds[i]),
            ),
        )

    return let(F.split(null_to_empty(text), "\n"), chunk_lines)


def remove_repeated_chunks(docs: DataFrame, rolling_lines: int = 2) -> DataFrame:
    """Remove runs of two or more non-blank lines that duplicate an earlier run byte for byte.

    A line is non-blank if it contains a word. A run is earlier if it has a smaller ``doc_id`` or
    ends before the duplicate starts in the same text. In addition to chunks, every pair of
    consecutive non-blank lines is compared. The pairs overlap, so a run is removed from its first
    non-blank line to its last regardless of chunk boundaries. Surrounding blank lines are removed
    only if they are part of a duplicate chunk. Fingerprints are counted first, so only likely
    duplicates need an exact comparison.

    Adds or overwrites ``n_lines``, ``n_chunks``, ``n_removed_chunks`` (fully or partly removed),
    ``n_removed_lines`` and ``clean_text``. Texts without duplicates are unchanged, null texts stay
    null with counts of 0, and long texts are never truncated. Null ids sort last. Different texts
    with the same id are ordered by hash; rows with the same id and text count as one document and
    get the same result. Empty input returns an empty DataFrame.
    """
    text = F.col("row.text")
    chunks = F.col("chunks")
    removed = F.col("removed")
    lines = F.flatten(chunks)
    kept_lines = _select_at_indexes(
        lines, F.array_except(index_range(F.size(lines)), removed)
    )
    chunk_ids = F.flatten(
        F.transform(chunks, lambda chunk, i: F.array_repeat(i, F.size(chunk)))
    )
    counts = {
        "n_lines": F.size(lines),
        "n_chunks": F.size(chunks),
        "n_removed_chunks": F.size(
            F.array_distinct(_select_at_indexes(chunk_ids, removed))
        ),
        "n_removed_lines": F.size(removed),
    }
    output_columns = {
        **{
            name: F.when(text.isNull(), 0).otherwise(n).cast("long")
            for name, n in counts.items()
        },
        "clean_text": F.when(
            F.size(removed) > 0, F.array_join(kept_lines, "\n")
        ).otherwise(text),
    }
    doc_id = F.col("row.doc_id")
    document_key = F.struct(
        doc_id.isNull().alias("is_last"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("hash"),
    )
    keyed_df = wrap_in_row_struct(docs, output_columns).withColumn(
        "document", document_key
    )

    candidates_df = _find_candidate_duplicates(keyed_df, rolling_lines)
    duplicates_df = _confirm_duplicates(
        _join_by_document(keyed_df, candidates_df, "inner")
    )
    marked_df = _join_by_document(keyed_df, duplicates_df, "left").select(
        "row", F.coalesce(removed, F.array()).alias("removed")
    )
    return (
        with_column_evaluated_once(
            marked_df, "chunks", split_into_chunks(text, rolling_lines)
        )
        .withColumns(output_columns)
        .select("row.*", *output_columns)
    )


def _select_at_indexes(values: Column, indexes: Column) -> Column:
    return let(values, lambda array: F.transform(indexes, lambda i: array[i]))


def _join_by_document(df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Join on ``document`` so that all such joins can reuse one shuffle of the texts.

    Spark would otherwise prune different fields of ``row`` for each join and shuffle once per
    join. The identity lambda is opaque to the optimiser, which prevents that pruning.
    """
    return df.join(other_df, "document", how).withColumn(
        "row", let(F.col("row"), lambda row: row)
    )


def _candidate_spans(chunks: Column, lines: Column) -> Column:
    """Return ``start`` and ``length`` for consecutive non-blank line pairs and longer chunks."""

    def span(start: Column, length: Column) -> Column:
        return F.struct(start.alias("start"), length.alias("length"))

    def pair_spans(indexes: Column) -> Column:
        return F.transform(
            index_range(F.size(indexes) - 1),
            lambda i: span(indexes[i], indexes[i + 1] - indexes[i] + 1),
        )

    def chunk_span(chunk: Column, start: Column) -> Column:
        n_non_blank = F.size(F.filter(chunk, lambda line: line.rlike(WORD_PATTERN)))
        return F.when(
            (F.size(chunk) > 2) & (n_non_blank > 1), span(start, F.size(chunk))
        )

    non_blank = F.filter(
        index_range(F.size(lines)), lambda i: lines[i].rlike(WORD_PATTERN)
    )
    starts = exclusive_scan(
        F.transform(chunks, lambda chunk: F.size(chunk)), operator.add
    )
    return F.concat(
        let(non_blank, pair_spans),
        F.array_compact(F.zip_with(chunks, starts, chunk_span)),
    )


def _get_span_lines(span: Column, lines: Column) -> Column:
    """Return the lines in ``span``. Unlike ``slice``, this does not read the rest of the array."""
    return F.transform(index_range(span.length), lambda i: lines[span.start + i])


def _find_candidate_duplicates(df: DataFrame, rolling_lines: int) -> DataFrame:
    """Collect each document's spans with a non-unique fingerprint, salting the frequent ones."""

    def fingerprint_spans(chunks: Column) -> Column:
        return let(
            F.flatten(chunks),
            lambda lines: F.transform(
                _candidate_spans(chunks, lines),
                lambda span: span.withField(
                    "fingerprint", F.xxhash64(_get_span_lines(span, lines))
                ),
            ),
        )

    spans = let(
        split_into_chunks(F.col("row.text"), rolling_lines), fingerprint_spans
    ).alias("spans")
    spans_df = checkpoint(df.select("document", spans)).select(
        "document", F.inline("spans")
    )
    repeated_df = checkpoint(spans_df.groupBy("fingerprint").count().where("count > 1"))
    location = F.struct("document", "start")
    n_tasks = F.lit(get_target_parallelism(df.sparkSession))
    n_salts = F.least(F.ceil(F.col("count") / _COPIES_PER_SALT), n_tasks)
    candidate = F.struct(
        "start", "length", F.pmod(F.xxhash64(location), n_salts).alias("salt")
    )
    return (
        skew_join(spans_df, repeated_df, ["fingerprint"], location, counts=repeated_df)
        .groupBy("document")
        .agg(F.collect_set(candidate).alias("suspects"))
    )


def _confirm_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by exact text and collect the line indexes of later copies per document."""
    spans_with_text = let(
        F.split("row.text", "\n"),
        lambda lines: F.transform(
            "suspects",
            lambda span: span.withField(
                "chunk", F.array_join(_get_span_lines(span, lines), "\n")
            ),
        ),
    )
    occurrences_df = candidates_df.select("document", F.inline(spans_with_text)).select(
        "chunk", "salt", "length", F.struct("document", "start").alias("place")
    )
    first_occurrences_df = (
        occurrences_df.groupBy("chunk")
        .agg(F.min("place").alias("first"), F.max("salt").alias("last_salt"))
        .select(
            "chunk", "first", F.explode(F.sequence(F.lit(0), "last_salt")).alias("salt")
        )
    )
    return (
        occurrences_df.join(first_occurrences_df, ["chunk", "salt"])
        .where(
            "place.document != first.document OR place.start >= first.start + length"
        )
        .select("place.*", F.explode(index_range(F.col("length"))).alias("offset"))
        .groupBy("document")
        .agg(F.collect_set(F.col("start") + F.col("offset")).alias("removed"))
    )
