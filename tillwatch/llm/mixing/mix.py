"""Compute per-document copy counts from source weights and resample the corpus accordingly."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import Words, slices
from tillwatch.llm.mixing.balancing import solve_tilts, expected_copies
from tillwatch.llm.mixing.rounding import Rounding
from tillwatch.llm.mixing.targets import SourceJoiner, source_key, with_targets
from tillwatch.llm.tables import wrap_in_row_struct, materialize_to_parquet
from tillwatch.llm.workers import prepare_workers
from tillwatch.operators.fences import with_column_evaluated_once
from tillwatch.runtime import checkpoint

_SLICE_BYTES = 1 << 20


def plan_mix(
    docs: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Compute document copy counts so that each source's share of words matches its ``weight``.

    The mix has the same word count as the corpus and at most ``max_copies`` copies of any document.
    Texts are read once to count words and are never shuffled. Returns one row per input row, with
    ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` (words
    sampled), ``source``, the balanced sampling ``rate``, and ``copies`` (the rate rounded up or
    down). The result is deterministic for a given seed.

    A null source is treated like any other source, and sources missing from ``weights`` get weight
    0. Null texts and texts without words have size 0 and are never sampled; long texts are never
    split. Ids may be null or duplicated: rows with the same id, source and text are all counted and
    get the same copy count. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sizes = _build_size_table(
        _with_document_sizes(docs.select("doc_id", "source", "text"))
    )
    return (
        _with_copies(sizes, sizes, weights, max_copies, seed)
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "n_docs")))
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "document.source",
            "rate",
            "copies",
        )
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Resample ``docs`` using the copy counts of :func:`plan_mix`, preserving all columns.

    A second scan derives each document's copy count from a few per-source values. Texts are
    shuffled only if the source table or the per-document corrections are too large to broadcast.
    """
    rows = _with_document_sizes(docs)
    return (
        _with_copies(rows, _build_size_table(rows), weights, max_copies, seed)
        .withColumn(
            "copy", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        )
        .select("row.*")
    )


def _with_document_sizes(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct; add ``size``, ``source_key`` and the ``document`` key."""
    prepare_workers(docs.sparkSession)
    rows = with_column_evaluated_once(
        wrap_in_row_struct(docs, ()),
        "size",
        F.arrow_udf(_count_words, "long")("row.text"),
    )
    document_key = F.struct(
        "row.doc_id", "row.source", F.xxhash64("row.text").alias("hash")
    )
    return rows.withColumns(
        {"document": document_key, "source_key": source_key("row.source")}
    )


def _count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text. Spark's regex functions would allocate a string per word."""
    counts = [
        np.diff(Words.of(texts[batch_slice]).bounds)
        for batch_slice in slices(texts, _SLICE_BYTES)
    ]
    return pa.array(np.concatenate(counts))


def _build_size_table(rows: DataFrame) -> DataFrame:
    counts_df = rows.groupBy("document", "source_key", "size").agg(
        F.count("*").alias("n_docs")
    )
    return materialize_to_parquet(counts_df, "sizes")


def _with_copies(
    rows: DataFrame, sizes: DataFrame, weights: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Fit rates and rounding on ``sizes``, then add ``copies`` to the same documents' ``rows``."""
    words = (F.col("size") * F.col("n_docs")).alias("words")
    histogram = sizes.groupBy("source_key", "size").agg(F.sum("n_docs").alias("n_docs"))
    histogram = materialize_to_parquet(histogram, "size-histogram")

    source_weights = weights.groupBy(source_key("source").alias("source_key")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = checkpoint(
        histogram.groupBy("source_key")
        .agg(F.sum(words).alias("source_size"), F.sum("n_docs").alias("n_docs"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    per_source = SourceJoiner(sources.count())
    tilts = solve_tilts(
        histogram, with_targets(sources, max_copies), per_source, max_copies
    )

    def with_rate(df: DataFrame) -> DataFrame:
        joined_df = per_source.attach(df, tilts, "document")
        return joined_df.withColumn("rate", expected_copies(max_copies))

    rounding = Rounding.fit(
        with_rate(sizes).select("*", words), per_source, max_copies, seed
    )
    return rounding.with_copies(with_rate(rows))
