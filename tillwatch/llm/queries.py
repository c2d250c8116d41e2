"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.language import fit_language_model, identify_language
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_chunks import remove_repeated_chunks
from tillwatch.llm.mixing import cycling_weights, plan_mix
from tillwatch.llm.near_duplicates import Similarity, find_near_duplicates
from tillwatch.llm.packing import cut_pieces, place_pieces
from tillwatch.llm.personal_data import (
    KINDS,
    RULE_KINDS,
    find_personal_data,
    fit_span_model,
    made_up_examples,
)
from tillwatch.llm.quality import clean_lines
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.tables import read_documents
from tillwatch.llm.top_k import quantize, top_inner_products


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    return clean_lines(_read_texts(spark, data_dir)).drop("text", "clean_text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices detected in each document, with the matched text."""
    return scan_licenses(_read_texts(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth are ``held_out`` of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    pieces = cut_pieces(_read_texts(spark, data_dir))
    return place_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word passages and return word counts and a digest of each remaining text."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (at least 85% similarity) and ``kept`` flag."""
    return find_near_duplicates(_read_texts(spark, data_dir), Similarity(percent=85))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling through 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cycling_weights(docs))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_texts(spark, data_dir)).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span.kind), span.start, label
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry)).label, ","
        )

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    model = fit_span_model(made_up_examples(spark))
    return find_personal_data(_read_texts(spark, data_dir), model).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
