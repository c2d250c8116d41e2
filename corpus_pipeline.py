"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input data directory.
All stages except the last return only the columns of ``documents``. Handling of nulls, empty or
very long texts and duplicate rows is documented on the operator that each stage calls; every stage
accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.expressions import WORD_PATTERN
from tillwatch.llm.language import fit_language_model, keep_identified
from tillwatch.llm.line_chunks import remove_repeated_chunks
from tillwatch.llm.mixing import cycling_weights, mix_documents
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.tables import (
    DOCUMENT_COLUMNS,
    read_documents,
    materialize_to_parquet,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill in missing language labels."""
    return keep_identified(docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, recompute ``n_chars`` and drop texts this leaves without words."""
    return (
        remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
        .where(
            (F.col("n_removed_chunks") == 0) | F.col("clean_text").rlike(WORD_PATTERN)
        )
        .withColumns(
            {
                "text": F.col("clean_text"),
                "n_chars": F.length("clean_text").cast("long"),
            }
        )
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that per-source word counts follow the cycling weights 1, 2 and 3."""
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), cycling_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and assign its segments to positions in 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
