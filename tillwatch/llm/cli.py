"""Corpus CLI. Each command reads a Parquet table of documents and writes a new Parquet table."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.language import fit_language_model, identify_language
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_chunks import remove_repeated_chunks
from tillwatch.llm.mixing import mix_documents
from tillwatch.llm.near_duplicates import Similarity, drop_near_duplicates
from tillwatch.llm.packing import assemble_sequences, pack_documents
from tillwatch.llm.packing.tokens import SEQUENCE_LENGTH
from tillwatch.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    made_up_examples,
)
from tillwatch.llm.quality import clean_lines
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.runtime import build_session


def _replace_text(df: DataFrame, text_col: str, input_df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``text_col`` and restore the input schema so commands can be chained."""
    updates = {"text": F.col(text_col), "n_chars": F.length(text_col).cast("long")}
    return df.withColumns(updates).to(input_df.schema)


def clean(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove non-prose lines and drop documents that lose too much content."""
    return _replace_text(clean_lines(docs).where("kept"), "clean_text", docs)


def licenses(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the license notices in each document."""
    return scan_licenses(docs)


def languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Predict each document's language, training on LABELLED or on the documents' own labels."""
    labelled = (
        docs.sparkSession.read.parquet(options.labelled) if options.labelled else docs
    )
    return identify_language(docs, fit_language_model(labelled))


def redact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Redact PII with a model trained on the spans in LABELLED or on synthetic examples."""
    spark = docs.sparkSession
    labelled = (
        spark.read.parquet(options.labelled)
        if options.labelled
        else made_up_examples(spark)
    )
    return _replace_text(
        find_personal_data(docs, fit_span_model(labelled)), "redacted_text", docs
    )


def dedup_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return _replace_text(remove_repeated_chunks(docs), "clean_text", docs)


def dedup_passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """List each document's words after removing previously seen passages of WINDOW words."""
    return remove_repeated_passages(docs, options.window)


def dedup_documents(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document per near-duplicate cluster, using PERCENT as the similarity threshold."""
    return drop_near_duplicates(docs, Similarity(options.percent))


def mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Downsample or upsample documents so each source's share of words matches its weight."""
    return mix_documents(docs, docs.sparkSession.read.parquet(options.weights))


def pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into sequences of LENGTH token IDs."""
    packed_df = pack_documents(docs, options.tokenizer, options.length)
    return assemble_sequences(packed_df, options.length)


_OPTIONS = {
    "--documents": dict(required=True, help="Parquet table with doc_id and text"),
    "--out": dict(
        required=True, help="path of the Parquet table to write; it must not exist"
    ),
    "--labelled": dict(help="Parquet table to learn from"),
    "--window": dict(type=int, default=13),
    "--percent": dict(type=int, default=80),
    "--weights": dict(required=True, help="Parquet table with source and weight"),
    "--tokenizer": dict(
        help="file of the tokenizers library; by default one in TOKENIZER_DIR"
    ),
    "--length": dict(type=int, default=SEQUENCE_LENGTH),
}

_COMMANDS = {
    "clean": (clean, ""),
    "licenses": (licenses, ""),
    "languages": (languages, "--labelled"),
    "redact": (redact, "--labelled"),
    "dedup-lines": (dedup_lines, ""),
    "dedup-passages": (dedup_passages, "--window"),
    "dedup-documents": (dedup_documents, "--percent"),
    "mix": (mix, "--weights"),
    "pack": (pack, "--tokenizer --length"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(
        "tillwatch.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in ("--documents", *flags.split(), "--out"):
            subparser.add_argument(flag, **_OPTIONS[flag])
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.job(spark.read.parquet(options.documents), options).write.parquet(
        options.out
    )
