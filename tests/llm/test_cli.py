"""Tests for chaining corpus CLI commands, each reading the previous command's output."""

from tests.llm.corpora import documents, make_prose
from tillwatch.llm import cli


def test_clean_redact_and_pack(spark, tmp_path):
    # The email address is fictitious.
    texts = [
        f"Home | News | Shop\n{make_prose(0, 40)} Write to jo@example.org soon.",
        "too short",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/raw")
    for source, command in (("raw", "clean"), ("clean", "redact"), ("redact", "pack")):
        cli.main(
            [
                command,
                "--documents",
                f"{tmp_path}/{source}",
                "--out",
                f"{tmp_path}/{command}",
            ]
        )
    redacted_text = f"{make_prose(0, 40)} Write to <EMAIL> soon."
    assert spark.read.parquet(f"{tmp_path}/redact").first() == (
        0,
        redacted_text,
        None,
        None,
        len(redacted_text),
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/pack").collect()
    assert (sequence.doc_ids, len(sequence.ids)) == ([0], 4 * 1024)
