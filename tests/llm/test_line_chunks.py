"""Tests for content-defined chunking and deduplication of line chunks."""

from itertools import accumulate, pairwise, product
from random import Random

from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, override_conf
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_sorted_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.line_chunks import split_into_chunks, remove_repeated_chunks

SHARED_LINES = [make_prose(seed, 6) for seed in range(60)]


def test_chunk_boundaries_are_shift_resistant(spark):
    texts = [
        "\n".join([*map(str, range(offset)), *SHARED_LINES]) for offset in range(6)
    ]
    chunked_df = documents(spark, texts).select(
        "doc_id", split_into_chunks(F.col("text"), 2).alias("chunks")
    )
    rows = collect_sorted_by_id(chunked_df)
    for row, text in zip(rows, texts, strict=True):
        assert sum(row.chunks, []) == text.split("\n")
        assert min(map(len, row.chunks)) >= 2
        assert row.chunks[2 - len(rows[0].chunks) :] == rows[0].chunks[2:]


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    rng, lines = Random(0), ["a", "b", "b ", "", "c"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(60)),
        *("\n".join([make_prose(-n, 3)] * n + SHARED_LINES[n:]) for n in range(8)),
        *["footer one\nfooter two"] * 400,
        "\n".join(str(i % 15_000) for i in range(20_000)),
    ]
    docs = documents(spark, texts).withColumn(
        "chunks", split_into_chunks(F.col("text"), 2)
    )
    cleaned_df = remove_repeated_chunks(docs)
    assert_native_plan(cleaned_df)

    first_occurrence_ends = {}
    rows = collect_sorted_by_id(cleaned_df)
    assert len(rows) == len(texts)
    for row in rows:
        lines, removed_indices = (row.text or "").split("\n"), set()
        chunk_spans = list(pairwise(accumulate(map(len, row.chunks), initial=0)))
        non_blank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for start, end in sorted(
            [*chunk_spans, *((i, j + 1) for i, j in pairwise(non_blank_indices))]
        ):
            span_lines = tuple(lines[start:end])
            is_duplicate = first_occurrence_ends.setdefault(
                span_lines, (row.doc_id, end)
            ) <= (row.doc_id, start)
            if (
                is_duplicate
                and sum(bool(split_words(line)) for line in span_lines) >= 2
            ):
                removed_indices.update(range(start, end))
        expected_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        assert row.clean_text == (
            None if row.text is None else "\n".join(expected_lines)
        )
        assert row.n_removed_chunks == sum(
            not removed_indices.isdisjoint(range(*span)) for span in chunk_spans
        )
        assert row.n_lines - row.n_removed_lines == (
            0 if row.text is None else len(expected_lines)
        )


def test_fully_removes_duplicate_blocks_of_two_to_ten_lines(spark):
    texts, expected = [], []
    for n_lines, separator, offset in product(range(2, 11), ("\n", "\n\n"), range(10)):
        block = separator.join(f"block {len(texts)} line {n}" for n in range(n_lines))
        for n_before, is_duplicate in ((3, False), (offset, True)):
            unique_lines = [f"text {len(texts)} line {n}" for n in range(9)]
            texts.append(
                "\n".join([*unique_lines[:n_before], block, *unique_lines[n_before:]])
            )
            expected.append("\n".join(unique_lines) if is_duplicate else texts[-1])
    rows = collect_sorted_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert (
        sum(row.clean_text != text for row, text in zip(rows, expected, strict=True))
        == 0
    )


def test_keeps_single_lines_and_spans_overlapping_first_occurrence(spark):
    texts = ["a\na\na", "b\nb\nb\nb\nb", "c\n\na\n\nd", "e\n\na\n\nf"]
    rows = collect_sorted_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert [row.clean_text for row in rows] == [texts[0], "b\nb", *texts[2:]]


def test_texts_are_shuffled_once(spark, out):
    documents(spark, ["a\nb"] * 2).write.parquet(out)
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_conf(spark, static_plan_conf):
        cleaned_df = remove_repeated_chunks(spark.read.parquet(out)).select(
            "lang", "clean_text"
        )
        assert get_physical_plan(cleaned_df).count(") Scan parquet") == 1


def test_handles_edge_case_inputs(spark):
    docs = documents(spark, ["a\nb"] * 4 + ["c\nd"], ids=[1, 1, None, 2, 2])
    cleaned_df = remove_repeated_chunks(
        with_conflicting_columns(docs, "document", "removed", "clean_text")
    )
    assert sorted(
        cleaned_df.select("doc_id", "clean_text", "removed").fillna(99).collect()
    ) == [
        (1, "a\nb", "mine"),
        (1, "a\nb", "mine"),
        (2, "", "mine"),
        (2, "c\nd", "mine"),
        (99, "", "mine"),
    ]
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
