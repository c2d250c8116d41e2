"""Tests for the line filtering rules and document quality metrics."""

from collections import Counter
from random import Random

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_sorted_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.quality import clean_lines


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng, alphabet = Random(1), "aab#é   \n\r"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(900))) for _ in range(60)
    ]
    long_text = f"{make_prose(0, 60_000)}\n{make_prose(0, 50)}"
    texts = [*EDGE_CASE_TEXTS, *random_texts, long_text, "x " * 30, "!" * 100_000]
    rows = collect_sorted_by_id(clean_lines(documents(spark, texts)))
    assert [tuple(row[5:11]) for row in rows] == list(map(brute_force_counts, texts))
    assert not any(row.kept for row in rows if row.base_failed)


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    body = [
        make_prose(1, 80),
        "",
        make_prose(2, 60) + " signed",
        '"Is it so?" he asked. "Yes!"',
        "这是一句话。",
    ]
    navigation = ["Home | News | Contact", "Read more »"]
    boilerplate = ["© Made-up Ltd. All Rights Reserved."]
    punctuation = ["a heading without an end", "BUY!! NOW!! OR!! NEVER."]
    text = "\n".join([*navigation, *body[:2], *punctuation, *body[2:], *boilerplate])
    (row,) = clean_lines(documents(spark, [text])).collect()
    assert row.clean_text == "\n".join(body)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.kept


def test_rejects_document_when_removed_fraction_exceeds_limit(spark):
    sixty_chars = "a b c d e f g h i j " + "k" * 39 + "."
    texts = [f"{sixty_chars}\n{'z' * n_removed}" for n_removed in (40, 41)]
    rows = collect_sorted_by_id(clean_lines(documents(spark, texts)))
    assert [(row.kept, row.base_failed) for row in rows] == [
        (True, False),
        (False, False),
    ]
    assert rows[0].lost_share == 0.4


def test_handles_edge_case_inputs(spark):
    docs = documents(spark, [make_prose(1, 20)] * 3 + [None], ids=[1, 1, None, 2])
    rows = collect_sorted_by_id(
        clean_lines(with_conflicting_columns(docs, "kept", "LINES", "counts"))
    )
    assert [(row.doc_id, row.kept, row.LINES) for row in rows] == [
        (1, True, "mine"),
        (1, True, "mine"),
        (2, False, "mine"),
        (None, True, "mine"),
    ]
    assert clean_lines(documents(spark, [])).collect() == []


def test_plan_is_native_and_has_no_shuffle(spark):
    cleaned_df = clean_lines(documents(spark, ["text"]))
    assert_native_plan(cleaned_df)
    assert "Exchange" not in get_physical_plan(cleaned_df)
