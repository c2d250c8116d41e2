"""Tests that task memory stays bounded regardless of partition size and vocabulary size."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_prose
from tillwatch.llm.language import fit_language_model, identify, identify_language
from tillwatch.llm.mixing import cycling_weights, mix, plan_mix
from tillwatch.llm.near_duplicates import find_near_duplicates, signatures
from tillwatch.llm.packing import cut_pieces, tokens

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


def run_language_id(docs):
    labelled_df = documents(docs.sparkSession, [make_prose(0, 20)], lang=["en"])
    return identify_language(docs, fit_language_model(labelled_df))


def run_mix_planning(docs):
    return plan_mix(docs, cycling_weights(docs))


@pytest.mark.parametrize(
    ("operator", "module", "receiver"),
    [
        (run_language_id, identify, "profiles"),
        (find_near_duplicates, signatures, "slices"),
        (run_mix_planning, mix, "_count_words"),
        (cut_pieces, tokens, "slices"),
    ],
)
def test_arrow_batch_size_is_bounded_for_long_texts(
    spark, monkeypatch, operator, module, receiver
):
    original_func = getattr(module, receiver)

    def with_size_check(texts, *args):
        if texts.nbytes > 5 << 20:
            raise MemoryError(f"A batch of {texts.nbytes:,} bytes")
        return original_func(texts, *args)

    monkeypatch.setattr(module, receiver, with_size_check)
    # Synthetic data: 120 texts of 100 KB each in a single partition.
    text_expr = "repeat(concat(repeat('x', 97), id, ' '), 1000) AS text"
    docs = (
        spark.newSession()
        .range(0, 120, 1, 1)
        .selectExpr("id AS doc_id", "'a' AS source", text_expr)
    )
    assert {row.doc_id for row in operator(docs).collect()} == set(range(120))


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    cut_pieces(documents(session, ["one"]))
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_cache_lookup_allocates_little_memory_per_cached_word(definition):
    encoder = tokens.CachingEncoder(definition)
    n_words = 100_000
    encoder.encode(pa.array([" ".join(f"word{i}" for i in range(n_words))]))
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    encoder.encode(pa.array(["word0 word7 word99999"]))
    assert pool.total_bytes_allocated() - bytes_before < 8 * n_words


@pytest.mark.parametrize("limit", ["_MAX_KNOWN_WORDS", "_MAX_KNOWN_BYTES"])
def test_encodes_words_beyond_cache_limit(definition, monkeypatch, limit):
    monkeypatch.setattr(tokens, limit, 50)
    encoder = tokens.CachingEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for text in (
        make_prose(0, 3),
        make_prose(0, 200),
        "",
        make_prose(1, 200, "fr"),
        make_prose(0, 200),
    ):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    cached_words = encoder._words.to_pylist()
    assert 3 < len(cached_words) <= tokens._MAX_KNOWN_WORDS
    assert sum(map(len, cached_words)) <= tokens._MAX_KNOWN_BYTES
