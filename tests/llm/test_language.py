"""Tests for language identification, evaluated by accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.language import (
    fit_language_model,
    identify_language,
    keep_identified,
)
from tillwatch.llm.language.features import profiles
from tillwatch.llm.language.model import OneVsOneClassifier

LANGUAGES = list(SYLLABLES) * 25


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_prose(seed, 40, lang) for seed, lang in enumerate(LANGUAGES)]
    docs = documents(
        spark, [*texts, None, "123", "abc"], lang=[*LANGUAGES, "xx", "yy", None]
    )
    return fit_language_model(docs, texts_per_side=20)


def test_model_groups_usable_labels_by_language_family(model):
    assert {
        family: classifier.labels for family, classifier in model.languages.items()
    } == {
        "germanic": ("de", "en"),
        "romance": ("es", "fr"),
    }


def test_identifies_unseen_documents_from_full_text(spark, model):
    texts = [make_prose(1000 + seed, 6, lang) for seed, lang in enumerate(LANGUAGES)]
    mostly_french = f"{make_prose(1, 3000, 'en')} {make_prose(1, 60_000, 'fr')}"
    rows = collect_sorted_by_id(
        identify_language(documents(spark, [*texts, mostly_french]), model)
    )
    assert [row.lang_pred for row in rows] == [*LANGUAGES, "fr"]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_id(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98


def test_handles_edge_case_inputs(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 \U0001f600",
        make_prose(1, 9, "de"),
        make_prose(1, 9, "de"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[0, 1, 2, None, None]), "score", "guess"
    )
    rows = collect_sorted_by_id(identify_language(docs, model))
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3] == rows[4]
    identified_df = keep_identified(docs, model)
    assert identified_df.columns == docs.columns
    assert [(row.lang, row.score) for row in identified_df.collect()] == [
        ("de", "mine")
    ] * 2
    assert identify_language(documents(spark, []), model).collect() == []


def test_single_language_and_empty_models(spark):
    docs = documents(spark, ["some words", "..."], lang=["tlh", None])
    single_lang_model = fit_language_model(docs)
    empty_model = fit_language_model(documents(spark, []))
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(identify_language(docs, single_lang_model))
    ] == ["tlh", "und"]
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(identify_language(docs, empty_model))
    ] == ["und", "und"]
    assert [row.doc_id for row in keep_identified(docs, empty_model).collect()] == [0]


def test_ngram_vectors_are_independent_of_batching():
    texts = ["ab", None, "Ça va", "", "x  y"]
    unbatched_vectors = [
        next(profiles(pa.array([text], pa.string()))) for text in texts
    ]
    np.testing.assert_array_equal(
        next(profiles(pa.array(texts))), np.concatenate(unbatched_vectors)
    )


def test_vote_ties_are_broken_by_smallest_losing_margin():
    cyclic_classifier = OneVsOneClassifier(
        ("a", "b", "c"), np.array([[0.1], [-0.5], [0.3]])
    )
    assert cyclic_classifier.play(np.ones((1, 1)))[0].tolist() == ["b"]
