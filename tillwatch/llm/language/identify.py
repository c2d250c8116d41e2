"""Predict each document's language from its full text in a single scan, without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.language.features import has_letter, profiles
from tillwatch.llm.language.model import LanguageModel
from tillwatch.llm.tables import wrap_in_row_struct
from tillwatch.llm.workers import prepare_workers
from tillwatch.operators.fences import with_column_evaluated_once

UNDETERMINED = "und"

_RESULTS = ("lang_pred", "score", "family")
_GUESS = "struct<lang_pred: string, score: double, family: string>"


def _predict_language(text: Column, model: LanguageModel) -> Column:
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(UNDETERMINED)).cast(
        _GUESS
    )
    if not model.languages:
        return undetermined

    @F.arrow_udf(_GUESS)
    def predict(texts: pa.Array) -> pa.Array:
        field_chunks = zip(*map(model.predict, profiles(texts)), strict=True)
        return pa.StructArray.from_arrays(
            [np.concatenate(chunks) for chunks in field_chunks], _RESULTS
        )

    return F.when(has_letter(text), predict(F.make_valid_utf8(text))).otherwise(
        undetermined
    )


def _with_prediction(rows: DataFrame, model: LanguageModel) -> DataFrame:
    prepare_workers(rows.sparkSession)
    return with_column_evaluated_once(
        rows, "guess", _predict_language(F.col("row.text"), model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``family`` columns.

    Predictions depend only on the full text, so duplicate rows get identical results and other
    columns may be null. Texts that are null or contain no letters get ``und`` with score 0, as do
    all texts if the model has no languages. Empty input produces an empty DataFrame.
    """
    return _with_prediction(wrap_in_row_struct(docs, _RESULTS), model).select(
        "row.*", "guess.*"
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents with a language score of at least ``min_score``, preserving the input columns.

    A null ``lang`` is filled with the prediction. Texts that are null or contain no letters are
    always dropped. A model with no languages cannot score the remaining texts, so all are kept.
    """
    if not model.languages:
        return docs.where(has_letter("text"))
    row_with_lang = F.col("row").withField(
        "lang", F.coalesce("row.lang", "guess.lang_pred")
    )
    return (
        _with_prediction(wrap_in_row_struct(docs.where(has_letter("text")), ()), model)
        .where(F.col("guess.score") >= min_score)
        .select(row_with_lang.alias("row"))
        .select("row.*")
    )
