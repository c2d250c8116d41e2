"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_prose,
    with_conflicting_columns,
)
from tillwatch.llm.tables import DOCUMENT_COLUMNS, materialize_to_parquet


def test_each_stage_processes_previous_stage_output(spark):
    footer = "\n".join(make_prose(-line, 8) for line in range(1, 20))
    texts = {
        **{
            doc_id: make_prose(doc_id, 60, ("en", "fr")[doc_id % 2])
            for doc_id in range(20, 60)
        },
        1: None,
        2: "1234 ...",
        4: f"{make_prose(101, 200)}\n{footer}",
        6: f"{make_prose(102, 200)}\n{footer}",
        8: f"{make_prose(101, 200)}\n{footer}",
        10: make_prose(103, 5000),
        12: apply_random_edits(make_prose(103, 5000), 0, 20),
        None: make_prose(104, 50),
    }
    ids = [*texts, 20]
    docs = documents(
        spark,
        [texts[doc_id] for doc_id in ids],
        ids=ids,
        lang=[doc_id and ("en", "fr")[doc_id % 2] for doc_id in ids],
        source=[doc_id and ("long", "short")[doc_id >= 20] for doc_id in ids],
    )
    docs = with_conflicting_columns(
        docs, "score", "clean_text", "kept", "copies", "ids"
    )
    stage_rows = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, "unused"), name)
        assert name == "packing" or tuple(docs.columns) == DOCUMENT_COLUMNS
        stage_rows[name] = docs.collect()
    stage_ids = {
        name: [row.doc_id for row in rows] for name, rows in stage_rows.items()
    }

    assert set(texts) - set(stage_ids["language_id"]) == {1, 2}
    assert set(stage_ids["language_id"]) - set(stage_ids["line_dedup"]) == {8}
    modified_ids = [
        row.doc_id for row in stage_rows["line_dedup"] if row.text != texts[row.doc_id]
    ]
    assert modified_ids == [6] and all(
        row.n_chars == len(row.text) for row in stage_rows["line_dedup"]
    )
    assert set(stage_ids["line_dedup"]) - set(stage_ids["near_dedup"]) == {12}
    assert (stage_ids["line_dedup"].count(20), stage_ids["near_dedup"].count(20)) == (
        2,
        1,
    )
    assert {stage_ids["source_mixing"].count(doc_id) for doc_id in range(20, 60)} == {
        2,
        3,
    }
    packed_doc_ids = [row.doc_id for row in stage_rows["packing"] if row.start == 0]
    assert sorted(packed_doc_ids, key=str) == sorted(
        stage_ids["source_mixing"], key=str
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
