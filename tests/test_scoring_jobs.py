"""Tests for the upload, CSV file and request scoring jobs and their output tables."""

import csv
import io
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.comparing import assert_same_rows, get_physical_plan, override_conf
from tillwatch.columns import DETECTORS, SCORE_NAMES
from tillwatch.errors import BundleError, MissingColumnsError
from tillwatch.plans import scoring
from tillwatch.runtime import create_local_dataframe
from tillwatch.sources.exports import write_annotated_files


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame(builders.make_uploads())


def parse_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


def test_upload_job_scores_or_quarantines_every_transaction(
    spark, uploads, stored_bundle, out
):
    predictions_df = scoring.write_upload_predictions(
        uploads, stored_bundle, out, threshold=0.1
    )
    assert predictions_df.columns == [*uploads.columns, *SCORE_NAMES, "prediction"]
    assert predictions_df.where("(ensemble >= 0.1) != (prediction = 'FRAUD')").isEmpty()
    assert dict(
        spark.read.parquet(f"{out}/set_aside").select("txn_id", "reason").collect()
    ) == {
        1044: "log_amount: not_finite",
        1045: "log_amount: missing",
        1046: "v7: missing; v9: not_finite",
    }
    totals = (
        spark.read.parquet(f"{out}/upload_report")
        .drop("upload_id")
        .groupBy()
        .sum()
        .first()
    )
    assert tuple(totals) == (
        59,
        predictions_df.where("prediction = 'FRAUD'").count(),
        3,
    )


def test_detector_scores_are_zero_for_single_row_and_identical_row_batches(
    uploads, stored_bundle
):
    scored_df = scoring.score_uploads(uploads, stored_bundle).where(
        "upload_id IN (7, 8)"
    )
    assert scored_df.select(*DETECTORS).collect() == [(0, 0, 0)] * 3


def test_model_outputs_are_independent_of_arrow_batch_size(spark, stored_bundle):
    vectors_df = builders.make_vector_df(
        spark, np.random.default_rng(0).normal(size=(70, 30))
    ).coalesce(1)
    expected = stored_bundle.outputs(vectors_df).toArrow()
    for batch_size in ("1", "3"):
        with override_conf(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert_same_rows(stored_bundle.outputs(vectors_df), expected, tolerance=0)


def test_extreme_values_do_not_affect_other_rows(uploads, stored_bundle):
    extreme_df = uploads.withColumn(
        "v28", F.when(F.col("txn_id") == 1040, 1.7e308).otherwise(F.col("v28"))
    )
    scored_df, baseline_df = (
        scoring.score_uploads(df, stored_bundle) for df in (extreme_df, uploads)
    )
    assert_same_rows(
        scored_df.where("txn_id != 1040"),
        baseline_df.where("txn_id != 1040"),
        tolerance=0,
    )
    assert scored_df.where("txn_id = 1040").first().prediction is not None


def test_all_models_share_one_arrow_eval_python_node(uploads, stored_bundle):
    plan = get_physical_plan(
        stored_bundle.outputs(scoring.build_upload_vectors(uploads, stored_bundle))
    )
    assert plan.count(") ArrowEvalPython") == 1


def test_labels_and_derived_columns_are_optional(uploads, stored_bundle):
    full_df = uploads.where("txn_id < 1040")
    minimal_df = full_df.drop("is_fraud", "log_amount", "time_hour", "memo")
    scored_df = scoring.score_uploads(minimal_df, stored_bundle)
    assert_same_rows(
        scored_df,
        scoring.score_uploads(full_df, stored_bundle).select(scored_df.columns),
    )


def test_invalid_arguments_raise_descriptive_errors(uploads, stored_bundle):
    with pytest.raises(MissingColumnsError, match="v3, v7, log_amount$"):
        scoring.score_uploads(
            uploads.drop("v3", "v7", "amount", "log_amount", "time_hour"), stored_bundle
        )
    with pytest.raises(ValueError, match="from 0.1 to 0.9"):
        scoring.score_uploads(uploads, stored_bundle, threshold=0.95)
    with pytest.raises(BundleError, match="no model isolation_forest"):
        scoring.score_uploads(uploads, stored_bundle.only(["boost_leafwise"]))


def test_scored_csv_files_preserve_input_columns(spark, stored_bundle, out):
    files = builders.make_csv_files()
    scored_df = scoring.write_file_predictions(
        spark, spark.createDataFrame(files), stored_bundle, out
    )

    memo_file = files.to_pylist()[3]
    input_rows = parse_csv(memo_file["csv_text"])
    (part,) = Path(out, "prediction_files", f"file_id={memo_file['file_id']}").rglob(
        "part-*"
    )
    header, *records = parse_csv(part.read_bytes().decode())
    assert header == [*input_rows[0], *SCORE_NAMES, "Prediction"]
    assert [record[:-9] for record in records] == input_rows[1:]
    expected = (
        scored_df.where(F.col("file_id") == memo_file["file_id"])
        .orderBy("row_no")
        .collect()
    )
    assert [(*map(float, r[-9:-1]), r[-1]) for r in records] == [
        row[2:] for row in expected
    ]

    rejected = dict(
        spark.read.parquet(f"{out}/refused_files")
        .select("file_id", "missing")
        .collect()
    )
    assert rejected[89] == "V3,V17,log_amount"
    accepted = spark.read.parquet(f"{out}/file_report").where("accepted").collect()
    assert len(accepted) + len(rejected) == files.num_rows
    assert len(list(Path(out, "prediction_files").glob("file_id=*"))) == len(accepted)
    assert all(file.n_loaded == file.n_scored + file.n_set_aside for file in accepted)
    assert (
        sum(file.n_flagged for file in accepted)
        == scored_df.where("prediction = 'FRAUD'").count()
    )
    assert (
        sum(file.n_set_aside for file in accepted)
        == spark.read.parquet(f"{out}/bad_records").count()
    )


def test_large_file_is_split_into_part_files_with_headers(spark, out):
    files_df = create_local_dataframe(
        spark, [(1, "a,b")], "file_id bigint, header_line string"
    )
    scored_df = spark.range(1, 6).selectExpr(
        "1L AS file_id",
        "id AS row_no",
        "concat(id, ',x') AS record",
        "1e-4 AS s",
        "'FRAUD' AS prediction",
    )
    write_annotated_files(files_df, scored_df, ["s"], out, records_per_part=3)
    assert sorted(part.read_text().split() for part in Path(out).rglob("part-*")) == [
        ["a,b,s,Prediction", *(f"{row_no},x,0.0001,FRAUD" for row_no in row_numbers)]
        for row_numbers in ((1, 2, 3), (4, 5))
    ]


def test_invalid_requests_are_quarantined_with_a_reason(spark, stored_bundle, out):
    scorecards_df = scoring.write_scorecards(
        spark.createDataFrame(builders.make_requests()), stored_bundle, out
    )
    reason_counts_df = spark.read.parquet(f"{out}/set_aside").groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {
        "malformed": 6,
        "not_a_number": 2,
        "negative_amount": 1,
    }
    assert scorecards_df.count() == 33 * 8
