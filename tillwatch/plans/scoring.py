"""Score uploaded rows, uploaded CSV files and single requests with a model bundle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import MAIN_CLASSIFIER, MAIN_MODELS
from tillwatch.functions.numeric import round_score
from tillwatch.functions.verdicts import (
    DEFAULT_THRESHOLD,
    FRAUD,
    require_valid_threshold,
    risk_band,
    threshold_or_default,
)
from tillwatch.models.bundle import Bundle, require_models
from tillwatch.models.shapley import with_shapley_values
from tillwatch.operators.attribution import reasons_for_suspicion
from tillwatch.operators.copies import deduplicate_and_repartition
from tillwatch.operators.curves import Steps
from tillwatch.operators.ensembles import with_prediction, with_rounded_scores
from tillwatch.operators.normalising import normalise_per_batch
from tillwatch.operators.score_logs import unpivot_scores
from tillwatch.operators.validation import require_columns
from tillwatch.plans.intake import select_bad_records, get_rejected_files
from tillwatch.runtime import checkpoint, new_work_dir, run_concurrently
from tillwatch.sources.csv_files.headers import validate_file_headers
from tillwatch.sources.csv_files.pieces import read_chunks
from tillwatch.sources.csv_files.records import parse_feature_records
from tillwatch.sources.exports import read_csv, write_annotated_files, write_csv
from tillwatch.sources.requests import VALID, parse_requests
from tillwatch.sources.tables import write_and_read, write_tables


def _score_within_batches(
    vectors_df: DataFrame,
    bundle: Bundle,
    batch_col: str,
    row_key: str,
    threshold: Column | float,
) -> DataFrame:
    """Add all scores and the prediction, normalising detector scores per ``batch_col`` value."""
    require_models(bundle.names, MAIN_MODELS)
    # Stage as Parquet rather than a checkpoint so the range computation gets column pruning.
    staging_dir = new_work_dir(vectors_df.sparkSession, "outputs")
    outputs_df = write_and_read(bundle.outputs(vectors_df), staging_dir)
    return with_prediction(
        normalise_per_batch(outputs_df, bundle.detectors, [batch_col], row_key),
        threshold,
    )


def _count_predictions(
    scored_df: DataFrame, invalid_df: DataFrame, batch_col: str
) -> DataFrame:
    combined_df = scored_df.select(batch_col, "prediction").union(
        invalid_df.select(batch_col, F.lit(None))
    )
    return combined_df.groupBy(batch_col).agg(
        F.count("prediction").alias("n_scored"),
        F.count_if(F.col("prediction") == FRAUD).alias("n_flagged"),
        F.count_if(F.isnull("prediction")).alias("n_set_aside"),
    )


def build_upload_vectors(uploads_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Deduplicate uploads by ``txn_id`` and return scorable rows with standardised vectors."""
    return bundle.scaler.scorable(deduplicate_and_repartition(uploads_df, "txn_id"))


def score_uploads(
    uploads_df: DataFrame, bundle: Bundle, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add unrounded scores and a ``prediction`` to the input, treating each upload as one batch."""
    require_valid_threshold(threshold)
    require_columns(uploads_df, ["txn_id", "upload_id"])
    return _score_within_batches(
        build_upload_vectors(uploads_df, bundle),
        bundle,
        "upload_id",
        "txn_id",
        threshold,
    )


def write_upload_predictions(
    uploads_df: DataFrame,
    bundle: Bundle,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    rounded: bool = True,
) -> DataFrame:
    """Write ``predictions``, ``set_aside`` and ``upload_report``; return ``predictions``."""
    scored_df = score_uploads(uploads_df, bundle, threshold)
    output_df = with_rounded_scores(scored_df, bundle.scores) if rounded else scored_df
    unscorable_df = bundle.scaler.unscorable(uploads_df).dropDuplicates(["txn_id"])
    predictions_df, invalid_df = run_concurrently(
        uploads_df.sparkSession,
        lambda: write_and_read(output_df, f"{output_dir}/predictions"),
        lambda: write_and_read(unscorable_df, f"{output_dir}/set_aside"),
    )
    write_tables(
        output_dir,
        {"upload_report": _count_predictions(predictions_df, invalid_df, "upload_id")},
    )
    return predictions_df


def export_upload_predictions(
    uploads_df: DataFrame,
    bundle: Bundle,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write the scored uploads as CSV to ``predictions_csv`` and read them back."""
    predictions_df = with_rounded_scores(
        score_uploads(uploads_df, bundle, threshold), bundle.scores
    )
    write_csv(predictions_df, f"{output_dir}/predictions_csv")
    return read_csv(
        uploads_df.sparkSession, f"{output_dir}/predictions_csv", predictions_df.schema
    )


def evaluate_on_uploads(uploads_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute AUC metrics, confusion counts and cost per score on the labelled uploaded rows."""
    labelled_df = score_uploads(uploads_df, bundle).where("is_fraud IN (0, 1)")
    return Steps.of(
        unpivot_scores(labelled_df, bundle.scores, "is_fraud"), ("model", "model_no")
    ).outcomes()


def explain_flagged(
    uploads_df: DataFrame, bundle: Bundle, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the features that contribute most towards fraud for each flagged transaction.

    Shapley values are computed only for flagged rows.
    """
    scored_df = score_uploads(uploads_df, bundle.only(MAIN_MODELS), threshold)
    flagged_df = bundle.scaler.scorable(scored_df.where(F.col("prediction") == FRAUD))
    attributions_df = with_shapley_values(flagged_df, bundle.model(MAIN_CLASSIFIER))
    return reasons_for_suspicion(attributions_df, bundle.scaler.features).select(
        "txn_id", "place", "upload_id", "ensemble", "feature", "shapley"
    )


def score_records(records_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add rounded scores and predictions to CSV records.

    Each file is treated as one batch with its own threshold.
    """
    vectors_df = bundle.scaler.scorable(records_df).drop(
        *bundle.scaler.features, "well_formed", "supplied"
    )
    scored_df = _score_within_batches(
        vectors_df, bundle, "file_id", "row_no", threshold_or_default("threshold")
    )
    return with_rounded_scores(scored_df, bundle.scores)


def write_file_predictions(
    spark: SparkSession,
    source: DataFrame | str,
    bundle: Bundle,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score a DataFrame of CSV file contents or a directory of CSV files; return per-record scores.

    Writes ``prediction_files``, ``refused_files``, ``bad_records`` and ``file_report``.
    ``threshold`` is the default for files that do not specify their own.
    """
    require_valid_threshold(threshold)
    chunks_df = read_chunks(spark, source, threshold)
    file_status_df = checkpoint(
        validate_file_headers(chunks_df, bundle.scaler.features)
    )
    accepted_df = file_status_df.where("accepted")
    records_df = checkpoint(parse_feature_records(chunks_df, bundle.scaler.features))
    scored_df = score_records(records_df, bundle)
    bad_records_df = select_bad_records(bundle.scaler.unscorable(records_df))
    report_df = (
        file_status_df.selectExpr(
            "file_id", "file_name", "accepted", "missing", "n_records AS n_loaded"
        )
        .join(
            _count_predictions(scored_df, bad_records_df, "file_id"), "file_id", "left"
        )
        .fillna(0)
    )
    tables = {
        "refused_files": get_rejected_files(file_status_df),
        "bad_records": bad_records_df,
        "file_report": report_df,
    }
    run_concurrently(
        spark,
        lambda: write_annotated_files(
            accepted_df, scored_df, bundle.scores, f"{output_dir}/prediction_files"
        ),
        lambda: write_tables(output_dir, tables),
    )
    return scored_df.select("file_id", "row_no", *bundle.scores, "prediction")


def write_scorecards(
    requests_df: DataFrame, bundle: Bundle, output_dir: str
) -> DataFrame:
    """Write ``scorecards`` (one row per valid request and score) and ``set_aside`` (invalid ones).

    Each request is a single-row batch with no range to normalise over, so detectors score 0 and
    report their ``raw_score``. The streaming jobs use the bundle's stored ranges instead.
    """
    require_models(bundle.names, MAIN_MODELS)
    is_valid = F.col("status") == VALID
    parsed_df = checkpoint(
        parse_requests(deduplicate_and_repartition(requests_df, "request_id"))
    )
    invalid_df = parsed_df.where(~is_valid).select(
        *requests_df.columns, F.col("status").alias("reason")
    )
    write_tables(output_dir, {"set_aside": invalid_df})

    outputs_df = bundle.outputs(bundle.scaler.scorable(parsed_df.where(is_valid)))
    return write_and_read(
        _build_scorecard_rows(outputs_df, bundle), f"{output_dir}/scorecards"
    )


def _build_scorecard_rows(outputs_df: DataFrame, bundle: Bundle) -> DataFrame:
    def build_score_struct(model_no: int, name: str) -> Column:
        raw_score = (
            F.col("raw")[name]
            if name in bundle.detectors
            else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(name).alias("model"),
            F.lit(model_no).alias("model_no"),
            round_score(name).alias("score"),
            risk_band(F.col(name)).alias("risk"),
            F.col("prediction").alias("verdict"),
            raw_score.alias("raw_score"),
        )

    zero_scores = dict.fromkeys(bundle.detectors, F.lit(0.0))
    normalised_df = outputs_df.withColumns(
        {"raw": F.struct(*bundle.detectors), **zero_scores}
    )
    score_structs = F.array(
        *(build_score_struct(*item) for item in enumerate(bundle.scores, start=1))
    )
    return with_prediction(normalised_df, F.col("threshold")).select(
        "request_id", F.inline(score_structs)
    )
