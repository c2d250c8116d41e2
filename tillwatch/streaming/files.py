"""Score CSV files as they arrive; re-uploading a file name replaces its predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.columns import MAIN_MODELS
from tillwatch.models.bundle import Bundle
from tillwatch.plans.intake import get_rejected_files
from tillwatch.plans.scoring import score_records
from tillwatch.runtime import checkpoint, run_concurrently
from tillwatch.sources.csv_files.headers import validate_file_headers
from tillwatch.sources.csv_files.pieces import read_chunks_from_table
from tillwatch.sources.csv_files.records import parse_feature_records
from tillwatch.streaming.keyed_table import KeyedTable
from tillwatch.streaming.running import start


def prediction_table(output_dir: str) -> KeyedTable:
    """Return the table of predictions for the current version of each file name."""
    return KeyedTable(
        f"{output_dir}/predictions",
        "file_name string, row_no bigint, file_id bigint, ensemble double, prediction string",
        ("file_name",),
    )


def current_file_table(output_dir: str) -> KeyedTable:
    """Return the table that tracks the latest accepted upload for each file name."""
    return KeyedTable(
        f"{output_dir}/current_files",
        "file_name string, uploaded_at timestamp_ntz, file_id bigint",
        ("file_name",),
    )


def rejected_file_table(output_dir: str) -> KeyedTable:
    """Return the table of rejected files and their missing features.

    A rejected file never replaces existing predictions.
    """
    return KeyedTable(
        f"{output_dir}/refused_files",
        "file_id bigint, file_name string, missing string, n_records bigint",
        ("file_id",),
    )


def _filter_newer_files(accepted_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the latest accepted file per name, if it is newer than the current version."""
    version = F.struct("uploaded_at", "file_id")
    return (
        accepted_df.groupBy("file_name")
        .agg(F.max(version).alias("arrived"))
        .join(
            current_df.select("file_name", version.alias("current")),
            "file_name",
            "left",
        )
        .where("current IS NULL OR arrived > current")
        .select("file_name", "arrived.*")
    )


def start_file_predictions(
    files_df: DataFrame, bundle: Bundle, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`prediction_table`.

    A late-arriving file that is older than the current version is skipped without being scored.
    """
    bundle = bundle.only(MAIN_MODELS)
    features = bundle.scaler.features
    current_table = current_file_table(output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        validated_df = checkpoint(
            validate_file_headers(read_chunks_from_table(batch_df), features)
        )
        newer_df = checkpoint(
            _filter_newer_files(
                validated_df.where("accepted"), current_table.read(spark, batch_id)
            )
        )
        contents_df = batch_df.join(newer_df, "file_id", "left_semi")
        scored_df = score_records(
            parse_feature_records(read_chunks_from_table(contents_df), features), bundle
        )
        predictions_df = scored_df.select(
            "file_name", "row_no", "file_id", "ensemble", "prediction"
        )
        run_concurrently(
            spark,
            lambda: prediction_table(output_dir).upsert(
                predictions_df, batch_id, cleared=newer_df
            ),
            lambda: current_table.upsert(newer_df, batch_id),
            lambda: rejected_file_table(output_dir).upsert(
                get_rejected_files(validated_df).drop("reason"), batch_id
            ),
        )

    return start(
        files_df.sparkSession,
        files_df.writeStream.foreachBatch(process_batch),
        output_dir,
        interval,
    )
