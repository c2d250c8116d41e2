"""Compute verdicts for single-transaction requests as they arrive.

Detector scores are normalised by the range stored in the bundle, so verdicts are independent of
arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.columns import MAIN_MODELS
from tillwatch.functions.verdicts import FRAUD, verdict
from tillwatch.models.bundle import Bundle
from tillwatch.operators.copies import deduplicate_stream
from tillwatch.operators.ensembles import with_ensemble
from tillwatch.sources.requests import REQUEST_VALUE_COLUMNS, VALID, parse_requests
from tillwatch.streaming.keyed_table import KeyedTable
from tillwatch.streaming.running import start

REJECTED = "Rejected"

_VERDICT_SCHEMA = {
    "request_id": "bigint",
    "session_id": "bigint",
    **dict.fromkeys((*MAIN_MODELS, "ensemble"), "double"),
    "verdict": "string",
}


def score_requests(requests_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Deduplicate batch or streaming requests and add the main model scores and a ``verdict``.

    Invalid requests are ``Rejected`` and have null scores. They are zero-filled and passed through
    the models, so valid and invalid requests share one query plan and one deduplication state.
    """
    parsed_df = parse_requests(deduplicate_stream(requests_df, "request_id")).fillna(
        0.0, REQUEST_VALUE_COLUMNS
    )
    scored_df = bundle.only(MAIN_MODELS).independent_scores(
        bundle.scaler.scorable(parsed_df)
    )
    valid_scores = {
        name: F.when(F.col("status") == VALID, F.col(name)) for name in MAIN_MODELS
    }
    return with_ensemble(scored_df.withColumns(valid_scores)).withColumn(
        "verdict",
        F.coalesce(verdict(F.col("ensemble"), F.col("threshold")), F.lit(REJECTED)),
    )


def start_verdicts(
    requests_df: DataFrame, bundle: Bundle, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each request's verdict exactly once; see :func:`read_verdicts`."""
    verdicts_df = score_requests(requests_df, bundle).select(*_VERDICT_SCHEMA)
    writer = verdicts_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/verdicts"
    )
    return start(requests_df.sparkSession, writer, output_dir, interval)


def read_verdicts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the verdicts written so far."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _VERDICT_SCHEMA.items())
    return spark.read.schema(schema).parquet(f"{output_dir}/verdicts")


def session_table(output_dir: str) -> KeyedTable:
    """Return the table of each session's latest valid request and its valid and flagged counts."""
    return KeyedTable(
        f"{output_dir}/sessions",
        "session_id bigint, request_id bigint, sent_at timestamp_ntz, ensemble double,"
        " verdict string, n_requests bigint, n_flagged bigint",
        ("session_id",),
    )


def start_session_verdicts(
    requests_df: DataFrame, bundle: Bundle, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`session_table`.

    A late-arriving request never replaces one with a later ``sent_at``. Each session's state is a
    single row merged from partial aggregates, regardless of its request volume.
    """
    is_valid = F.col("status") == VALID
    request_struct = F.struct("sent_at", "request_id", "ensemble", "verdict")
    sessions_df = (
        score_requests(requests_df, bundle)
        .where(is_valid)
        .groupBy("session_id")
        .agg(
            F.max(request_struct).alias("latest"),
            F.count("*").alias("n_requests"),
            F.count_if(F.col("verdict") == FRAUD).alias("n_flagged"),
        )
        .select("session_id", "latest.*", "n_requests", "n_flagged")
    )
    writer = sessions_df.writeStream.outputMode("update").foreachBatch(
        session_table(output_dir).upsert
    )
    return start(requests_df.sparkSession, writer, output_dir, interval)
