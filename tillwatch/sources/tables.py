"""Schemas and I/O for the standard tables, each stored as ``<name>.parquet`` in one directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.columns import RAW_FEATURES
from tillwatch.operators.validation import require_columns
from tillwatch.runtime import map_concurrently

_PAYMENT_SCHEMA = {**dict.fromkeys(RAW_FEATURES, "double"), "is_fraud": "int"}
_LOG_KEY_SCHEMA = {"txn_id": "bigint", "batch_id": "bigint", "model": "string"}

SCHEMAS = {
    "card_txns": {"txn_id": "bigint", "batch_id": "bigint", **_PAYMENT_SCHEMA},
    "upload_txns": {
        "txn_id": "bigint",
        "upload_id": "bigint",
        "received_at": "timestamp_ntz",
        **_PAYMENT_SCHEMA,
        "log_amount": "double",
        "time_hour": "double",
        "memo": "string",
    },
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "threshold": "double",
        "csv_text": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "session_id": "bigint",
        "sent_at": "timestamp_ntz",
        "threshold": "double",
        "payload": "string",
    },
    "classifier_log": {
        **_LOG_KEY_SCHEMA,
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
    "detector_log": {
        **_LOG_KEY_SCHEMA,
        "raw_score": "double",
        "scored_at": "timestamp_ntz",
    },
}

# Caps the data any single task can receive in a micro-batch, regardless of key skew.
MAX_BYTES_PER_TRIGGER = 4 << 30


def get_schema_ddl(table_name: str) -> str:
    """Return the schema of a standard table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with its declared schema, raising if any column is missing."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    require_columns(df, SCHEMAS[table_name])
    return df.to(StructType.fromDDL(get_schema_ddl(table_name)))


def stream_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using a standard table's schema."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return reader.schema(get_schema_ddl(table_name)).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table as a stream. The glob matches either a single file or a directory."""
    return stream_files(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the entire Parquet table at ``path`` and write a ``_SUCCESS`` marker.

    Both behaviours override the cluster defaults, since readiness checks rely on them.
    """
    writer = df.write.option("partitionOverwriteMode", "static")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, "overwrite", partition_by)


def write_tables(output_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the tables concurrently, each to ``output_dir/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )


def write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back to avoid recomputing ``df``."""
    write_table(df, path, partition_by)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )
