"""Start checkpointed streaming queries that can be stopped and resumed."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_settings_lock = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start ``writer`` with a checkpoint under ``output_dir``, resuming from it if it exists.

    The query triggers every ``interval``, such as ``"30 seconds"``. Without an interval, it
    processes all available input and stops.

    Duplicates must be detected however late they arrive, so no watermark expires the deduplication
    state. State is therefore kept in RocksDB rather than on the heap, unless the session configures
    another state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        **trigger
    )
    with _settings_lock:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
