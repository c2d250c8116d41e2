"""Limit the memory usage of Python workers that process full document texts."""

import pyarrow as pa
from pyspark.sql import SparkSession

from tillwatch.runtime import ship_package

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size in bytes, unless a cap is already configured.

    Spark's default batch of 10,000 rows is tens of megabytes of text, and every running task holds
    several copies of it off-heap. The setting is not restored, since it is read at execution time.
    """
    ship_package(spark)
    if not spark.conf.get(_BATCH_BYTES_SETTING, None):
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_freed_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS; a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
