"""Measure the shuffle disk usage of a local Spark session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def peak_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the peak observed total size of new shuffle files, in bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files, peak = list_shuffle_files(), 0
    with ThreadPoolExecutor(1) as pool:
        future, is_done = pool.submit(action), False
        while not is_done:
            is_done = bool(wait([future], timeout=0.2).done)
            with suppress(FileNotFoundError):
                peak = max(
                    peak,
                    sum(
                        file.stat().st_size
                        for file in list_shuffle_files() - existing_files
                    ),
                )
        future.result()
    return peak
