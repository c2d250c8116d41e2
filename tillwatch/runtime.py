"""Spark runtime utilities: session setup, shared storage and shipping this package to executors."""

import os
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.errors import TillwatchError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative fits run many short Python tasks, each of which can stall 40 ms on loopback TCP.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the Python call site of every expression is slow for tables with 30+ columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.Lock()
_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillwatch-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors must be able to access.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a local session may
    leave both unset; it falls back to a temporary directory that lasts until the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not _is_local(spark):
                raise TillwatchError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            shared_dir = _create_local_temp_dir().name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Run :func:`checkpoint` on a freshly repartitioned DataFrame and delete its shuffle files.

    The files are a second copy of the data, which Spark would keep until garbage collection.
    """
    checkpointed_df = checkpoint(df)
    shuffled_rdd = df.rdd
    # The lineage marks each shuffle with "+-". An upstream shuffle may be in use by another job.
    if shuffled_rdd.toDebugString().count(b"+-") == 1:
        shuffled_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


class RollingCheckpoint:
    """Keep only the latest checkpoint of an iterative job; each write deletes the previous one."""

    def __init__(self):
        self.latest: RDD | None = None

    def write(self, state_rdd: RDD) -> None:
        """Materialise and checkpoint ``state_rdd``. Must be called before any action runs on it."""
        state_rdd.checkpoint()
        state_rdd.count()
        self.release()
        self.latest = state_rdd

    def release(self) -> None:
        """Delete the checkpoint directory created by the last :meth:`write`."""
        if self.latest and (checkpoint_dir := self.latest.getCheckpointFile()):
            sc = self.latest.context
            hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        self.latest = None


def ship_package(spark: SparkSession) -> None:
    """Ship this package as a zip so that executors can import it without installing it."""
    sc = spark.sparkContext
    with _setup_lock:
        package_dir = Path(__file__).parent
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        # Spark serves the archive from its application directory and handles the cleanup.
        zip_path = os.path.join(
            tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "tillwatch.zip"
        )
        with zipfile.ZipFile(zip_path, "w") as zip_file:
            for py_file in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(py_file.relative_to(package_dir.parent)), py_file.read_bytes()
                )
        sc.addPyFile(zip_path)
        _contexts_with_package.add(sc)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage: the shuffle partition count, but at least one per core."""
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition ``df`` ahead of expensive work if it has fewer input files than there are cores.

    Spark sizes partitions by bytes, so scoring a small input would leave most cores idle.
    Larger inputs already have enough partitions and are not shuffled.
    """
    spark = df.sparkSession
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    # Hash the key, or Spark would skip a later shuffle on it and coalesce this one's partitions.
    return df.repartition(
        num_partitions or get_target_parallelism(spark), F.xxhash64(key)
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs use idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument callables using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda func: func(), funcs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TillwatchError(
            f"{description} has more than the supported {max_rows:,} rows."
        )
    return table
