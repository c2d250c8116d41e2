"""Convert DataFrames to RDDs of blocks that can be cached on the executors, and results back."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.operators.vectors import MAX_BLOCK_ROWS, concat_batches_into_blocks
from tillwatch.runtime import ship_package

Batches = Iterator[pa.RecordBatch]


def to_blocks(
    df: DataFrame,
    build_block: Callable[[pa.Table], object],
    max_rows: int = MAX_BLOCK_ROWS,
) -> RDD:
    """Apply ``build_block`` to each non-empty partition, about ``max_rows`` rows at a time."""

    def serialise(batches: Batches) -> Batches:
        return (pa.record_batch({"batch": [pickle.dumps(batch)]}) for batch in batches)

    ship_package(df.sparkSession)
    batch_rdd = df.mapInArrow(serialise, "batch binary").rdd.map(
        lambda row: pickle.loads(row.batch)
    )
    return batch_rdd.mapPartitions(
        lambda partition: map(
            build_block, concat_batches_into_blocks(partition, max_rows)
        )
    )


def from_batches(
    spark: SparkSession, batch_rdd: RDD, schema: StructType | str
) -> DataFrame:
    """Convert an RDD of Arrow record batches to a DataFrame."""

    def deserialise(batches: Batches) -> Batches:
        return (
            pickle.loads(payload.as_buffer())
            for batch in batches
            for payload in batch["batch"]
        )

    serialised_df = spark.createDataFrame(
        batch_rdd.map(lambda batch: (pickle.dumps(batch),)), "batch binary"
    )
    return serialised_df.mapInArrow(deserialise, schema)


@contextmanager
def shuffle_to_tasks(numbered: RDD, n_tasks: int) -> Iterator[RDD]:
    """Partition ``(task index, value)`` pairs by task index and yield an RDD of the values.

    The shuffle files are deleted on exit. Spark would otherwise keep them until garbage collection
    runs, by which time a loop of shuffles could have filled the disks.
    """
    shuffled = numbered.partitionBy(n_tasks, int)
    try:
        yield shuffled.map(lambda pair: pair[1])
    finally:
        shuffled.cleanShuffleDependencies(blocking=True)
