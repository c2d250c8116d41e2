"""Hand feature vectors to NumPy an Arrow batch at a time, for arithmetic that SQL lacks."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.runtime import ship_package, get_target_parallelism

MAX_BLOCK_ROWS = 1_000_000
_ROWS_WORTH_A_TASK = 1200
_ROWS_PER_PASS_TASK = 250_000
_REDUCE_FAN_IN = 32


def compute_block_count(n_rows: int) -> int:
    """Into how many blocks to cut rows that are passed over many times.

    Both the number of blocks and their size grow with the square root of the rows, which weighs
    the cost of starting a task against idle cores, until blocks reach their size limit.
    """
    return max(
        math.ceil(math.sqrt(n_rows / _ROWS_WORTH_A_TASK)),
        math.ceil(n_rows / MAX_BLOCK_ROWS),
        2,
    )


def coalesce_by_row_count(rows: DataFrame, n_rows: int) -> DataFrame:
    """Merge small partitions for a pass over ``n_rows``; more rows get more tasks, not larger."""
    tasks = max(
        get_target_parallelism(rows.sparkSession),
        math.ceil(n_rows / _ROWS_PER_PASS_TASK),
    )
    return rows.coalesce(tasks)


def concat_batches_into_blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int = MAX_BLOCK_ROWS
) -> Iterator[pa.Table]:
    """Join a partition's batches into non-empty tables of up to about ``max_rows`` rows."""
    held, n_held = [], 0
    for batch in batches:
        held.append(batch)
        n_held += batch.num_rows
        if n_held >= max_rows:
            yield pa.Table.from_batches(held)
            held, n_held = [], 0
    if n_held:
        yield pa.Table.from_batches(held)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """One number per row, or for a matrix one array per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def with_kernel_column(
    rows: DataFrame,
    name: str,
    kernel: Callable[[np.ndarray], np.ndarray],
    result_type: str = "double",
    chunk_rows: int = 512,
) -> DataFrame:
    """Add the column that ``kernel`` computes from a matrix of feature vectors.

    Only the vectors travel to Python. They are cut into chunks that keep the kernel's work arrays
    in the CPU cache. A kernel must give a row the same bits whichever rows share its chunk, since
    normalising would stretch a last-digit difference between two equal rows to 0 and 1.
    """
    ship_package(rows.sparkSession)

    @F.arrow_udf(result_type)
    def apply_kernel(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        with np.errstate(over="ignore", invalid="ignore"):
            parts = [
                kernel(matrix[at : at + chunk_rows])
                for at in range(0, len(matrix), chunk_rows)
            ]
        return to_arrow_array(np.concatenate(parts))

    return rows.withColumn(name, apply_kernel(VECTOR_COLUMN))


class CachedVectors:
    """The vectors as NumPy matrices that stay on the executors for many passes.

    Use it as a context manager. A lost matrix is packed again from ``rows``.
    """

    def __init__(self, rows: DataFrame, n_rows: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                values = to_matrix(batch[VECTOR_COLUMN]).tobytes()
                yield pa.record_batch({"n_rows": [batch.num_rows], "packed": [values]})

        ship_package(rows.sparkSession)
        self._matrices = (
            coalesce_by_row_count(rows.select(VECTOR_COLUMN), n_rows)
            .mapInArrow(pack, "n_rows long, packed binary")
            .rdd.map(lambda row: np.frombuffer(row.packed).reshape(row.n_rows, -1))
        )

    def __enter__(self) -> "CachedVectors":
        self._matrices.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *error) -> None:
        self._matrices.unpersist()

    def sum(self, kernel: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Add up, as a tree, the fixed-length array that ``kernel`` gives for each matrix."""
        levels = math.ceil(
            math.log(self._matrices.getNumPartitions() + 1, _REDUCE_FAN_IN)
        )
        return self._matrices.map(kernel).treeReduce(np.add, levels)
