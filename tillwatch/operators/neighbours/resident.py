"""Query blocks cached on the executors and joined to other tables one slab (batch) at a time."""

import math
from collections.abc import Callable, Iterable
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.blocks import from_batches, to_blocks
from tillwatch.operators.neighbours.sweep import QueryBlock, build_slab
from tillwatch.runtime import RollingCheckpoint, checkpoint

Packed = TypeVar("Packed")

# A point's lookup values use far less memory than its vector, so a slab can hold more rows.
_TILES_PER_VALUE_SLAB = 40


class _BlockGroup:
    """Cached query blocks that are processed together and keep at most one checkpoint."""

    def __init__(self, blocks: RDD, slabs_per_checkpoint: int):
        self.blocks = blocks
        self._stored = RollingCheckpoint()
        self._n_slabs = 0
        self._slabs_per_checkpoint = slabs_per_checkpoint

    def meet(
        self, slab: RDD, update_fn: Callable[[QueryBlock, Packed], QueryBlock]
    ) -> None:
        self._n_slabs += 1
        updated = self.blocks.cartesian(slab).map(lambda pair: update_fn(*pair))
        self._become(updated, store=self._n_slabs % self._slabs_per_checkpoint == 0)

    def finish(self) -> None:
        """Drop the query vectors from the cached blocks and from any checkpoint."""
        self._become(
            self.blocks.map(QueryBlock.finished), store=self._stored.latest is not None
        )
        self._n_slabs = 0

    def release(self) -> None:
        self.blocks.unpersist()
        self._stored.release()

    def _become(self, blocks: RDD, store: bool) -> None:
        previous, self.blocks = self.blocks, blocks.persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if store:
            self._stored.write(blocks)
        else:
            blocks.count()
        previous.unpersist()


class ResidentQueries:
    """Context manager that caches queries and their search results on the executors.

    Each slab is built from cached chunks that are unpersisted as soon as it has been processed.
    Shuffle files would instead accumulate until Spark's next garbage collection. Only the block
    group being searched holds vectors, and only the group being updated is cached twice.
    """

    def __init__(self, spark: SparkSession, tile_rows: int, slabs_per_checkpoint: int):
        self._spark, self._tile_rows = spark, tile_rows
        self._slabs_per_checkpoint = slabs_per_checkpoint
        self._waves: list[_BlockGroup] = []

    def __enter__(self) -> "ResidentQueries":
        return self

    def __exit__(self, *exc_info) -> None:
        for group in self._waves:
            group.release()

    def search(
        self, queries_df: DataFrame, k: int, steps: Iterable[tuple[Callable, DataFrame]]
    ) -> None:
        """Add a group of query blocks and apply each step's function with its slab of points."""
        blocks = to_blocks(
            queries_df, lambda table: QueryBlock.of(table, k), 2 * self._tile_rows
        )
        group = _BlockGroup(blocks, self._slabs_per_checkpoint)
        self._waves.append(group)
        for update_fn, points_df in steps:
            _apply_slab_to_blocks([group], points_df, build_slab, update_fn)
        group.finish()

    def look_up(self, lookup_df: DataFrame) -> None:
        """Attach values to each neighbour from a lookup table with one row per ``neighbour_id``."""
        lookup_df = checkpoint(lookup_df)
        n_slabs = math.ceil(
            lookup_df.count() / (_TILES_PER_VALUE_SLAB * self._tile_rows)
        )
        for slab_idx in range(n_slabs):
            slab_df = lookup_df.where(
                F.pmod(F.xxhash64("neighbour_id"), F.lit(n_slabs)) == slab_idx
            )
            _apply_slab_to_blocks(
                self._waves,
                slab_df,
                lambda table: table.sort_by("neighbour_id"),
                QueryBlock.knowing,
            )

    def rows(
        self, to_batch: Callable[[QueryBlock], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Convert the blocks to a DataFrame. Materialise it before exiting the context."""
        blocks = self._spark.sparkContext.union([group.blocks for group in self._waves])
        return from_batches(self._spark, blocks.map(to_batch), schema)


def _apply_slab_to_blocks(
    groups: Iterable[_BlockGroup],
    df: DataFrame,
    pack_fn: Callable[[pa.Table], Packed],
    update_fn: Callable[[QueryBlock, Packed], QueryBlock],
) -> None:
    """Pack ``df``, which must be bounded in size, into one slab and update each block with it."""
    chunks = to_blocks(df, lambda chunk: chunk).persist(StorageLevel.MEMORY_AND_DISK)
    if chunks.count():
        slab = chunks.coalesce(1).glom().map(pa.concat_tables).map(pack_fn)
        slab.persist(StorageLevel.MEMORY_AND_DISK)
        for group in groups:
            group.meet(slab, update_fn)
        slab.unpersist()
    chunks.unpersist()
