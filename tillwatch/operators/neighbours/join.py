"""Spark orchestration of the neighbour join: index the points, then search them slab by slab."""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.operators.lookup import BROADCAST_ROWS, LookupTable
from tillwatch.operators.neighbours.cells import Cells
from tillwatch.operators.neighbours.resident import ResidentQueries
from tillwatch.operators.neighbours.sweep import QueryBlock, Slab
from tillwatch.operators.neighbours.tiles import (
    NEIGHBOURS_SCHEMA,
    merge_candidates,
    search_tile,
)
from tillwatch.operators.ordering import sample_exact_size
from tillwatch.operators.vectors import (
    compute_block_count,
    concat_batches_into_blocks,
    to_matrix,
    with_kernel_column,
)
from tillwatch.runtime import checkpoint, get_target_parallelism

logger = logging.getLogger(__name__)

AXES_SAMPLE_SIZE = 4096
RECALL_SAMPLE_SIZE = 512
_LARGE_POINT_COUNT = 5_000_000
_TILES_PER_SLAB = 5
_TILES_PER_CORE = 2
_PIECES_PER_TILE = 8
_SLABS_PER_CHECKPOINT = 32
# Repartition the queries if a core could receive more than this multiple of the average load.
_SKEW_THRESHOLD = 1.25


def row_per_neighbour(neighbours_df: DataFrame) -> DataFrame:
    """Explode neighbours into ``txn_id``, 1-based ``place``, ``neighbour_id`` and ``distance``."""
    return neighbours_df.selectExpr(
        "*", "posexplode(neighbour_ids) AS (at, neighbour_id)"
    ).selectExpr(
        "txn_id", "at + 1 AS place", "neighbour_id", "distances[at] AS distance"
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Configuration for a nearest-neighbour search.

    A task holds up to about ``tile_rows`` queries and five times as many points. An approximate
    search uses cells of about ``cell_rows`` points, and calibrates its search radius to achieve
    the target ``recall``.
    """

    approximate: bool = False
    cell_rows: int = 1024
    recall: float = 0.9
    tile_rows: int = 50_000
    seed: int = 42

    @classmethod
    def from_numbers(cls, params: Mapping[str, float]) -> "NeighbourSearch":
        """Load the settings from stored parameters, using defaults for any that are missing."""
        return cls(
            **{f.name: f.type(params[f.name]) for f in fields(cls) if f.name in params}
        )

    def index(self, points_df: DataFrame, n_points: int, k: int) -> "NeighbourIndex":
        """Build an index over ``n_points`` rows of ``txn_id`` and vector for top-``k`` searches.

        An exact index does not copy ``points_df`` but rescans it for every slab, so checkpoint it
        if it is expensive to compute or can change.
        """
        if n_points > _LARGE_POINT_COUNT and not self.approximate:
            logger.warning(
                "An exact search of %d points is slow; consider approximate", n_points
            )
        sample_df = sample_exact_size(
            points_df.select("txn_id", VECTOR_COLUMN),
            n_points,
            AXES_SAMPLE_SIZE,
            self.seed,
        )
        n_cells = (
            n_points / self.cell_rows
            if self.approximate
            else compute_block_count(n_points)
        )
        sample_vectors = to_matrix(sample_df.toArrow()[VECTOR_COLUMN])
        cells = Cells.fit(sample_vectors, n_cells)
        eligible_df = _limit_duplicate_vectors(
            points_df.select("txn_id", VECTOR_COLUMN), k + 1
        )
        indexed_df = with_kernel_column(
            eligible_df, "cell", cells.home, "bigint"
        ).select(
            "cell",
            F.col("txn_id").alias("neighbour_id"),
            F.col(VECTOR_COLUMN).alias("point"),
        )
        if not self.approximate:
            return NeighbourIndex(self, cells, indexed_df, n_points, k)
        index = NeighbourIndex(self, cells, checkpoint(indexed_df), n_points, k)
        return index.calibrated(sample_vectors[:RECALL_SAMPLE_SIZE])


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of points assigned to cells, reusable across any number of query tables.

    A query probes the cells within ``reach`` times its radius; a ``reach`` of 1 is an exact search.
    """

    search: NeighbourSearch
    cells: Cells
    points: DataFrame
    n_points: int
    k: int
    reach: float = 1.0

    def numbers(self) -> dict[str, float]:
        """Serialise the index parameters, excluding the search settings and cell assignments."""
        return {
            "n_points": self.n_points,
            "k": self.k,
            "reach": self.reach,
            **self.cells.numbers(),
        }

    @classmethod
    def from_numbers(
        cls, params: Mapping[str, float], points_df: DataFrame
    ) -> "NeighbourIndex":
        """Restore an index from :meth:`numbers` output and points already assigned to cells."""
        search = NeighbourSearch.from_numbers(params)
        cells = Cells.from_numbers(params)
        return cls(
            search,
            cells,
            points_df,
            int(params["n_points"]),
            int(params["k"]),
            params["reach"],
        )

    def calibrated(self, sample: np.ndarray) -> "NeighbourIndex":
        """Return a copy with the smallest ``reach`` that meets the target recall on sampled points.

        A single scan finds the cells of the sample's true neighbours, and hence their distances.
        """
        k_with_self = self.k + 1
        queries = pa.table(
            {
                "txn_id": np.arange(len(sample)),
                VECTOR_COLUMN: list(sample),
                "radius": np.full(len(sample), np.inf),
            }
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in concat_batches_into_blocks(batches):
                yield from search_tile(queries, block, k_with_self, False).to_batches()

        cell_points_df = self.points.selectExpr("cell AS neighbour_id", "point")
        neighbours_df = _select_k_nearest(
            cell_points_df.mapInArrow(search_partition, NEIGHBOURS_SCHEMA), k_with_self
        )
        distance_ratios = [
            self.cells.gaps(
                sample[[query_id] * (len(cell_ids) - 1)], np.array(cell_ids[1:])
            )
            / distances[-1]
            for query_id, cell_ids, distances in neighbours_df.collect()
            if distances[-1] > 0
        ]
        required_reach = np.quantile(
            np.concatenate([[0.0], *distance_ratios]), self.search.recall
        )
        return replace(self, reach=float(required_reach))

    def nearest(self, queries_df: DataFrame, exclude_self: bool = False) -> DataFrame:
        """Return each query's ``txn_id``, ``neighbour_ids`` and ``distances``, nearest first.

        Ties are broken by the smaller ``neighbour_id``. With ``exclude_self``, a query never
        matches the point with the same id. The result is checkpointed, so it is cheap to reuse.
        """
        with self.searched(queries_df, exclude_self) as resident_queries:
            return checkpoint(
                resident_queries.rows(QueryBlock.found, NEIGHBOURS_SCHEMA)
            )

    @contextmanager
    def searched(
        self, queries_df: DataFrame, exclude_self: bool = False
    ) -> Iterator[ResidentQueries]:
        """Yield the :meth:`nearest` results in place on the executors, without checkpointing."""
        slabs = self._slabs()
        tile_rows = self.search.tile_rows
        search_steps = list(product(self._sweeps(len(slabs), exclude_self), slabs))
        with ResidentQueries(
            queries_df.sparkSession, tile_rows, _SLABS_PER_CHECKPOINT
        ) as resident_queries:
            for wave_df in self._waves(queries_df.select("txn_id", VECTOR_COLUMN)):
                resident_queries.search(wave_df, self.k, search_steps)
            yield resident_queries

    def _waves(self, queries_df: DataFrame) -> list[DataFrame]:
        """Split the queries into sequential batches (waves), each large enough to use all cores.

        An approximate search uses one wave, as it does too little work per slab to justify rescans.
        """
        partition_sizes = _get_partition_sizes(queries_df)
        tile_rows = self.search.tile_rows
        balanced_df = _rebalance_queries(queries_df, partition_sizes, tile_rows)
        n_cores = queries_df.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(
            sum(partition_sizes) / (n_cores * _TILES_PER_CORE * tile_rows)
        )
        return (
            [balanced_df]
            if self.search.approximate
            else _split_by_hash(balanced_df, "txn_id", n_waves)
        )

    def _sweeps(self, n_slabs: int, exclude_self: bool) -> list[Callable]:
        """Return one function per pass over the slabs, each searching a slab for a query block.

        In an approximate search, a query must scan all of its own cell before its radius is known.
        """
        cells, reach = self.cells, self.reach

        def search_own_cell(block: QueryBlock, slab: Slab) -> QueryBlock:
            block = block.at_home(slab, cells, exclude_self)
            return block if reach >= 1 else block.limited(reach)

        def search_other_cells(block: QueryBlock, slab: Slab) -> QueryBlock:
            return block.elsewhere(slab, cells, exclude_self)

        if reach >= 1 or n_slabs == 1:
            return [
                lambda block, slab: search_other_cells(
                    search_own_cell(block, slab), slab
                )
            ]
        return [search_own_cell, search_other_cells]

    def _slabs(self) -> list[DataFrame]:
        """Split the points into slabs of bounded size.

        An exact search splits by id, so each slab computes cell assignments only for its own
        points. An approximate search keeps its small cells intact and splits only oversized ones.
        """
        n_slabs = math.ceil(self.n_points / (_TILES_PER_SLAB * self.search.tile_rows))
        if not self.search.approximate:
            return _split_by_hash(self.points, "neighbour_id", n_slabs)
        points_df = self.points.withColumn("slab", F.lit(0))
        if n_slabs > 1:
            n_salts = F.ceil(F.count("*") * _PIECES_PER_TILE / self.search.tile_rows)
            salt_counts = LookupTable(
                self.points.groupBy("cell").agg(n_salts.alias("pieces")), ["cell"]
            )
            salt = F.pmod(F.xxhash64("neighbour_id"), "pieces")
            points_df = salt_counts.attach(self.points, spread_by="neighbour_id")
            points_df = points_df.withColumn(
                "slab", F.pmod(F.xxhash64("cell", salt), F.lit(n_slabs))
            )
        return [
            points_df.where(F.col("slab") == slab_id).select(self.points.columns)
            for slab_id in range(n_slabs)
        ]


def _split_by_hash(df: DataFrame, key: str, n_splits: int) -> list[DataFrame]:
    if n_splits <= 1:
        return [df]
    return [
        df.where(F.pmod(F.xxhash64(key), F.lit(n_splits)) == i) for i in range(n_splits)
    ]


def _limit_duplicate_vectors(points_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest can never be neighbours.

    Spark applies the limit per partition before ranking, so heavy duplication does not skew a task.
    Vectors are shuffled only if there are too many duplicate groups to broadcast their cutoff ids.
    """
    # Use a 128-bit hash as the key, because sorting by the vector itself is slow.
    hash_cols = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), VECTOR_COLUMN) for seed in (0, 1)
    }
    hashed_df = points_df.withColumns(hash_cols)
    duplicate_window = Window.partitionBy(*hash_cols).orderBy("txn_id")
    ranked_df = hashed_df.withColumn("copy_no", F.row_number().over(duplicate_window))
    cutoff_rows_df = ranked_df.where(F.col("copy_no") == max_copies)
    cutoff_ids_df = checkpoint(
        cutoff_rows_df.selectExpr(*hash_cols, "txn_id AS last_id")
    )
    if cutoff_ids_df.count() > BROADCAST_ROWS:
        return checkpoint(
            ranked_df.where(F.col("copy_no") <= max_copies).select(points_df.columns)
        )
    joined_df = hashed_df.join(F.broadcast(cutoff_ids_df), list(hash_cols), "left")
    return joined_df.where("last_id IS NULL OR txn_id <= last_id").select(
        points_df.columns
    )


def _get_partition_sizes(queries_df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if size := sum(map(len, batches)):
            yield pa.record_batch({"size": [size]})

    return [
        row.size
        for row in queries_df.select("txn_id")
        .mapInArrow(count_rows, "size long")
        .collect()
    ]


def _rebalance_queries(
    queries_df: DataFrame, partition_sizes: list[int], tile_rows: int
) -> DataFrame:
    """Repartition the queries to use all cores evenly, unless they are already balanced."""
    n_cores = queries_df.sparkSession.sparkContext.defaultParallelism
    if (
        math.ceil(len(partition_sizes) / n_cores) * max(partition_sizes, default=0)
        <= _SKEW_THRESHOLD * sum(partition_sizes) / n_cores
    ):
        return queries_df
    return queries_df.repartition(
        n_cores * math.ceil(sum(partition_sizes) / (n_cores * tile_rows)), "txn_id"
    )


def _select_k_nearest(candidates_df: DataFrame, k: int) -> DataFrame:
    return (
        candidates_df.repartition(
            get_target_parallelism(candidates_df.sparkSession), "txn_id"
        )
        .sortWithinPartitions("txn_id")
        .mapInArrow(lambda batches: merge_candidates(batches, k), NEIGHBOURS_SCHEMA)
    )
