"""Incremental k-nearest-neighbour search for a block of queries, one slab of points at a time."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.operators.neighbours.cells import Cells
from tillwatch.operators.neighbours.tiles import (
    find_nearest_points,
    select_k_nearest_pairs,
    group_neighbours_by_query,
)
from tillwatch.operators.vectors import to_matrix

# A batch of points, mapping each cell to its point ids (ascending) and their vectors.
Slab = dict[int, tuple[np.ndarray, np.ndarray]]

# Sentinel id that, paired with a NaN distance, makes an empty slot sort after every neighbour.
_NO_NEIGHBOUR_ID = np.iinfo(np.int64).max
# Search radii are tightened whenever this many candidates per query have been buffered.
_CANDIDATES_PER_MERGE = 4


def build_slab(points: pa.Table) -> Slab:
    """Group rows of ``cell``, ``neighbour_id`` and ``point`` by cell."""
    points = points.sort_by([("cell", "ascending"), ("neighbour_id", "ascending")])
    cells, starts = np.unique(points["cell"].to_numpy(), return_index=True)
    columns = points["neighbour_id"].to_numpy(), to_matrix(points["point"])
    return dict(
        zip(cells.tolist(), zip(*(np.split(column, starts[1:]) for column in columns)))
    )


@dataclass(frozen=True)
class QueryBlock:
    """Queries, their maximum cell distances (``horizons``) and neighbours so far, nearest first."""

    ids: np.ndarray
    vectors: np.ndarray
    horizons: np.ndarray
    n_found: np.ndarray
    neighbours: np.ndarray
    distances: np.ndarray
    values: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, queries: pa.Table, k: int) -> "QueryBlock":
        """Build a block from ``txn_id`` and vector columns, with ``k`` empty slots per query."""
        return cls(
            queries["txn_id"].to_numpy(),
            to_matrix(queries[VECTOR_COLUMN]),
            np.full(queries.num_rows, np.inf),
            np.zeros(queries.num_rows, np.int32),
            np.full((queries.num_rows, k), _NO_NEIGHBOUR_ID),
            np.full((queries.num_rows, k), np.nan),
        )

    def at_home(self, slab: Slab, cells: Cells, exclude_self: bool) -> "QueryBlock":
        """Return a copy updated by searching the slab's points in each query's own cell."""
        block = self._copy()
        with np.errstate(over="ignore", invalid="ignore"):
            home_cells = cells.home(self.vectors)
            block._visit(slab, (home_cells == cell for cell in slab), exclude_self)
        return block

    def limited(self, radius_factor: float) -> "QueryBlock":
        """Set ``horizons`` to ``radius_factor`` times each radius. Infinite radii stay infinite."""
        radii = self._radii()
        return replace(
            self, horizons=radii * np.where(np.isinf(radii), 1, radius_factor)
        )

    def elsewhere(self, slab: Slab, cells: Cells, exclude_self: bool) -> "QueryBlock":
        """Return a copy updated by searching the slab's other cells within each query's range."""
        block = self._copy()
        with np.errstate(over="ignore", invalid="ignore"):
            home_cells = cells.home(self.vectors)
            is_in_range = cells.reaching(self.vectors)

            def build_query_mask(cell: int) -> np.ndarray:
                return (home_cells != cell) & is_in_range(
                    cell, np.fmin(self.horizons, block._radii())
                )

            block._visit(slab, map(build_query_mask, slab), exclude_self)
        return block

    def finished(self) -> "QueryBlock":
        """Return a copy without the vectors, which are only needed during the search."""
        return replace(self, vectors=np.empty((len(self.ids), 0)))

    def knowing(self, points: pa.Table) -> "QueryBlock":
        """Join the other columns of ``points``, which must be sorted by id, into ``values``."""
        ids = points["neighbour_id"].to_numpy()
        values = dict(self.values)
        indices = np.searchsorted(ids, self.neighbours).clip(max=len(ids) - 1)
        is_match = ids[indices] == self.neighbours
        for name in points.drop_columns("neighbour_id").column_names:
            values[name] = np.where(
                is_match, points[name].to_numpy()[indices], values.get(name, np.nan)
            )
        return replace(self, values=values)

    def mean(self, neighbour_values: np.ndarray) -> np.ndarray:
        """Average over each query's neighbours, summing in order so identical queries agree."""
        return (
            np.where(self._filled(), neighbour_values, 0).cumsum(axis=1)[:, -1]
            / self.n_found
        )

    def found(self) -> pa.RecordBatch:
        """Return one row per query that has at least one neighbour."""
        is_filled = self._filled()
        query_ids = self.ids.repeat(self.n_found)
        return group_neighbours_by_query(
            query_ids, self.neighbours[is_filled], self.distances[is_filled]
        )

    def _copy(self) -> "QueryBlock":
        result_fields = ("n_found", "neighbours", "distances")
        return replace(
            self, **{name: getattr(self, name).copy() for name in result_fields}
        )

    def _filled(self) -> np.ndarray:
        return np.arange(self.distances.shape[1]) < self.n_found[:, None]

    def _radii(self, query_idx: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.fmin(self.distances[query_idx, -1], np.inf)

    def _visit(
        self, slab: Slab, query_masks: Iterator[np.ndarray], exclude_self: bool
    ) -> None:
        n_nearest = self.distances.shape[1] + exclude_self
        buffer = []
        n_buffered = 0
        for (ids, points), active_idx in zip(
            slab.values(), map(np.flatnonzero, query_masks)
        ):
            if not len(active_idx):
                continue
            query_idx, point_idx, distances = find_nearest_points(
                self.vectors.take(active_idx, axis=0),
                points,
                n_nearest,
                self._radii(active_idx),
            )
            query_idx = active_idx[query_idx]
            neighbour_ids = ids[point_idx]
            is_valid = (self.ids[query_idx] != neighbour_ids) | (not exclude_self)
            buffer.append(
                (query_idx[is_valid], neighbour_ids[is_valid], distances[is_valid])
            )
            n_buffered += np.count_nonzero(is_valid)
            if n_buffered >= _CANDIDATES_PER_MERGE * len(self.ids):
                self._merge(*map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
        if n_buffered:
            self._merge(*map(np.concatenate, zip(*buffer)))

    def _merge(
        self, query_idx: np.ndarray, new_ids: np.ndarray, new_distances: np.ndarray
    ) -> None:
        k = self.distances.shape[1]
        selected = select_k_nearest_pairs(query_idx, new_ids, new_distances, k)
        updated_idx, row_idx, counts = np.unique(
            query_idx[selected], return_inverse=True, return_counts=True
        )
        col_idx = k + np.arange(len(selected)) - (counts.cumsum() - counts)[row_idx]
        pad_width = (0, 0), (0, counts.max())
        neighbours = np.pad(
            self.neighbours[updated_idx], pad_width, constant_values=_NO_NEIGHBOUR_ID
        )
        distances = np.pad(
            self.distances[updated_idx], pad_width, constant_values=np.nan
        )
        neighbours[row_idx, col_idx], distances[row_idx, col_idx] = (
            new_ids[selected],
            new_distances[selected],
        )
        top_k = np.lexsort((neighbours, distances))[:, :k]
        self.neighbours[updated_idx] = np.take_along_axis(neighbours, top_k, axis=1)
        self.distances[updated_idx] = np.take_along_axis(distances, top_k, axis=1)
        self.n_found[updated_idx] = np.minimum(self.n_found[updated_idx] + counts, k)
