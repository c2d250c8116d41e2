"""Per-task steps of the k-NN join: search one tile, or merge candidates from several tiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.operators.vectors import to_matrix

# One row per query, with neighbours ordered nearest first.
NEIGHBOURS_SCHEMA = (
    "txn_id bigint, neighbour_ids array<bigint>, distances array<double>"
)

# Distances are computed in chunks that fit the CPU cache.
_QUERY_CHUNK_SIZE = 256
_POINT_CHUNK_SIZE = 512
_PAIR_CHUNK_SIZE = 2048

# A shortlist longer than this multiple of k per query is recomputed in double precision.
_LONG_SHORTLIST_THRESHOLD = 8


def find_nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within its radius, breaking ties by point index.

    Returns flat arrays of query index, point index and distance, nearest first. A matrix product
    is used only to shortlist candidates. Distances are then computed from vector differences, so
    identical vectors have a distance of exactly 0.
    """
    radii = np.full(len(queries), np.inf) if radii is None else radii
    coarse_filter = _DistancePrefilter(points, np.float32)
    fine_filter = _DistancePrefilter(points, np.float64)
    results = []
    for start in range(0, len(queries), _QUERY_CHUNK_SIZE):
        chunk = slice(start, start + _QUERY_CHUNK_SIZE)
        sq_radii = np.square(radii[chunk])
        if np.isinf(sq_radii).any():
            sq_radii = np.fmin(
                sq_radii, coarse_filter.reach_of_nearest(queries[chunk], k)
            )
        query_idx, point_idx = coarse_filter.pairs_within(queries[chunk], sq_radii)
        if len(query_idx) > _LONG_SHORTLIST_THRESHOLD * k * len(sq_radii):
            sq_radii = np.fmin(
                sq_radii, fine_filter.reach_of_nearest(queries[chunk], k)
            )
            query_idx, point_idx = fine_filter.pairs_within(queries[chunk], sq_radii)
        distances = _compute_pair_distances(
            queries[chunk], points, query_idx, point_idx
        )
        selected = select_k_nearest_pairs(query_idx, point_idx, distances, k)
        results.append(
            (start + query_idx[selected], point_idx[selected], distances[selected])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _compute_pair_distances(
    queries: np.ndarray,
    points: np.ndarray,
    query_idx: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_CHUNK_SIZE):
        chunk = slice(start, start + _PAIR_CHUNK_SIZE)
        diffs = queries.take(query_idx[chunk], axis=0) - points.take(
            point_idx[chunk], axis=0
        )
        distances[chunk] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    return distances


def select_k_nearest_pairs(
    query_ids: np.ndarray, point_ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest pairs, sorted by query, distance, point."""
    # Sorting one packed integer key is fast, and leaves few pairs for the slow three-key sort.
    group_idx = np.unique(query_ids, return_inverse=True)[1]
    packed_keys = group_idx << 32 | distances.astype(np.float32).view(np.uint32)
    group_sizes = np.bincount(group_idx)
    cutoff_idx = group_sizes.cumsum() - group_sizes + np.minimum(group_sizes, k) - 1
    candidates = np.flatnonzero(
        packed_keys <= np.sort(packed_keys)[cutoff_idx][group_idx]
    )

    order = candidates[
        np.lexsort(
            (point_ids[candidates], distances[candidates], group_idx[candidates])
        )
    ]
    sorted_groups = group_idx[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


class _DistancePrefilter:
    """Computes lower bounds on the squared distances to a set of points using matrix products.

    A product's rounding error is at most ``_error`` times the sum of the two squared norms, so
    that amount is subtracted in advance.
    """

    def __init__(self, points: np.ndarray, precision: type):
        self._error = (points.shape[1] + 8) * float(np.finfo(precision).eps)
        augmented = [-2 * points, self._shrunk_norms(points), np.ones(len(points))]
        self._points = np.column_stack(augmented).astype(precision, copy=False)

    def reach_of_nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's squared distance to its ``k`` nearest points."""
        # The k-th smallest among the minima of disjoint groups bounds the k-th smallest overall.
        minima = np.full(
            (max(_POINT_CHUNK_SIZE, k), len(queries)), np.inf, self._points.dtype
        )
        for _, bounds in self._blocks(queries):
            np.minimum(minima[: len(bounds)], bounds, out=minima[: len(bounds)])
        kth = np.partition(minima.T.copy(), k - 1)[:, k - 1]
        return kth + 8 * self._error * (np.abs(kth) + self._shrunk_norms(queries))

    def pairs_within(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of all pairs that may be within the query's radius."""
        thresholds = np.nextafter(sq_radii.astype(self._points.dtype), np.inf)
        # Matches are sparse, so scanning a packed bitmask is much faster than testing each pair.
        offsets, mask_bytes = [], []
        for start, bounds in self._blocks(queries):
            too_far = np.packbits(bounds > thresholds)
            byte_idx = np.flatnonzero(too_far != 0xFF)
            offsets.append(start * len(queries) + 8 * byte_idx)
            mask_bytes.append(too_far[byte_idx])
        bit_idx = np.flatnonzero(np.unpackbits(np.concatenate(mask_bytes)) == 0)
        pair_idx = np.concatenate(offsets)[bit_idx >> 3] + (bit_idx & 7)
        point_idx, query_idx = np.divmod(
            pair_idx[pair_idx < len(self._points) * len(queries)], len(queries)
        )
        return query_idx, point_idx

    def _shrunk_norms(self, vectors: np.ndarray) -> np.ndarray:
        return (1 - self._error) * np.square(vectors).sum(axis=1)

    def _blocks(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        augmented = np.vstack(
            [queries.T, np.ones(len(queries)), self._shrunk_norms(queries)]
        )
        augmented = augmented.astype(self._points.dtype, order="C")
        for start in range(0, len(self._points), _POINT_CHUNK_SIZE):
            yield start, self._points[start : start + _POINT_CHUNK_SIZE] @ augmented


def search_tile(
    queries: pa.Table, points: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Find candidate neighbours for one shard of a cell's queries in one shard of its points."""
    points = points.sort_by("neighbour_id")
    query_idx = point_idx = np.empty(0, np.intp)
    distances = np.empty(0)
    if queries.num_rows and points.num_rows:
        vectors = to_matrix(queries[VECTOR_COLUMN])
        radii = queries["radius"].to_numpy()
        with np.errstate(over="ignore", invalid="ignore"):
            query_idx, point_idx, distances = find_nearest_points(
                vectors, to_matrix(points["point"]), k + exclude_self, radii
            )
    pairs = (
        queries["txn_id"].to_numpy()[query_idx],
        points["neighbour_id"].to_numpy()[point_idx],
        distances,
    )
    is_valid = (pairs[0] != pairs[1]) | (not exclude_self)
    return pa.table(group_neighbours_by_query(*(column[is_valid] for column in pairs)))


def merge_candidates(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Keep each query's ``k`` nearest neighbours from candidate rows sorted by query.

    The last query of a batch may continue in the next, so its current top ``k`` are carried over.
    """
    carryover = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for batch in batches:
        batch_query_ids = batch["txn_id"].take(
            batch["distances"].value_parent_indices()
        )
        batch_pairs = (
            batch_query_ids,
            batch["neighbour_ids"].flatten(),
            batch["distances"].flatten(),
        )
        pairs = query_ids, neighbour_ids, distances = [
            np.concatenate(arrays) for arrays in zip(carryover, batch_pairs)
        ]
        selected = select_k_nearest_pairs(query_ids, neighbour_ids, distances, k)
        is_last_query = query_ids[selected] == query_ids[-1]
        carryover = [column[selected[is_last_query]] for column in pairs]
        yield group_neighbours_by_query(
            *(column[selected[~is_last_query]] for column in pairs)
        )
    yield group_neighbours_by_query(*carryover)


def group_neighbours_by_query(
    query_ids: np.ndarray, neighbour_ids: np.ndarray, distances: np.ndarray
) -> pa.RecordBatch:
    """Collect pairs, which must be contiguous by query, into rows of :data:`NEIGHBOURS_SCHEMA`."""
    starts = np.flatnonzero(np.diff(query_ids, prepend=query_ids[:1] - 1))
    offsets = np.append(starts, len(query_ids)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (neighbour_ids, distances)
    )
    return pa.record_batch(
        [query_ids[starts], *list_arrays], ["txn_id", "neighbour_ids", "distances"]
    )
