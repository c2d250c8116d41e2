"""Exact top-k inner products by the three-phase uniform threshold algorithm (Cao and Wang 2004).

A score is the sum of partial scores, one per *list* (a slice of the dimensions). Queries and rows
are cogrouped into tiles of bounded size, each of which holds all lists for its rows.

1. Take the top ``k`` rows of every list as candidates. The k-th best score among a query's
   candidates is its cutoff: a lower bound on the true k-th score.
2. Send the cutoff to all tiles. A row that reaches it must reach ``cutoff / n_lists`` in at least
   one list, so only those entries are collected, and they give an upper bound on their rows' scores.
3. Compute exact scores for the rows whose upper bound reaches the cutoff, and keep the top ``k``.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillwatch.runtime import checkpoint, ship_package

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_SCORE_BATCH_SIZE = 1 << 20

# By Cauchy-Schwarz, scores of vectors below this squared norm fit in 64 bits with headroom.
_MAX_SQUARED_NORM = 2.0**61
_NO_CUTOFF = -(2**62)

# Maps partial scores indexed by (list, query, row) and per-query cutoffs to the pairs to score.
CandidateSelector = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null or non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    n_lists: int = 2,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A tile holds
    about ``block_values`` values from each side. Self-matches (same id) are excluded, ties are
    broken by the smaller id, and a query gets fewer than ``k`` results if there are too few rows.

    Rows are dropped if their id, vector or any component is null, or if their norm is so large that
    scores could overflow. Shorter vectors are zero-padded. Duplicate ids are deduplicated by keeping
    the lexicographically smallest vector. An empty input gives an empty result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    queries = checkpoint(_filter_valid_vectors(queries))
    rows = checkpoint(_filter_valid_vectors(rows))
    n_query_blocks = _count_values(queries) // block_values + 1
    n_row_blocks = max(
        _count_values(rows) // block_values + 1, spark.sparkContext.defaultParallelism
    )
    tiled_rows = _group_into_tiles(
        rows, ("row_block", n_row_blocks), ("query_block", n_query_blocks)
    )

    def search_top_k(
        queries_with_cutoffs: DataFrame, selector: CandidateSelector
    ) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            _group_into_tiles(
                queries_with_cutoffs,
                ("query_block", n_query_blocks),
                ("row_block", n_row_blocks),
            )
            .cogroup(tiled_rows)
            .applyInArrow(
                lambda left, right: _search_tile(left, right, selector, k, n_lists),
                _SCORES_SCHEMA,
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )

    # Select one extra candidate, since the self-match is excluded.
    candidates = search_top_k(
        queries.withColumn("cutoff", F.lit(_NO_CUTOFF)),
        lambda lists, _: _select_top_candidates(lists, k + 1),
    )
    cutoffs = candidates.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    queries_with_cutoffs = queries.join(cutoffs, "vec_id", "left").select(
        "vec_id", "vector", F.coalesce("score", F.lit(_NO_CUTOFF)).alias("cutoff")
    )
    return search_top_k(checkpoint(queries_with_cutoffs), _select_cutoff_candidates)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).where(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _count_values(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0


def _group_into_tiles(
    vectors: DataFrame, hash_dim: tuple[str, int], replicate_dim: tuple[str, int]
) -> GroupedData:
    """Hash-partition the vectors into blocks, and replicate them across the other side's blocks."""
    return (
        vectors.withColumn(
            hash_dim[0], F.pmod(F.xxhash64("vec_id"), F.lit(hash_dim[1])).cast("int")
        )
        .withColumn(
            replicate_dim[0],
            F.explode(F.sequence(F.lit(0), F.lit(replicate_dim[1] - 1))),
        )
        .groupBy("query_block", "row_block")
    )


def _select_top_candidates(
    lists: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) pairs that rank in the top ``count`` of any of the query's lists."""
    n_rows = lists.shape[2]
    n_skipped = max(n_rows - count, 0)
    top_idx = np.argpartition(lists, n_skipped, axis=2)[:, :, n_skipped:]
    return np.divmod(
        np.unique(np.arange(lists.shape[1])[:, None] * n_rows + top_idx), n_rows
    )


def _select_cutoff_candidates(
    lists: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that meet the uniform threshold in a list and whose upper bound meets the cutoff."""
    thresholds = -(-cutoffs // len(lists))
    query_idx, row_idx = np.nonzero((lists >= thresholds[:, None]).any(axis=0))
    upper_bounds = np.maximum(
        lists[:, query_idx, row_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    is_candidate = upper_bounds >= cutoffs[query_idx]
    return query_idx[is_candidate], row_idx[is_candidate]


def _search_tile(
    queries: pa.Table, rows: pa.Table, selector: CandidateSelector, k: int, n_lists: int
) -> pa.Table:
    """Compute exact scores for a tile's candidate pairs, and keep each query's top ``k``."""
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and rows.num_rows:
        results.extend(_iter_top_pairs(queries, rows, selector, k, n_lists))
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _iter_top_pairs(
    queries: pa.Table, rows: pa.Table, selector: CandidateSelector, k: int, n_lists: int
) -> Iterator[np.ndarray]:
    (queries, left), (rows, right) = _block_to_matrix(queries), _block_to_matrix(rows)
    n_dims = min(left.shape[1], right.shape[1])
    # Doubles multiply far faster than integers, and are exact while sums stay below 2**53.
    score_bound = (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * n_dims
    )
    dtype = np.float64 if score_bound < 2**53 else np.int64
    left, right = (
        np.array_split(matrix[:, :n_dims].astype(dtype), n_lists, axis=1)
        for matrix in (left, right)
    )

    batch_size = max(_SCORE_BATCH_SIZE // (n_lists * rows.num_rows), 1)
    for offset in range(0, queries.num_rows, batch_size):
        batch = queries.slice(offset, batch_size)
        partial_scores = [
            a[offset : offset + batch_size] @ b.T
            for a, b in zip(left, right, strict=True)
        ]
        lists = np.array(partial_scores, np.int64)
        query_idx, row_idx = selector(lists, batch["cutoff"].to_numpy())
        ids = batch["vec_id"].to_numpy()[query_idx], rows["vec_id"].to_numpy()[row_idx]
        pairs = np.stack([*ids, lists[:, query_idx, row_idx].sum(axis=0)])[
            :, ids[0] != ids[1]
        ]
        pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
        yield pairs[
            :, np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0]) < k
        ]


def _block_to_matrix(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate a block by id, and return its rows and their vectors as a zero-padded matrix."""
    vectors = block["vector"].combine_chunks()
    ids = block["vec_id"].to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = (
        np.lexsort((*matrix.T[::-1], ids)) if has_duplicates else np.arange(len(ids))
    )
    unique_idx = order[np.unique(ids[order], return_index=True)[1]]
    return (
        block.drop_columns("vector").take(unique_idx).combine_chunks(),
        matrix[unique_idx],
    )
