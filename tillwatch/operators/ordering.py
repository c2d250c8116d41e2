"""Exact row numbers, order statistics, running sums and samples without a single-task window."""

import bisect
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.runtime import checkpoint, map_concurrently

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33

# Selection narrows the search by sampling until at most twice the sample size remains to collect.
_SELECTION_SAMPLE_SIZE = 4096
_MAX_COLLECTED_KEYS = 2 * _SELECTION_SAMPLE_SIZE


def with_row_position(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "row_pos"
) -> DataFrame:
    """Add consecutive row numbers starting at 0. ``order_by`` must have no ties.

    After a distributed sort, each row's index within its partition is offset by the sizes of the
    preceding partitions. The checkpoint fixes the sort's sampled partition bounds, so that both
    steps see the same partitions.
    """
    monotonic_id = F.col("_slot")
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    indexed_df = sorted_df.withColumn(
        "_part", F.shiftright(monotonic_id, _ROW_INDEX_BITS)
    )
    cumulative_count = F.sum("count").over(Window.orderBy("_part"))
    partition_offsets_df = (
        indexed_df.groupBy("_part")
        .count()
        .select("_part", (cumulative_count - F.col("count")).alias("_offset"))
    )
    return (
        indexed_df.join(F.broadcast(partition_offsets_df), "_part")
        .withColumn(
            output_column,
            F.col("_offset") + monotonic_id.bitwiseAND((1 << _ROW_INDEX_BITS) - 1),
        )
        .drop("_slot", "_part", "_offset")
    )


def sorts_before(columns: Sequence[str], key: Sequence) -> Column:
    """Return a pushdown-friendly predicate for rows whose columns sort strictly before ``key``."""
    first = F.col(columns[0])
    if len(columns) == 1:
        return first < key[0]
    return (first < key[0]) | ((first == key[0]) & sorts_before(columns[1:], key[1:]))


def select_keys_at_ranks(
    keys_df: DataFrame, n_rows: int, ranks: Sequence[int]
) -> list[tuple]:
    """Return the keys at the given zero-based ``ranks`` in sort order, without a full sort.

    ``keys_df`` must hold ``n_rows`` distinct rows with no nulls or NaN. As in Floyd-Rivest
    selection, a sample provides pivots that closely bracket each rank, one scan counts the rows
    below each pivot, and the search recurses into the bracket that contains the rank. An
    unrepresentative sample slows the search but cannot change the result.
    """
    if n_rows <= _MAX_COLLECTED_KEYS:
        sorted_keys = _collect_sorted(keys_df)
        return [sorted_keys[rank] for rank in ranks]

    sample = _collect_sorted(
        keys_df.sample(_SELECTION_SAMPLE_SIZE / n_rows, seed=n_rows)
    )
    margin = math.isqrt(2 * len(sample))
    pivots = sorted(
        {
            sample[min(max(rank * len(sample) // n_rows + shift, 0), len(sample) - 1)]
            for rank in ranks
            for shift in (-margin, margin)
        }
    )
    below_pivot = [sorts_before(keys_df.columns, pivot) for pivot in pivots]
    counts = [0, *keys_df.agg(*map(F.count_if, below_pivot)).first(), n_rows]
    below_pivot = [F.lit(False), *below_pivot, F.lit(True)]

    def search_bracket(rank: int) -> tuple:
        upper = bisect.bisect_right(counts, rank)
        bracket_df = keys_df.where(below_pivot[upper] & ~below_pivot[upper - 1])
        offset = counts[upper - 1]
        size = counts[upper] - counts[upper - 1]
        return select_keys_at_ranks(
            checkpoint(bracket_df) if size > _MAX_COLLECTED_KEYS else bracket_df,
            size,
            [rank - offset],
        )[0]

    return map_concurrently(keys_df.sparkSession, search_bracket, ranks)


def _collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def select_first_n_rows(
    df: DataFrame, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, unsorted. ``order_by`` must have no ties.

    ``orderBy().limit()`` would send up to ``limit`` rows from every partition to one task.
    """
    keys_df = checkpoint(df.select(*order_by))
    n_rows = keys_df.count()
    if n_rows <= limit:
        return df
    (first_excluded_key,) = select_keys_at_ranks(keys_df, n_rows, [limit])
    return df.where(sorts_before(order_by, first_excluded_key))


def hash_to_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic pseudo-random number from 0 to 1."""
    return F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5


def sampling_upper_bound(sample_size: int, n_rows: int) -> float:
    """Return an upper bound on the ``sample_size`` smallest of ``n_rows`` uniform draws.

    The bound fails with probability below 1e-20.
    """
    return (sample_size + 10 * math.sqrt(sample_size) + 100) / max(n_rows, 1)


def sample_exact_size(
    df: DataFrame, n_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` of the ``n_rows`` transactions uniformly, or all if there are fewer.

    The same seed selects the same transactions regardless of partitioning or storage layout.
    """
    draw = hash_to_uniform(seed, "txn_id")
    return (
        df.where(draw <= sampling_upper_bound(sample_size, n_rows))
        .orderBy(draw, "txn_id")
        .limit(sample_size)
    )


def with_running_sums(
    df: DataFrame,
    group_keys: Sequence[str],
    chunk_key: str,
    order_by: Column | str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums over groups of any size.

    Within a group, rows are ordered by ``chunk_key`` and then by ``order_by``. Each window covers
    one chunk; a second window over the chunk totals supplies the offset from preceding chunks. For
    each entry ``name: column`` of ``sums`` the result has ``name``, the sum up to and including
    the row, and ``total_<column>``, the sum over the whole group.
    """
    keys = [*group_keys, chunk_key]
    group_window = Window.partitionBy(*group_keys).orderBy(chunk_key)
    preceding_chunks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_chunks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    offset_columns = {name: f"_carried_{name}" for name in sums}
    chunk_totals_df = df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums.values()))
    offsets_df = chunk_totals_df.select(
        *keys,
        *(
            F.sum(c).over(preceding_chunks).alias(offset_columns[name])
            for name, c in sums.items()
        ),
        *(F.sum(c).over(all_chunks).alias(f"total_{c}") for c in sums.values()),
    )
    return (
        df.withColumns(
            {name: F.sum(column).over(running_window) for name, column in sums.items()}
        )
        .join(offsets_df, keys)
        .withColumns(
            {name: F.col(name) + F.zeroifnull(offset_columns[name]) for name in sums}
        )
        .drop(*offset_columns.values())
    )
