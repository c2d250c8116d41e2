"""Node table schema and tree traversal shared by all tree models."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.operators.blocks import from_batches, to_blocks
from tillwatch.operators.lookup import LookupTable
from tillwatch.operators.vectors import (
    compute_block_count,
    to_matrix,
    with_kernel_column,
)
from tillwatch.runtime import checkpoint, collect_bounded

# A row goes to left_no if its feature value is <= threshold. Node 0 is the root; leaves have -1
# as their feature and children. cover is the number of training rows that reached the node.
NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int64(),
        "node_no": pa.int64(),
        "node_depth": pa.int64(),
        "feature_no": pa.int64(),
        "threshold": pa.float64(),
        "left_no": pa.int64(),
        "right_no": pa.int64(),
        "leaf_value": pa.float64(),
        "cover": pa.int64(),
    }
)

# Maximum number of nodes to broadcast to the executors at once (about 100 MB).
MAX_BROADCAST_NODES = 2_000_000


def build_node_table(nodes: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in the column order of :data:`NODE_SCHEMA`."""
    return pa.Table.from_pylist(
        [dict(zip(NODE_SCHEMA.names, node)) for node in nodes], NODE_SCHEMA
    )


def collect_nodes(
    nodes_df: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> pa.Table:
    """Collect a node table to the driver after checking that it is small enough to broadcast."""
    return collect_bounded(
        nodes_df.select(NODE_SCHEMA.names), max_nodes, "The node table"
    )


@dataclass(frozen=True)
class Trees:
    """A tree ensemble as flat arrays indexed by node, with each tree stored contiguously."""

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "Trees":
        """Build the arrays from a node table, whose rows may be in any order."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in NODE_SCHEMA.names}
        tree_offsets = columns["tree_no"] << 32
        child_ids = np.column_stack([columns["left_no"], columns["right_no"]])
        return cls(
            roots=np.flatnonzero(columns["node_no"] == 0),
            children=np.searchsorted(
                tree_offsets + columns["node_no"], tree_offsets[:, None] + child_ids
            ),
            feature=columns["feature_no"],
            threshold=columns["threshold"],
            value=columns["leaf_value"],
            cover=columns["cover"],
        )

    def leaf_sum(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values, vectorising the traversal over rows and trees."""
        n_rows, n_features = vectors.shape
        values = vectors.ravel()
        children = self.children.ravel()
        current_nodes = np.tile(self.roots, n_rows)
        row_offsets = np.repeat(np.arange(n_rows) * n_features, len(self.roots))
        active = np.flatnonzero(self.feature[current_nodes] >= 0)
        while active.size:
            node = current_nodes[active]
            goes_right = (
                values[row_offsets[active] + self.feature[node]] > self.threshold[node]
            )
            current_nodes[active] = node = children[2 * node + goes_right]
            active = active[self.feature[node] >= 0]
        return self.value[current_nodes].reshape(n_rows, len(self.roots)).sum(axis=1)


def with_leaf_sum(df: DataFrame, output_col: str, nodes: pa.Table) -> DataFrame:
    """Add a column with each row's ``leaf_value`` summed over all trees."""
    return with_kernel_column(df, output_col, Trees.of(nodes).leaf_sum, chunk_rows=256)


def with_leaf_sum_tiled(
    df: DataFrame, output_col: str, nodes_df: DataFrame, trees_per_tile: int
) -> DataFrame:
    """Compute :func:`with_leaf_sum` for many large trees by crossing row blocks with tree groups.

    Blocks and groups are stored once and read by the tasks of their Cartesian product, so only
    the partial sums are shuffled.
    """

    def sum_tile(tile: tuple[pa.Table, tuple[int, Trees]]) -> pa.RecordBatch:
        block, (group_id, trees) = tile
        chunks = np.array_split(
            to_matrix(block[VECTOR_COLUMN]), block.num_rows // 256 + 1
        )
        sums = np.concatenate(list(map(trees.leaf_sum, chunks)))
        group_ids = np.full(len(sums), group_id)
        return pa.record_batch(
            {"_row": block["_row"].to_numpy(), "trees": group_ids, "sum": sums}
        )

    indexed_df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
    repartitioned_df = indexed_df.select("_row", VECTOR_COLUMN).repartition(
        compute_block_count(indexed_df.count()), "_row"
    )
    row_blocks = to_blocks(repartitioned_df, lambda block: block)
    max_tree_no, n_nodes = nodes_df.agg(F.max("tree_no"), F.count("*")).first()
    grouped_nodes_df = nodes_df.withColumn(
        "trees", F.expr(f"int(tree_no div {trees_per_tile})")
    )
    tree_groups = to_blocks(
        grouped_nodes_df.repartitionById(max_tree_no // trees_per_tile + 1, "trees"),
        lambda group: (group["trees"][0].as_py(), Trees.of(group)),
        n_nodes,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    partial_sums = row_blocks.cartesian(tree_groups).map(sum_tile)
    # Sum the groups in a fixed order so that identical rows get bit-identical scores.
    ordered_sum_sql = (
        "aggregate(sort_array(collect_list((trees, sum))).sum, 0D, (a, b) -> a + b)"
    )
    sums_df = checkpoint(
        from_batches(df.sparkSession, partial_sums, "_row long, trees long, sum double")
        .groupBy("_row")
        .agg(F.expr(ordered_sum_sql).alias("_sum"))
    )
    tree_groups.unpersist()
    return (
        indexed_df.join(sums_df, "_row")
        .withColumn(output_col, F.col("_sum"))
        .drop("_row", "_sum")
    )


def with_leaf_sum_by_joins(
    df: DataFrame, output_col: str, nodes_df: DataFrame
) -> DataFrame:
    """Compute :func:`with_leaf_sum` for trees too large to broadcast, using one join per level."""
    indexed_df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
    max_tree_no, max_depth = nodes_df.agg(F.max("tree_no"), F.max("node_depth")).first()
    active_df = indexed_df.selectExpr(
        "_row",
        VECTOR_COLUMN,
        f"explode(sequence(0L, {max_tree_no}L)) AS tree_no",
        "0L AS node_no",
    )
    child_sql = f"if({VECTOR_COLUMN}[int(feature_no)] <= threshold, left_no, right_no) AS node_no"
    leaf_dfs = []
    for depth in range(max_depth + 1):
        level_lookup = LookupTable(
            nodes_df.where(F.col("node_depth") == depth), ["tree_no", "node_no"]
        )
        joined_df = checkpoint(level_lookup.attach(active_df, spread_by="_row"))
        leaf_dfs.append(joined_df.where("feature_no < 0").select("_row", "leaf_value"))
        active_df = joined_df.where("feature_no >= 0").selectExpr(
            "_row", VECTOR_COLUMN, "tree_no", child_sql
        )
    sums_df = (
        reduce(DataFrame.union, leaf_dfs)
        .groupBy("_row")
        .agg(F.sum("leaf_value").alias("_sum"))
    )
    return (
        indexed_df.join(sums_df, "_row")
        .withColumn(output_col, F.col("_sum"))
        .drop("_row", "_sum")
    )
