"""The random forest learner and its fitted model."""

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.models.base import SEED, Constants, Model, TrainingSet
from tillwatch.models.binning import MAX_BINS, Binning
from tillwatch.models.forest.growth import Block, Growth
from tillwatch.models.forest.splitting import Splitter
from tillwatch.models.trees import (
    MAX_BROADCAST_NODES,
    NODE_SCHEMA,
    collect_nodes,
    with_leaf_sum,
    with_leaf_sum_by_joins,
    with_leaf_sum_tiled,
)
from tillwatch.operators.blocks import to_blocks
from tillwatch.operators.vectors import MAX_BLOCK_ROWS


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted random forest. Leaves hold fraud rates, and the score is their mean across trees.

    The size of fully grown trees scales with the training data, so the nodes stay in a DataFrame.
    They are broadcast only if there are at most ``broadcast_nodes``. Otherwise, groups of trees
    within that limit are paired with row blocks on the executors. If a single tree exceeds the
    limit, the trees are traversed with joins.
    """

    family = "forest"

    nodes: DataFrame
    broadcast_nodes: int = MAX_BROADCAST_NODES

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        tree_sizes = [
            row["count"] for row in self.nodes.groupBy("tree_no").count().collect()
        ]
        if sum(tree_sizes) <= self.broadcast_nodes:
            summed = with_leaf_sum(rows, output_col, collect_nodes(self.nodes))
        elif trees_per_tile := self.broadcast_nodes // max(tree_sizes):
            summed = with_leaf_sum_tiled(rows, output_col, self.nodes, trees_per_tile)
        else:
            summed = with_leaf_sum_by_joins(rows, output_col, self.nodes)
        return summed.withColumn(output_col, F.col(output_col) / len(tree_sizes))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.nodes

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "ForestModel":
        return cls(table.select(NODE_SCHEMA.names))


@dataclass(frozen=True)
class RandomForest:
    """Gini trees on bootstrap samples, grown until their leaves are pure or reach ``max_depth``.

    Each node evaluates ``sqrt(n_features)`` features, sampled from those not constant in the node.
    The bootstrap sample size is the row count, capped at ``max_draws``; set that or
    ``min_leaf_rows`` to limit tree size on very large datasets. ``task_rows`` is the node size at
    which a single task builds the subtree, and ``wave_draws`` is the number of sampled rows
    aggregated per pass; neither affects the resulting trees.
    """

    n_trees: int = 100
    max_depth: int = 30
    min_leaf_rows: int = 1
    max_draws: int | None = None
    task_rows: int = MAX_BLOCK_ROWS
    wave_draws: int = 1_000_000_000
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.max_depth <= 30:
            raise ValueError(
                f"A tree can be from 1 to 30 levels deep: {self.max_depth}"
            )

    def fit(self, training: TrainingSet) -> ForestModel:
        """Bin the rows once, then grow the trees in batches of at least one tree."""
        counts = training.counts
        counts.require_both()
        binning = Binning.fit(training, MAX_BINS)
        splitter = Splitter(
            binning,
            counts.balanced_weights,
            self.max_depth,
            self.min_leaf_rows,
            self.seed,
        )
        hash_key = F.xxhash64(F.lit(self.seed), "txn_id").alias("key")
        rows = training.rows.select(VECTOR_COLUMN, "is_fraud", hash_key)
        blocks = to_blocks(rows, lambda table: Block.of(table, binning))

        sample_size = min(self.max_draws or counts.n_rows, counts.n_rows)
        growth = Growth(
            splitter, counts.n_rows, sample_size / counts.n_rows, self.task_rows
        )
        tree_nos = range(self.n_trees)
        batch_size = max(self.wave_draws // sample_size, 1)
        tables = (
            table
            for offset in tree_nos[::batch_size]
            for table in growth.node_tables(
                training.spark, blocks, tree_nos[offset : offset + batch_size]
            )
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return ForestModel(reduce(DataFrame.union, tables))
        finally:
            blocks.unpersist()
