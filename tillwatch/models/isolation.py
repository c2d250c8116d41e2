"""Isolation forest (Liu, Ting and Zhou 2008): anomalies take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.errors import TrainingDataError
from tillwatch.models.base import SEED, Constants, Model, TrainingSet
from tillwatch.models.trees import (
    NODE_SCHEMA,
    collect_nodes,
    build_node_table,
    with_leaf_sum,
)
from tillwatch.operators.ordering import sampling_upper_bound, hash_to_uniform
from tillwatch.operators.vectors import to_matrix
from tillwatch.runtime import ship_package, get_target_parallelism

EULER_GAMMA = 0.5772156649


def expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of further random splits needed to isolate one of ``n_rows`` rows."""
    general_case = (
        2 * (np.log(np.maximum(n_rows - 1, 1)) + EULER_GAMMA)
        - 2 * (n_rows - 1) / n_rows
    )
    return np.where(n_rows > 2, general_case, n_rows - 1.0)


@dataclass(frozen=True)
class IsolationModel(Model):
    """A fitted isolation forest. Raw scores range from -1 (most anomalous) towards 0 (most normal)."""

    family = "isolation_trees"

    nodes: pa.Table

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        depth = self.nodes["node_depth"].to_numpy()
        cover = self.nodes["cover"].to_numpy()
        path_length = depth + expected_path_length(cover)
        nodes = self.nodes.drop_columns("leaf_value").append_column(
            "leaf_value", [path_length]
        )
        expected_total_length = float(path_length[depth == 0].sum())
        scored = with_leaf_sum(rows, output_col, nodes)
        return scored.withColumn(
            output_col, -F.pow(2.0, -F.col(output_col) / expected_total_length)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes)

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "IsolationModel":
        return cls(collect_nodes(table))


@dataclass(frozen=True)
class IsolationForest:
    """Grows each tree within a single task, on a random sample of ``tree_rows`` legitimate rows."""

    n_trees: int = 100
    tree_rows: int = 256
    seed: int = SEED

    def fit(self, training: TrainingSet) -> IsolationModel:
        """Fit the forest, sampling for all trees in one scan and shuffling little more than the samples."""
        n_legitimate = training.counts.n_legitimate
        if n_legitimate < 2:
            raise TrainingDataError(
                f"An isolation forest needs two legitimate training rows, but has {n_legitimate}."
            )
        ship_package(training.spark)
        tree_no_expr = f"explode(sequence(0, {self.n_trees - 1})) AS tree_no"
        nodes = (
            training.legitimate.selectExpr("txn_id", VECTOR_COLUMN, tree_no_expr)
            .withColumn("draw", hash_to_uniform(self.seed, "tree_no", "txn_id"))
            .where(F.col("draw") <= sampling_upper_bound(self.tree_rows, n_legitimate))
            .repartition(
                min(get_target_parallelism(training.spark), self.n_trees), "tree_no"
            )
            .groupBy("tree_no")
            .applyInArrow(
                lambda candidates: self._grow(candidates),
                from_arrow_schema(NODE_SCHEMA),
            )
        )
        return IsolationModel(collect_nodes(nodes))

    def _grow(self, candidates: pa.Table) -> pa.Table:
        tree_no = candidates["tree_no"][0].as_py()
        rng = np.random.default_rng([self.seed, tree_no])
        sample = to_matrix(candidates.sort_by("draw")[: self.tree_rows][VECTOR_COLUMN])
        max_depth = math.ceil(math.log2(len(sample)))

        nodes, queue = [], [(sample, 0)]
        for node_no, (rows, depth) in enumerate(queue):
            low, high = rows.min(axis=0), rows.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            split = (-1, 0.0, -1, -1)
            if depth < max_depth and splittable_features.size:
                feature = rng.choice(splittable_features)
                max_threshold = np.nextafter(high[feature], -np.inf)
                threshold = min(rng.uniform(low[feature], high[feature]), max_threshold)
                split = (feature, threshold, len(queue), len(queue) + 1)
                left_mask = rows[:, feature] <= threshold
                queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
            nodes.append((tree_no, node_no, depth, *split, 0.0, len(rows)))
        return build_node_table(nodes)
