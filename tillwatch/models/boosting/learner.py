"""The boosting loop, its depth-wise and leaf-wise presets, and the fitted model."""

import logging
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numeric import sigmoid
from tillwatch.models.base import SEED, Constants, Model, TrainingSet
from tillwatch.models.binning import Binning
from tillwatch.models.boosting.growth import Split, TreeRules, grow_tree
from tillwatch.models.boosting.histograms import (
    ROWS,
    BinnedRows,
    Leaves,
    Path,
    WeightedLogLoss,
)
from tillwatch.models.trees import collect_nodes, build_node_table, with_leaf_sum

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostedModel(Model):
    """A boosted tree ensemble. The log-odds of fraud are ``intercept`` plus the sum of leaf values."""

    family = "boosted_trees"

    nodes: pa.Table
    intercept: float = 0.0

    def with_log_odds(self, rows: DataFrame, output_col: str = "log_odds") -> DataFrame:
        """Add each row's log-odds of fraud."""
        return with_leaf_sum(rows, output_col, self.nodes).withColumn(
            output_col, self.intercept + F.col(output_col)
        )

    def first_trees(self, n_trees: int) -> "BoostedModel":
        """Return the model truncated to its first ``n_trees`` trees."""
        return BoostedModel(
            self.nodes.filter(pc.field("tree_no") < n_trees), self.intercept
        )

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        return self.with_log_odds(rows, output_col).withColumn(
            output_col, sigmoid(F.col(output_col))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes)

    def constants(self) -> Constants:
        return {"intercept": self.intercept}

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "BoostedModel":
        return cls(collect_nodes(table), constants["intercept"])


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting with initial log-odds of 0 and equal total weight for both classes.

    With ``weigh_up_frauds``, legitimate rows have weight 1; otherwise the mean row weight is 1. A
    pilot sample of up to about ``max_pilot_rows`` rows selects the nodes to compute histograms for.
    A smaller sample needs more passes but produces the same trees.
    """

    rules: TreeRules
    learning_rate: float
    max_bins: int
    weigh_up_frauds: bool = False
    n_trees: int = 100
    max_pilot_rows: int = 250_000
    seed: int = SEED

    def fit(self, training: TrainingSet) -> BoostedModel:
        """Fit up to ``n_trees`` trees, stopping early if no valid split remains."""
        counts = training.counts
        counts.require_both()
        class_weights = (
            (1.0, counts.fraud_weight)
            if self.weigh_up_frauds
            else counts.balanced_weights
        )
        loss = WeightedLogLoss.of(training, class_weights)
        binning = Binning.fit(training, self.max_bins)

        nodes = []
        with BinnedRows(
            training, binning, loss, self.max_pilot_rows, self.seed
        ) as binned_rows:
            for tree_no in range(self.n_trees):
                splits = grow_tree(
                    self.rules,
                    loss.unit,
                    binned_rows.measure,
                    binned_rows.pilot.histogram,
                )
                if not splits:
                    break
                node_sums = _aggregate_by_node(splits)
                leaves = {
                    path: self.learning_rate
                    * self.rules.newton_step(node_sums[path], loss.unit)
                    for path in node_sums
                    if path not in splits
                }
                nodes += _build_node_rows(tree_no, splits, leaves, binning)
                if tree_no + 1 < self.n_trees:
                    binned_rows.add_tree(leaves)
            logger.info(
                "Boosting made %d passes over %d rows",
                binned_rows.passes,
                counts.n_rows,
            )
        return BoostedModel(build_node_table(nodes))


def _aggregate_by_node(splits: dict[Path, Split]) -> dict:
    node_sums = {(): splits[()].left + splits[()].right}
    for path, split in splits.items():
        node_sums.update(zip(split.children(path), (split.left, split.right)))
    return node_sums


def _build_node_rows(
    tree_no: int, splits: dict[Path, Split], leaves: Leaves, binning: Binning
) -> list:
    node_sums = _aggregate_by_node(splits)
    node_no_by_path = {path: node_no for node_no, path in enumerate(node_sums)}
    rows = []
    for path, node_no in node_no_by_path.items():
        if split := splits.get(path):
            threshold = binning.cuts[split.feature][split.last_left]
            node_fields = (
                split.feature,
                threshold,
                *map(node_no_by_path.get, split.children(path)),
                0.0,
            )
        else:
            node_fields = (-1, 0.0, -1, -1, leaves[path])
        rows.append((tree_no, node_no, len(path), *node_fields, node_sums[path][ROWS]))
    return rows


DEPTHWISE = Boosting(
    TreeRules(
        max_leaves=64, max_depth=6, l2=1.0, min_child_hessian=1.0, min_child_rows=1
    ),
    learning_rate=0.3,
    max_bins=256,
    weigh_up_frauds=True,
)
LEAFWISE = Boosting(
    TreeRules(
        max_leaves=31, max_depth=30, l2=0.0, min_child_hessian=1e-3, min_child_rows=20
    ),
    learning_rate=0.1,
    max_bins=255,
)
