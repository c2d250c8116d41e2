"""Local outlier factor (Breunig et al. 2000) of new rows against the legitimate training rows."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.errors import TrainingDataError
from tillwatch.models.base import Constants, Model, TrainingSet
from tillwatch.operators.neighbours import NeighbourIndex, NeighbourSearch
from tillwatch.operators.neighbours.sweep import QueryBlock
from tillwatch.operators.neighbours.tiles import find_nearest_points
from tillwatch.operators.vectors import to_matrix, with_kernel_column
from tillwatch.runtime import checkpoint

NEIGHBOURS = 20
MAX_BROADCAST_POINTS = 5000

# Keeps the local reachability density finite when many rows are duplicates.
_REACHABILITY_EPSILON = 1e-10

_K_DISTANCE_SCHEMA = "neighbour_id bigint, k_distance double"


@dataclass(frozen=True)
class OutlierFactorModel(Model):
    """Fitted LOF model storing ``point_no``, ``coords``, ``k_distance`` and ``lrd`` per point.

    ``lrd`` is the local reachability density. The raw score is the negative outlier factor, where
    the factor is the neighbours' mean density divided by the row's own density.

    There is one point per legitimate training row, so the points are broadcast only if there are
    at most ``broadcast_points`` and the search is exact; otherwise they are joined. The ``index``
    is saved with the model as each point's ``cell`` plus some constants, so scoring does not have
    to rebuild it.
    """

    family = "outlier_factor"

    points: DataFrame
    neighbours: int = NEIGHBOURS
    search: NeighbourSearch = NeighbourSearch()
    broadcast_points: int = MAX_BROADCAST_POINTS
    index: NeighbourIndex | None = None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        n_points = self.index.n_points if self.index else self.points.count()
        k = min(self.neighbours, n_points - 1)
        if n_points <= self.broadcast_points and not self.search.approximate:
            return self._score_by_broadcast(df, output_col, k)
        points_df = self.points.selectExpr(
            "point_no AS txn_id", f"coords AS {VECTOR_COLUMN}"
        )
        return self._score_by_join(
            df, output_col, self.index or self.search.index(points_df, n_points, k)
        )

    def _score_by_broadcast(self, df: DataFrame, output_col: str, k: int) -> DataFrame:
        points = self.points.toArrow().sort_by("point_no")
        coords = to_matrix(points["coords"])
        k_distance = points["k_distance"].to_numpy()
        density = points["lrd"].to_numpy()

        def score_vectors(vectors: np.ndarray) -> np.ndarray:
            _, neighbour_idx, distances = (
                a.reshape(-1, k) for a in find_nearest_points(vectors, coords, k)
            )
            reachability = np.maximum(distances, k_distance[neighbour_idx])
            return -density[neighbour_idx].mean(axis=1) * (
                _REACHABILITY_EPSILON + reachability.mean(axis=1)
            )

        return with_kernel_column(df, output_col, score_vectors, chunk_rows=4096)

    def _score_by_join(
        self, df: DataFrame, output_col: str, index: NeighbourIndex
    ) -> DataFrame:
        indexed_df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        with index.searched(
            indexed_df.selectExpr("_row AS txn_id", VECTOR_COLUMN)
        ) as knn_result:
            knn_result.look_up(
                self.points.selectExpr("point_no AS neighbour_id", "k_distance", "lrd")
            )
            scores_df = checkpoint(
                knn_result.rows(_compute_raw_scores, "_row bigint, _raw double")
            )
        return (
            indexed_df.join(scores_df, "_row")
            .withColumn(output_col, F.col("_raw"))
            .drop("_row", "_raw")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.points

    def constants(self) -> Constants:
        index_constants = self.index.numbers() if self.index else {}
        return {"neighbours": self.neighbours, **asdict(self.search), **index_constants}

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "OutlierFactorModel":
        columns = ["point_no", "coords", "k_distance", "lrd"]
        index = None
        if "planes" in constants:
            columns.append("cell")
            index_points_df = table.selectExpr(
                "cell", "point_no AS neighbour_id", "coords AS point"
            )
            index = NeighbourIndex.from_numbers(
                constants, index_points_df.where("cell IS NOT NULL")
            )
        return cls(
            table.select(columns),
            int(constants.get("neighbours", NEIGHBOURS)),
            NeighbourSearch.from_numbers(constants),
            index=index,
        )


@dataclass(frozen=True)
class LocalOutlierFactor:
    """Learner that computes the local reachability density of each legitimate training row."""

    neighbours: int = NEIGHBOURS
    search: NeighbourSearch = NeighbourSearch()

    def fit(self, training: TrainingSet) -> OutlierFactorModel:
        """Fit the model with one k-NN self-join and a lookup of each neighbour's k-distance.

        Only the k-distance and mean reachability distance are checkpointed per row. They are
        joined to the feature vectors lazily.
        """
        legitimate_df = training.legitimate
        n_points = training.counts.n_legitimate
        if n_points < 2:
            raise TrainingDataError(
                f"Outlier factors need two legitimate training rows, but there are {n_points}."
            )
        k = min(self.neighbours, n_points - 1)
        index = self.search.index(legitimate_df, n_points, k)
        with index.searched(legitimate_df, exclude_self=True) as knn_result:
            knn_result.look_up(
                knn_result.rows(_compute_k_distances, _K_DISTANCE_SCHEMA)
            )
            reachability_df = checkpoint(
                knn_result.rows(
                    _compute_reachability, f"{_K_DISTANCE_SCHEMA}, reach double"
                )
            )
        points_df = (
            reachability_df.groupBy(F.col("neighbour_id").alias("point_no"))
            .agg(
                F.max("k_distance").alias("k_distance"),
                (1 / F.avg("reach")).alias("lrd"),
            )
            .join(
                index.points.selectExpr("neighbour_id AS point_no", "cell"),
                "point_no",
                "left",
            )
            .join(
                legitimate_df.selectExpr(
                    "txn_id AS point_no", f"{VECTOR_COLUMN} AS coords"
                ),
                "point_no",
            )
            .select("point_no", "coords", "k_distance", "lrd", "cell")
        )
        return OutlierFactorModel(points_df, self.neighbours, self.search, index=index)


def _compute_k_distances(block: QueryBlock) -> pa.RecordBatch:
    k_distances = block.distances[np.arange(len(block.ids)), block.n_found - 1]
    return pa.record_batch({"neighbour_id": block.ids, "k_distance": k_distances})


def _compute_reachability(block: QueryBlock) -> pa.RecordBatch:
    return _compute_k_distances(block).append_column(
        "reach", pa.array(_mean_reachability_distance(block))
    )


def _mean_reachability_distance(block: QueryBlock) -> np.ndarray:
    return _REACHABILITY_EPSILON + block.mean(
        np.maximum(block.distances, block.values["k_distance"])
    )


def _compute_raw_scores(block: QueryBlock) -> pa.RecordBatch:
    with np.errstate(over="ignore", invalid="ignore"):
        raw_scores = -block.mean(block.values["lrd"]) * _mean_reachability_distance(
            block
        )
    return pa.record_batch({"_row": block.ids, "_raw": raw_scores})
