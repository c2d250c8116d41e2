"""Tests that fitting detectors stores the training vectors once and leaves no stale checkpoints."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import collect_arrays, make_vector_df
from tests.comparing import override_conf
from tests.scratch_space import peak_shuffle_bytes
from tillwatch.columns import VECTOR_COLUMN
from tillwatch.models import base
from tillwatch.models.base import TrainingSet
from tillwatch.models.lof import LocalOutlierFactor
from tillwatch.operators.neighbours import NeighbourSearch
from tillwatch.operators.neighbours.sweep import QueryBlock
from tillwatch.operators.neighbours.tiles import NEIGHBOURS_SCHEMA


def list_checkpoint_files(spark) -> set[Path]:
    return set(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("*/part-*")
    )


def new_checkpoint_bytes(spark, existing_files: set[Path]) -> int:
    return sum(
        file.stat().st_size for file in list_checkpoint_files(spark) - existing_files
    )


def test_lof_fit_does_not_checkpoint_vectors_again(spark):
    points = np.random.default_rng(0).normal(size=(1200, 30))
    training = TrainingSet.of(make_vector_df(spark, points))
    existing_files = list_checkpoint_files(spark)
    model = LocalOutlierFactor().fit(training)
    assert new_checkpoint_bytes(spark, existing_files) < 0.3 * points.nbytes
    assert model.points.where("cell IS NOT NULL").count() == len(points)


def test_long_search_checkpoints_only_neighbours_and_survives_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwatch.operators.neighbours.join._SLABS_PER_CHECKPOINT", 1)
    tile_rows, rng = 20, np.random.default_rng(0)
    n_queries = (
        3 * tile_rows * spark.sparkContext.defaultParallelism
    )  # Enough for two query batches.
    queries = rng.normal(size=(n_queries, 100))
    points = rng.normal(size=(200, 100))
    index = NeighbourSearch(tile_rows=tile_rows).index(
        make_vector_df(spark, points), 200, k=3
    )
    existing_files = list_checkpoint_files(spark)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with index.searched(make_vector_df(spark, queries)) as query_blocks:
        assert 0 < new_checkpoint_bytes(spark, existing_files) < 0.3 * queries.nbytes
        for rdd_id, rdd in spark.sparkContext._jsc.getPersistentRDDs().items():
            if rdd_id not in cached_rdd_ids:
                rdd.unpersist(True)
        (actual,) = collect_arrays(
            query_blocks.rows(QueryBlock.found, NEIGHBOURS_SCHEMA), "neighbour_ids"
        )
    assert new_checkpoint_bytes(spark, existing_files) == 0
    np.testing.assert_array_equal(actual, brute_force.nearest(queries, points, 3)[0])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_training_rows_are_shuffled_in_batches(spark, monkeypatch, adaptive):
    monkeypatch.setattr(base, "_ROWS_PER_TURN", 1000, raising=False)
    vectors = np.random.default_rng(0).normal(size=(12_000, 30))
    results = []
    df = make_vector_df(spark, vectors)
    with override_conf(spark, {"spark.sql.adaptive.enabled": adaptive}):
        peak = peak_shuffle_bytes(
            spark, lambda: results.append(TrainingSet.of(df).rows)
        )
    assert peak < 0.5 * vectors.nbytes
    np.testing.assert_array_equal(collect_arrays(results[0], VECTOR_COLUMN)[0], vectors)
    partition_sizes = results[0].groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4000
