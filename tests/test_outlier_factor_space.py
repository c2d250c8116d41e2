"""Tests that local outlier factors are exact across multiple slabs, with bounded shuffle size."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import collect_arrays, make_vector_df
from tests.scratch_space import peak_shuffle_bytes
from tillwatch.models.base import TrainingSet
from tillwatch.models.lof import LocalOutlierFactor
from tillwatch.operators.imbalance import ClassCounts
from tillwatch.operators.neighbours import NeighbourSearch
from tillwatch.runtime import checkpoint

QUERIES, POINTS = np.random.default_rng(1).normal(size=(2, 1200, 30))


def test_fit_shuffle_size_is_linear_in_row_count(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.operators.neighbours.join._SLABS_PER_CHECKPOINT", 2)
    queries, points = np.split(np.random.default_rng(0).normal(size=(1250, 30)), [50])
    training = TrainingSet.of(make_vector_df(spark, points))
    models = []
    estimator = LocalOutlierFactor(search=NeighbourSearch(tile_rows=60))
    peak_bytes = peak_shuffle_bytes(
        spark, lambda: models.append(estimator.fit(training))
    )
    assert peak_bytes < 10 * points.nbytes
    (raw_scores,) = collect_arrays(
        models[0].score(make_vector_df(spark, queries), "raw"), "raw"
    )
    np.testing.assert_allclose(
        -raw_scores, brute_force.local_outlier_factors(queries, points, 20)
    )


def test_scoring_shuffles_neither_vectors_nor_pairs(spark):
    model = LocalOutlierFactor().fit(TrainingSet.of(make_vector_df(spark, POINTS)))
    join_model = replace(model, broadcast_points=0)
    queries_df = make_vector_df(spark, QUERIES)
    raw_scores = []

    def score():
        raw_scores.extend(
            collect_arrays(
                join_model.score(queries_df, "raw").select("txn_id", "raw"), "raw"
            )
        )

    assert peak_shuffle_bytes(spark, score) < POINTS.nbytes
    np.testing.assert_allclose(
        -raw_scores[0], brute_force.local_outlier_factors(QUERIES, POINTS, 20)
    )


def test_density_lookup_spans_multiple_value_slabs(spark, monkeypatch):
    monkeypatch.setattr(
        "tillwatch.operators.neighbours.resident._TILES_PER_VALUE_SLAB", 2
    )
    queries, points = QUERIES[:50], POINTS[:300]
    estimator = LocalOutlierFactor(search=NeighbourSearch(tile_rows=60))
    model = replace(
        estimator.fit(TrainingSet.of(make_vector_df(spark, points))), broadcast_points=0
    )
    (raw_scores,) = collect_arrays(
        model.score(make_vector_df(spark, queries), "raw"), "raw"
    )
    np.testing.assert_allclose(
        -raw_scores, brute_force.local_outlier_factors(queries, points, 20)
    )
    assert model.score(make_vector_df(spark, queries).limit(0), "raw").count() == 0


def test_fit_shuffles_no_pairs_and_only_a_sample_of_vectors(spark):
    cores = spark.sparkContext.defaultParallelism
    points_df = make_vector_df(spark, POINTS).repartitionById(
        cores, F.col("txn_id").cast("int")
    )
    training = TrainingSet(checkpoint(points_df), ClassCounts(len(POINTS), 0))
    peak_bytes = peak_shuffle_bytes(spark, lambda: LocalOutlierFactor().fit(training))
    # The bounded sample used to define the cells is shuffled once, and here it includes every row.
    assert peak_bytes < 1.5 * POINTS.nbytes


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_index_keeps_only_the_first_few_duplicates_of_a_point(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "tillwatch.operators.neighbours.join.BROADCAST_ROWS", broadcast_rows
    )
    points_df = make_vector_df(spark, [5, 1, 5, 5, 2, 5, 1, 5, 1])
    indexed_points = NeighbourSearch().index(points_df, 9, k=2).points.collect()
    assert sorted(point.neighbour_id for point in indexed_points) == [
        0,
        1,
        2,
        3,
        4,
        6,
        8,
    ]
