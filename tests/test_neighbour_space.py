"""Tests that neighbour join shuffle size is linear in the input, for any cell or tile count."""

from dataclasses import replace

import numpy as np

from tests.builders import make_vector_df
from tests.scratch_space import peak_shuffle_bytes
from tillwatch.operators.neighbours import NeighbourSearch

POINTS = np.random.default_rng(0).normal(size=(3000, 30))


def test_exact_join_does_not_replicate_rows_per_tile(spark):
    points_df = make_vector_df(spark, POINTS)
    index = NeighbourSearch(tile_rows=200).index(points_df, len(POINTS), k=20)
    assert (
        peak_shuffle_bytes(spark, lambda: index.nearest(points_df).toArrow())
        < 4 * POINTS.nbytes
    )


def test_approximate_join_does_not_replicate_queries_per_cell(spark):
    points_df = make_vector_df(spark, POINTS)
    search = NeighbourSearch(approximate=True, cell_rows=48, tile_rows=300)
    index = search.index(points_df, len(POINTS), k=20)
    assert (
        peak_shuffle_bytes(spark, lambda: index.nearest(points_df).toArrow())
        < 7 * POINTS.nbytes
    )


def test_approximate_join_shuffles_no_vectors_and_is_independent_of_slab_size(spark):
    points_df = make_vector_df(spark, POINTS)
    neighbours = []
    single_slab_index = NeighbourSearch(approximate=True, cell_rows=48).index(
        points_df, len(POINTS), k=20
    )
    multi_slab_index = replace(
        single_slab_index, search=replace(single_slab_index.search, tile_rows=300)
    )
    peak_bytes = peak_shuffle_bytes(
        spark, lambda: neighbours.extend(multi_slab_index.nearest(points_df).collect())
    )
    assert peak_bytes < 0.2 * POINTS.nbytes
    assert sorted(neighbours) == sorted(single_slab_index.nearest(points_df).collect())
