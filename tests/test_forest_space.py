"""Tests that a random forest's shuffle disk usage does not grow with the number of trees."""

import numpy as np

from tests.builders import make_vector_df
from tests.scratch_space import peak_shuffle_bytes
from tillwatch.models import forest

VECTORS = np.random.default_rng(0).normal(size=(20_000, 30))


def test_scoring_does_not_replicate_rows_per_tree_group(spark, training):
    nodes = forest.RandomForest(n_trees=12, max_depth=2).fit(training).nodes
    model = forest.ForestModel(nodes, broadcast_nodes=7)
    df = make_vector_df(spark, VECTORS)
    peak = peak_shuffle_bytes(
        spark, lambda: model.score(df, "score").select("score").toArrow()
    )
    assert peak < 3 * VECTORS.nbytes
