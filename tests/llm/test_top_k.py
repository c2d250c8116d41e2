"""Tests for the threshold-based top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tillwatch.llm.top_k import quantize, top_inner_products
from tillwatch.runtime import create_local_dataframe


@pytest.mark.parametrize(
    ("spread", "n_lists", "block_values"),
    [(100, 2, 1 << 20), (2, 3, 200), (2**28, 9, 1000)],
)
def test_results_match_brute_force(spark, spread, n_lists, block_values):
    vectors = np.random.default_rng(0).integers(-spread, spread, (300, 7))
    vectors[::3] = vectors[0]
    df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    result_df = top_inner_products(
        df.where("vec_id % 5 = 0"), df, 5, n_lists, block_values
    )

    expected = []
    for query_id in range(0, 300, 5):
        scores = vectors @ vectors[query_id]
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_handles_edge_case_inputs(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [-1.0, 1.0]),
        (2, [0.5]),
        (3, []),
    ]
    invalid_rows = [
        *enumerate([None, [None], [math.nan], [-math.inf], [1e30]], 4),
        (None, [1.0]),
    ]
    embeddings_df = create_local_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    df = with_conflicting_columns(
        embeddings_df.withColumn("vector", quantize("embedding")), "score", "cutoff"
    )
    assert sorted(
        top_inner_products(df.where("vec_id IN (0, 6)"), df, 5).collect()
    ) == [
        (0, 1, 2, 256 * 128),
        (0, 2, 3, 0),
        (0, 3, 1, -256 * 256 - 256),
    ]
    assert top_inner_products(df, df.limit(0), 5).collect() == []
    assert top_inner_products(df.limit(0), df, 5).collect() == []
