"""Tests for model calibration, tuning and replacement, and the model set for large histories."""

from dataclasses import replace

import numpy as np
import pytest
from tests.builders import collect_arrays
from tillwatch.models.base import CLASSIFIER
from tillwatch.operators import calibration
from tillwatch.runtime import checkpoint, create_local_dataframe

SCORES_DDL = "txn_id long, model string, score double, is_fraud int"


def with_few_trees(specs):
    return [
        (
            replace(spec, learner=replace(spec.learner, n_trees=8))
            if spec.kind == CLASSIFIER and hasattr(spec.learner, "n_trees")
            else spec
        )
        for spec in specs
    ]


def test_calibration_matches_hand_computed_values(spark):
    labelled_rows = [
        (0, "m", 0.1, 0),
        (1, "m", 0.2, 1),
        (2, "m", 0.3, 0),
        (3, "m", 0.4, 1),
    ]
    mapping_df = checkpoint(
        calibration.fit_isotonic_mapping(
            create_local_dataframe(spark, labelled_rows, SCORES_DDL)
        )
    )
    scores = [-1e308, 0.1, 0.15, 0.25, 0.38, 0.4, 7.0]
    new_rows = [
        *((txn_id, "m", score, None) for txn_id, score in enumerate(scores)),
        (9, "new", 0.5, None),
    ]
    calibrated_df = calibration.calibrate(
        create_local_dataframe(spark, new_rows, SCORES_DDL), mapping_df
    )
    assert collect_arrays(calibrated_df, "calibrated")[0] == pytest.approx(
        [0, 0, 0.25, 0.5, 0.9, 1, 1]
    )


def test_chunked_pooling_matches_reference_isotonic_fit(spark, monkeypatch):
    monkeypatch.setattr(calibration, "_FAN_IN", 3)
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 200, 900) / 200
    labels = (rng.random(900) < scores**2).astype(int)
    rows = zip(range(900), ["m"] * 900, scores.tolist(), labels.tolist())
    labelled_df = create_local_dataframe(spark, rows, SCORES_DDL)
    mapping_df = checkpoint(calibration.fit_isotonic_mapping(labelled_df))

    ranks = np.unique(scores, return_inverse=True)[1]
    cum_frauds, cum_counts = (
        np.r_[0, np.bincount(ranks, weights).cumsum()] for weights in (labels, None)
    )

    def min_fraud_rate(start: int, min_end: int) -> float:
        return min(
            (cum_frauds - cum_frauds[start])[min_end + 1 :]
            / (cum_counts - cum_counts[start])[min_end + 1 :]
        )

    expected_by_rank = [
        max(min_fraud_rate(start, rank) for start in range(rank + 1))
        for rank in range(ranks.max() + 1)
    ]
    (fitted,) = collect_arrays(
        calibration.calibrate(labelled_df, mapping_df), "calibrated"
    )
    np.testing.assert_allclose(fitted, np.take(expected_by_rank, ranks), atol=1e-12)
