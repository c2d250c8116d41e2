"""Boundary-value tests for column expressions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN
from tillwatch.functions import features, numeric, verdicts
from tillwatch.runtime import create_local_dataframe


@pytest.fixture
def apply(spark):
    def evaluate(expression, values):
        df = create_local_dataframe(spark, zip(values), "x double").select(
            expression(F.col("x"))
        )
        return [row[0] for row in df.collect()]

    return evaluate


def test_log_amount_is_null_outside_its_domain(apply):
    assert apply(features.log_amount, [0, 99, -0.5]) == pytest.approx(
        [0, 4.605170, -0.693147]
    )
    assert apply(features.log_amount, [-1, -2, NAN, INF, None]) == [None] * 5


def test_time_hour_is_fractional_and_never_negative(apply):
    hours = apply(features.time_hour, [5400, 86400, -3600, -86400, INF, None])
    assert list(map(str, hours)) == ["1.5", "0.0", "23.0", "0.0", "None", "None"]


def test_capped_amount_preserves_nulls_and_negative_amounts(apply):
    assert apply(features.capped_amount, [900, 500, -0.5, None]) == [
        500,
        500,
        -0.5,
        None,
    ]


def test_rounding_matches_numpy_on_halfway_values(apply):
    halfway = (np.arange(3000) + 0.5) / 10000
    assert apply(numeric.round_score, halfway) == halfway.round(4).tolist()


def test_uniform_bin_index_is_correct_at_and_near_bin_edges(apply):
    edges = np.linspace(0.01, 0.99, 200)
    values = np.concatenate(
        [edges, np.nextafter(edges[1:], 0), np.nextafter(edges[:-1], 1)]
    )
    expected = np.minimum(np.searchsorted(edges, values, side="right") - 1, 198)
    assert apply(
        lambda x: numeric.uniform_bin_index(x, F.lit(0.01), F.lit(0.99), 199), values
    ) == list(expected)


def test_name_at_handles_quotes_and_backslashes(apply):
    names = ["it's", "back\\slash", "Fee, net"]
    assert apply(lambda x: numeric.name_at(names, x.cast("int")), [0, 1, 2]) == names


def test_verdict_includes_threshold_and_is_null_for_non_finite_scores(apply):
    scores = [0.5, 0.49996, NAN, INF, None]
    assert apply(verdicts.verdict, scores) == ["FRAUD", "Legitimate", None, None, None]


def test_risk_bands_include_their_lower_bounds(apply):
    scores = [0.3999, 0.4, 0.6999, 0.7, NAN]
    assert apply(verdicts.risk_band, scores) == [
        "low",
        "medium",
        "medium",
        "high",
        None,
    ]


def test_anomaly_scores_use_inverted_min_max_scaling(apply):
    def make_scorer(low, high, score_fn=verdicts.anomaly_score):
        return lambda raw: score_fn(raw, F.lit(low), F.lit(high))

    assert apply(make_scorer(-3.0, -1.0), [-3, -2, -1, NAN]) == [1, 0.5, 0, None]
    assert apply(make_scorer(2.0, 2.0), [2]) == [0]
    fitted_scorer = make_scorer(-3.0, -1.0, verdicts.fitted_anomaly_score)
    assert apply(fitted_scorer, [-9, -2, 4, NAN, None]) == [1, 0.5, 0, None, None]


def test_blend_weights_classifier_at_seventy_percent(apply):
    assert apply(lambda x: verdicts.blend_scores(x, F.lit(0.5)), [0.9]) == [
        0.7 * 0.9 + (1 - 0.7) * 0.5
    ]
