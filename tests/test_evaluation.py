"""Tests for curves, thresholds and costs on small hand-computed cases, and for the report jobs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillwatch.functions.outcomes import Costs
from tillwatch.operators import thresholds
from tillwatch.operators.curves import Steps, estimate_auc_metrics
from tillwatch.plans import reports
from tillwatch.queries import profile
from tillwatch.runtime import create_local_dataframe
from tillwatch.sources.tables import read_table

CASES = {
    "tied": [
        (1, 0.9),
        (0, 0.9),
        (1, 0.7),
        (0, 0.5),
        (1, 0.4),
        (0, 0.4),
        (0, 0.2),
        (0, 0.1),
    ],
    "constant": [(1, 0.005), (0, 0.005), (0, 0.005)],
    "no frauds": [(0, 0.3), (0, 0.8)],
    "only frauds": [(1, 0.3), (1, 0.8)],
}


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(model, *row) for model, case in CASES.items() for row in case]
    return create_local_dataframe(
        spark, rows, "model string, is_fraud int, score double"
    )


@pytest.fixture(scope="module")
def summary(scores):
    return {row.model: row for row in Steps.of(scores).summary().collect()}


def test_tied_scores_form_single_curve_point(summary):
    tied = summary["tied"]
    assert (tied.auprc, tied.trapezoid_area, tied.roc_auc) == pytest.approx(
        (5 / 9, 11 / 18, 11 / 15)
    )
    assert summary["constant"].roc_auc == 0.5


def test_f1_tie_selects_lower_threshold(summary):
    tied = summary["tied"]
    assert (tied.threshold, tied.tn, tied.fp, tied.fn, tied.tp) == (0.4, 2, 3, 0, 3)


def test_auc_is_null_when_class_is_missing(summary):
    no_frauds = summary["no frauds"]
    only_frauds = summary["only frauds"]
    assert (no_frauds.auprc, no_frauds.roc_auc, no_frauds.threshold, no_frauds.f1) == (
        None,
        None,
        0.3,
        0,
    )
    assert (only_frauds.auprc, only_frauds.roc_auc) == (1, None)


def test_roc_curve_drops_only_intermediate_points_between_equal_steps(scores):
    curve = Steps.of(scores).roc_curve().where("model = 'tied'").orderBy("tp", "fp")
    assert [point.threshold for point in curve.collect()] == [
        None,
        0.9,
        0.7,
        0.5,
        0.4,
        0.1,
    ]


def test_cost_curve_over_threshold_grid(scores):
    curve = thresholds.compute_cost_by_threshold(scores.where("model = 'tied'"))
    costs = [point.cost for point in curve.orderBy("grid_no").collect()]
    assert (len(costs), costs[0], costs[-1]) == (100, 290, 1500)
    min_cost_row = thresholds.select_min_cost_thresholds(curve).first()
    assert (min_cost_row.grid_no, min_cost_row.threshold, min_cost_row.cost) == (
        20,
        np.linspace(0.01, 0.99, 100)[20],
        180,
    )


def test_costs_are_configurable(scores):
    decline_only_costs = Costs(missed_fraud=0, review=0, wrong_decline=1)
    curve = thresholds.compute_cost_by_threshold(scores, decline_only_costs)
    assert curve.where("cost != fp").isEmpty()


def test_sweep_covers_all_thresholds_when_nothing_is_flagged(scores):
    sweep = thresholds.compute_metrics_by_threshold(scores).where("model = 'constant'")
    assert (
        sweep.select("precision", "recall", "f1", "fn").collect()
        == [(0, 0, 0, 1)] * 200
    )


def test_estimated_auc_is_accurate_for_clustered_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(60_000) < 0.08).astype(np.int32)
    signal = 1 / (1 + np.exp(-rng.normal(2 * labels)))
    distributions = {
        "near 0": signal * 1e-9,
        "near 1": 1 - (1 - signal) * 1e-9,
        "tied": signal.round(1),
    }
    columns = {"txn_id": np.arange(len(labels)), "is_fraud": labels}
    tables = [
        pa.table({**columns, "model": [name] * len(labels), "score": s})
        for name, s in distributions.items()
    ]
    scores = spark.createDataFrame(pa.concat_tables(tables))
    scores = scores.union(
        scores.where("txn_id < 50 AND is_fraud = 0").withColumn("model", F.lit("clean"))
    )

    exact = {row.model: row for row in Steps.of(scores).summary().collect()}
    estimates = estimate_auc_metrics(scores).collect()
    assert len(estimates) == 4
    for estimate in estimates:
        expected = exact[estimate.model]
        assert (estimate.n_rows, estimate.n_frauds) == (
            expected.n_rows,
            expected.n_frauds,
        )
        assert estimate.roc_auc == pytest.approx(expected.roc_auc, abs=0.001)
        assert estimate.auprc == pytest.approx(expected.auprc, abs=0.003)


def test_profile_report_matches_individual_queries(spark, history, small_dir, out):
    reports.write_profile(history, out)
    reports.write_profile(read_table(spark, small_dir, "card_txns"), out)
    tables = (
        "class_distribution",
        "amount_histogram",
        "amount_time_points",
        "feature_density",
        "correlation_matrix",
    )
    for name in tables:
        assert_same_rows(
            spark.read.parquet(f"{out}/{name}"),
            getattr(profile, name)(spark, small_dir),
        )
