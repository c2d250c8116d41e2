"""End-to-end tests for training jobs: holdout metrics, restarts and custom models."""

from dataclasses import dataclass, field, replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import collect_arrays
from tillwatch.columns import FEATURES, VECTOR_COLUMN
from tillwatch.models.base import Learner
from tillwatch.models.boosting import LEAFWISE
from tillwatch.operators.features import derive_features
from tillwatch.operators.validation import filter_valid_rows
from tillwatch.plans.backtest import backtest
from tillwatch.plans.reports import fit_and_explain
from tillwatch.queries import training as training_queries
from tillwatch.queries.history import load_prepared_history
from tillwatch.sources.tables import read_table


def test_shapley_base_value_is_mean_training_log_odds(history, training, out):
    learner = replace(LEAFWISE, n_trees=4)
    explanations = fit_and_explain(history, out, learner).toArrow().to_pandas()
    (train_log_odds,) = collect_arrays(
        learner.fit(training).with_log_odds(training.rows), "log_odds"
    )
    np.testing.assert_allclose(explanations.base_value, train_log_odds.mean())
    by_txn = explanations.groupby("txn_id")
    assert set(by_txn.size()) == {30}
    np.testing.assert_allclose(
        by_txn.shapley.sum() + train_log_odds.mean(), by_txn.log_odds.first()
    )


@dataclass(frozen=True)
class SpyLearner:
    """Learner wrapper that records each fit call and raises queued failures before delegating."""

    learner: Learner
    failures: list = field(default_factory=list, repr=False)
    fits: list = field(default_factory=list, repr=False)

    def fit(self, training):
        self.fits.append(training.counts)
        if self.failures:
            raise self.failures.pop()
        return self.learner.fit(training)


def test_backtest_matches_reference_scaler_and_model_per_fold(history):
    no_early_fraud_df = history.withColumn(
        "is_fraud", F.expr("if(time_sec < 90000, 0, is_fraud)")
    )
    features_pdf = (
        derive_features(filter_valid_rows(no_early_fraud_df))
        .orderBy("time_sec", "txn_id")
        .toArrow()
        .to_pandas()
    )
    vectors = features_pdf[list(FEATURES)].to_numpy()
    labels = features_pdf.is_fraud.to_numpy()
    block_ids = 5 * np.arange(len(features_pdf)) // len(features_pdf)

    first, *later_folds = backtest(no_early_fraud_df).orderBy("fold").collect()
    assert (first.train_frauds, first.auprc, first.roc_auc, len(later_folds)) == (
        0,
        None,
        None,
        3,
    )
    for fold in later_folds:
        train = block_ids < fold.fold
        test = block_ids == fold.fold
        assert fold[1:5] == (
            train.sum(),
            labels[train].sum(),
            test.sum(),
            labels[test].sum(),
        )
        scaled = (vectors - vectors[train].mean(axis=0)) / vectors[train].std(axis=0)
        scores = (
            scaled[test]
            @ brute_force.fit_logistic_newton(scaled[train], labels[train])[:-1]
        )
        assert fold.roc_auc == pytest.approx(
            brute_force.roc_auc(labels[test], scores), 1e-3
        )
        assert fold.auprc == pytest.approx(
            brute_force.average_precision(labels[test], scores), 1e-3
        )


def test_logistic_baseline_matches_newton_reference(spark, medium_dir):
    prepared = load_prepared_history(spark, medium_dir)
    train, test = (
        collect_arrays(prepared.vectors(split), VECTOR_COLUMN, "is_fraud")
        for split in ("train", "test")
    )
    scores = test[0] @ brute_force.fit_logistic_newton(*train)[:-1]
    (baseline,) = training_queries.logistic_baseline_metrics(
        spark, medium_dir
    ).collect()
    assert baseline[:3] == (len(train[1]), len(test[1]), test[1].sum())
    assert baseline.auprc == pytest.approx(
        brute_force.average_precision(test[1], scores), 1e-3
    )
