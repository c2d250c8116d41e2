"""Tests for the classifiers against brute-force reference implementations."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.builders import collect_arrays, make_vector_df
from tests.comparing import assert_same_rows
from tillwatch.columns import VECTOR_COLUMN
from tillwatch.errors import TrainingDataError
from tillwatch.models.base import TrainingSet
from tillwatch.models.boosting import DEPTHWISE, LEAFWISE
from tillwatch.models.forest import RandomForest
from tillwatch.models.logistic import BalancedLogistic
from tillwatch.models.svm import OneClassSvm, ReducedOneClassSvm


@pytest.fixture(scope="module")
def train_arrays(training):
    return collect_arrays(training.rows, VECTOR_COLUMN, "is_fraud")


def test_logistic_regression_converges_to_global_minimum(training, train_arrays):
    model = BalancedLogistic().fit(training)
    expected_params = brute_force.fit_logistic_newton(*train_arrays)
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], expected_params, atol=5e-4
    )
    (scores,) = collect_arrays(model.score(training.rows, "score"), "score")
    expected = brute_force.sigmoid(
        train_arrays[0] @ model.coefficients + model.intercept
    )
    np.testing.assert_allclose(scores, expected)


def brute_force_best_gain(params, thresholds, vectors, gradients, hessians) -> float:
    """Return the maximum gain over all valid splits by evaluating every candidate threshold."""
    left_mask = np.vstack(
        [
            vectors[:, i] <= feature_thresholds[:, None]
            for i, feature_thresholds in enumerate(thresholds)
        ]
    )
    is_valid = np.ones(len(left_mask), bool)
    for child_mask in (left_mask, ~left_mask):
        is_valid &= (child_mask.sum(axis=1) >= params.min_child_rows) & (
            child_mask @ hessians >= params.min_child_hessian
        )
    return split_gain(params, left_mask[is_valid], gradients, hessians).max(initial=0)


def split_gain(params, left_mask, gradients, hessians):
    def node_score(mask):
        return (mask @ gradients) ** 2 / (mask @ hessians + params.l2)

    return (
        node_score(left_mask)
        + node_score(~left_mask)
        - node_score(np.ones(len(gradients)))
    )


def test_boosting_stops_when_no_valid_split_exists(spark):
    df = make_vector_df(spark, np.arange(30), is_fraud=np.arange(30) > 25)
    model = LEAFWISE.fit(TrainingSet.of(df))
    assert model.nodes.num_rows == 0
    assert {row.score for row in model.score(df, "score").collect()} == {0.5}


@pytest.fixture(scope="module")
def forest(training):
    return RandomForest(n_trees=12).fit(training)


def test_forest_has_pure_leaves_and_averages_tree_predictions(forest, prepared):
    vectors, labels, scores = collect_arrays(
        forest.score(prepared.vectors("test"), "s"), VECTOR_COLUMN, "is_fraud", "s"
    )
    trees = brute_force.parse_trees(forest.nodes.toArrow())
    assert len({(tree[0]["feature_no"], tree[0]["cover"]) for tree in trees}) > 6
    for tree in trees:
        for node in tree.values():
            assert node["leaf_value"] in (0, 1)
            if node["feature_no"] >= 0:
                assert (
                    node["cover"]
                    == tree[node["left_no"]]["cover"] + tree[node["right_no"]]["cover"]
                )
    np.testing.assert_allclose(
        scores, np.mean([brute_force.predict_tree(t, vectors) for t in trees], axis=0)
    )
    assert brute_force.roc_auc(labels, scores) > 0.85


def test_distributed_and_task_local_training_produce_same_forest(forest, training):
    distributed_forest = RandomForest(n_trees=12, task_rows=150).fit(
        replace(training, rows=training.rows.repartition(5))
    )
    assert_same_rows(distributed_forest.nodes, forest.nodes, tolerance=0)


@pytest.mark.parametrize("task_rows", [1000, 50], ids=["tasks", "passes"])
def test_rows_differing_in_one_feature_split_into_pure_leaves(spark, task_rows):
    vectors = np.zeros((400, 30))
    is_fraud = np.arange(400) % 2
    vectors[:200], vectors[:, 29] = 1, is_fraud
    training_set = TrainingSet.of(make_vector_df(spark, vectors, is_fraud))
    nodes = (
        RandomForest(n_trees=10, task_rows=task_rows, wave_draws=2000)
        .fit(training_set)
        .nodes
    )
    assert {leaf.leaf_value for leaf in nodes.where("feature_no < 0").collect()} == {
        0,
        1,
    }
    assert_same_rows(
        nodes, RandomForest(n_trees=10).fit(training_set).nodes, tolerance=0
    )


@pytest.mark.parametrize("broadcast_nodes", [40, 3], ids=["groups of trees", "joins"])
def test_forest_scores_are_unchanged_above_broadcast_limit(
    training, prepared, broadcast_nodes
):
    model = RandomForest(n_trees=5, max_depth=3).fit(training)
    test_df = prepared.vectors("test")
    fallback_df = replace(model, broadcast_nodes=broadcast_nodes).score(
        test_df, "score"
    )
    assert_same_rows(
        fallback_df.drop(VECTOR_COLUMN),
        model.score(test_df, "score").drop(VECTOR_COLUMN),
    )


def test_identical_rows_with_mixed_labels_share_class_weighted_leaf(spark):
    df = make_vector_df(spark, np.ones((400, 3)), is_fraud=np.arange(400) < 100)
    scores = RandomForest(n_trees=20).fit(TrainingSet.of(df)).score(df, "score")
    assert scores.first().score == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize(
    "learner",
    [
        BalancedLogistic(),
        RandomForest(),
        DEPTHWISE,
        LEAFWISE,
        OneClassSvm(),
        ReducedOneClassSvm(),
    ],
)
def test_rejects_training_split_without_fraud_rows(spark, learner):
    with pytest.raises(TrainingDataError, match="5 legitimate and 0 fraudulent"):
        learner.fit(TrainingSet.of(make_vector_df(spark, np.arange(5))))
