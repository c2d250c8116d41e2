"""Tests for the anomaly detectors and the k-NN join against brute-force references."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.builders import collect_arrays, make_vector_df
from tests.comparing import override_conf
from tillwatch.columns import VECTOR_COLUMN
from tillwatch.errors import ConvergenceError, TrainingDataError
from tillwatch.models import svm
from tillwatch.models.base import TrainingSet
from tillwatch.models.isolation import IsolationForest, expected_path_length
from tillwatch.models.lof import LocalOutlierFactor
from tillwatch.models.trees import build_node_table
from tillwatch.operators.neighbours import NeighbourSearch, row_per_neighbour
from tillwatch.operators.neighbours.cells import Cells
from tillwatch.operators.neighbours.tiles import find_nearest_points


@pytest.fixture(scope="module")
def normal(training):
    vectors, times = collect_arrays(training.legitimate, VECTOR_COLUMN, "time_sec")
    return vectors[np.argsort(times, kind="stable")]


def test_expected_path_lengths():
    assert expected_path_length(np.array([1, 2, 256])) == pytest.approx(
        [0, 1, 10.244771]
    )


def test_isolation_scores_match_mean_path_lengths(training, prepared):
    model = IsolationForest().fit(training)
    vectors, labels, raw_scores = collect_arrays(
        model.score(prepared.vectors("test"), "raw"), VECTOR_COLUMN, "is_fraud", "raw"
    )
    trees = brute_force.parse_trees(model.nodes)
    assert [tree[0]["cover"] for tree in trees] == [256] * 100
    assert max(model.nodes["node_depth"].to_pylist()) == 8

    def path_length(leaf):
        return leaf["node_depth"] + expected_path_length(np.array(leaf["cover"]))

    mean_lengths = np.mean(
        [brute_force.predict_tree(tree, vectors, path_length) for tree in trees], axis=0
    )
    np.testing.assert_allclose(raw_scores, -(2 ** (-mean_lengths / 10.244771)))
    assert brute_force.roc_auc(labels, -raw_scores) > 0.8
    repartitioned_model = IsolationForest().fit(
        replace(training, rows=training.rows.repartition(7))
    )
    assert brute_force.parse_trees(repartitioned_model.nodes) == trees


def test_isolation_trees_sample_independently_from_all_rows(spark):
    def record_sampled_ids(forest, candidates):
        tree_no = candidates["tree_no"][0].as_py()
        sample = candidates.sort_by("draw")[: forest.tree_rows]
        ids = sample["txn_id"].to_pylist()
        return build_node_table(
            [(tree_no, txn_id, 0, -1, 0, -1, -1, 0, 1) for txn_id in ids]
        )

    stub_cls = type("Listing", (IsolationForest,), {"_grow": record_sampled_ids})
    model = stub_cls(n_trees=20, tree_rows=50).fit(
        TrainingSet.of(make_vector_df(spark, range(20_000)))
    )
    assert model.nodes.num_rows == 1000
    assert len(model.nodes["node_no"].unique()) == pytest.approx(
        20_000 * (1 - 0.9975**20), abs=20
    )


def test_isolation_forest_requires_two_rows_and_accepts_duplicates(spark):
    with pytest.raises(TrainingDataError, match="two legitimate"):
        IsolationForest().fit(
            TrainingSet.of(make_vector_df(spark, [1, 2], is_fraud=[0, 1]))
        )
    model = IsolationForest(n_trees=3).fit(
        TrainingSet.of(make_vector_df(spark, [4, 4]))
    )
    assert model.score(make_vector_df(spark, [9]), "raw").first().raw == -0.5


def test_svm_satisfies_kkt_conditions_on_earliest_rows(training, normal, monkeypatch):
    monkeypatch.setattr(svm, "_VIOLATORS_PER_PASS", 10)
    model = svm.OneClassSvm(max_rows=600).fit(training)
    train_vectors = normal[:600]
    assert model.gamma == pytest.approx(1 / (30 * train_vectors.var()))
    assert model.weights.sum() == pytest.approx(training.counts.nu * 600)
    assert 0 < model.weights.min() <= model.weights.max() <= 1

    weights = np.zeros(600)
    np.add.at(
        weights,
        brute_force.nearest(model.points, train_vectors, 1)[0].ravel(),
        model.weights,
    )
    scores = brute_force.rbf_kernel(train_vectors, train_vectors, model.gamma) @ weights
    assert scores[weights > 0].max() <= scores[weights < 1].min() + 1e-5
    (raw_scores,) = collect_arrays(
        model.score(make_vector_df(training.spark, train_vectors), "raw"), "raw"
    )
    np.testing.assert_allclose(raw_scores, scores)


def test_reduced_svm_learns_from_rows_outside_sample(training, normal, monkeypatch):
    def objective(model):
        """Return the primal objective over all rows at the optimal offset."""
        scores = (
            brute_force.rbf_kernel(normal, model.points, model.gamma) @ model.weights
        )
        gram = brute_force.rbf_kernel(model.points, model.points, model.gamma)
        outlier_scores = np.sort(scores)[: round(training.counts.nu * len(normal))]
        return model.weights @ gram @ model.weights / 2 - outlier_scores.mean()

    exact_model = svm.OneClassSvm().fit(training)
    optimal_loss = objective(
        replace(exact_model, weights=exact_model.weights / exact_model.weights.sum())
    )
    refitted_loss = objective(svm.ReducedOneClassSvm(sample_rows=400).fit(training))
    with pytest.raises(ConvergenceError):
        svm.ReducedOneClassSvm(sample_rows=400, max_passes=1).fit(training)
    assert objective(svm.ReducedOneClassSvm().fit(training)) == pytest.approx(
        optimal_loss, rel=0.05
    )
    monkeypatch.setattr(svm, "minimise", lambda *_, start, **__: start)
    initial_loss = objective(svm.ReducedOneClassSvm(sample_rows=400).fit(training))
    assert (
        optimal_loss
        <= refitted_loss
        < initial_loss - 0.1 * (initial_loss - optimal_loss)
    )


@pytest.fixture(scope="module")
def tied_points():
    """Return points on a coarse grid to force distance ties; a third of them are identical."""
    points = np.random.default_rng(0).integers(-3, 4, (900, 4)).astype(float)
    points[::3] = points[0]
    points[1] = 1e6
    return points


@pytest.mark.parametrize("exclude_self", [False, True])
def test_exact_join_matches_brute_force_across_many_tiles(
    spark, tied_points, exclude_self
):
    queries = (
        tied_points
        if exclude_self
        else np.vstack([tied_points[:50], tied_points[50:200] + 0.5])
    )
    index = NeighbourSearch(tile_rows=120).index(
        make_vector_df(spark, tied_points), 900, k=7
    )
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        pairs_df = row_per_neighbour(
            index.nearest(make_vector_df(spark, queries), exclude_self)
        )
        actual = pairs_df.toArrow().sort_by(
            [("txn_id", "ascending"), ("place", "ascending")]
        )
    neighbours, distances = brute_force.nearest(queries, tied_points, 7, exclude_self)
    assert actual["neighbour_id"].to_pylist() == neighbours.ravel().tolist()
    assert actual["distance"].to_pylist() == distances.ravel().tolist()


@pytest.mark.parametrize("spread", [1.0, 1e-3, 1e-7, 1e-12])
@pytest.mark.parametrize("radius", [np.inf, 50.0])
def test_rounding_error_does_not_drop_neighbours_in_tight_cluster(spread, radius):
    rng = np.random.default_rng(0)
    points = 7 + spread * rng.normal(size=(1300, 30))
    points[::5] = rng.normal(size=(260, 30)) * 10.0 ** rng.integers(-3, 7, (260, 1))
    queries = 7 + spread * rng.normal(size=(300, 30))
    _, neighbours, distances = find_nearest_points(
        queries, points, 20, np.full(300, radius)
    )
    for actual, expected in zip(
        (neighbours, distances), brute_force.nearest(queries, points, 20)
    ):
        np.testing.assert_array_equal(actual, expected.ravel())


def test_returns_all_points_when_k_exceeds_point_count(spark):
    index = NeighbourSearch().index(make_vector_df(spark, [[0, 0], [3, 4]]), 2, k=20)
    result_df = index.nearest(make_vector_df(spark, [[0, 0]], first_id=9))
    assert result_df.collect() == [(9, [0, 1], [0, 5])]


def test_prunes_only_cells_outside_search_radius():
    points = np.random.default_rng(0).normal(size=(600, 6))
    cells = Cells.fit(points, 64)
    cell_ids = cells.home(points)
    nearby_cells = cells.nearby(points, np.full(600, 1.0)).to_pylist()
    assert np.mean(list(map(len, nearby_cells))) < 20
    for point, cell_id, nearby_ids in zip(points, cell_ids, nearby_cells):
        assert set(cell_ids[np.linalg.norm(points - point, axis=1) <= 1]) <= {
            cell_id,
            *nearby_ids,
        }


def test_approximate_join_expands_search_for_sparse_cells(spark):
    points_df = make_vector_df(spark, np.random.default_rng(0).normal(size=(256, 8)))
    search = NeighbourSearch(approximate=True, cell_rows=2, recall=0.1)
    rows = (
        search.index(points_df, 256, k=18)
        .nearest(points_df, exclude_self=True)
        .collect()
    )
    assert [len(set(row.neighbour_ids) - {row.txn_id}) for row in rows] == [18] * 256


@pytest.mark.parametrize("broadcast_points", [0, 100], ids=["joined", "broadcast"])
def test_lof_matches_hand_computed_values(spark, broadcast_points):
    model = LocalOutlierFactor(neighbours=2).fit(
        TrainingSet.of(make_vector_df(spark, [0, 1, 3, 7]))
    )
    points = model.points.orderBy("point_no").collect()
    assert [point.k_distance for point in points] == [3, 2, 3, 6]
    assert [point.lrd for point in points] == pytest.approx([0.4, 1 / 3, 0.4, 0.2])
    loaded_model = replace(model, broadcast_points=broadcast_points, index=None)
    (raw_scores,) = collect_arrays(
        loaded_model.score(make_vector_df(spark, [0.4, 20]), "raw"), "raw"
    )
    assert raw_scores == pytest.approx([-0.916667, -4.5])


def test_lof_matches_brute_force_near_duplicate_points(spark, tied_points):
    queries = np.vstack([tied_points[:40], tied_points[:40] + 0.1])
    model = LocalOutlierFactor().fit(TrainingSet.of(make_vector_df(spark, tied_points)))
    expected = brute_force.local_outlier_factors(queries, tied_points, 20)
    assert expected.max() > 1e9
    for variant in (model, replace(model, broadcast_points=0)):
        (raw_scores,) = collect_arrays(
            variant.score(make_vector_df(spark, queries), "raw"), "raw"
        )
        np.testing.assert_allclose(-raw_scores, expected)


@pytest.mark.parametrize(
    ("n_points", "recall"), [(1000, 0.8), (16_000, 0.8), (16_000, 0.9)]
)
def test_approximate_join_meets_recall_target_as_cell_count_grows(
    spark, n_points, recall
):
    points = np.random.default_rng(0).normal(size=(n_points + 100, 30))
    queries, points = points[:100], points[100:]
    search = NeighbourSearch(approximate=True, cell_rows=64, recall=recall)
    index = search.index(make_vector_df(spark, points), n_points, k=20)
    (actual,) = collect_arrays(
        index.nearest(make_vector_df(spark, queries)), "neighbour_ids"
    )
    _, expected, distances = (
        a.reshape(100, 20) for a in find_nearest_points(queries, points, 20)
    )
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) >= search.recall
    probe_counts = index.cells.nearby(
        queries, index.reach * distances[:, -1]
    ).value_lengths()
    assert np.mean(probe_counts) < 0.7 * 2 ** len(index.cells.axes)


def test_approximate_lof_meets_error_bound_with_many_small_cells(spark):
    points = np.random.default_rng(0).standard_t(5, size=(4300, 30))
    training = TrainingSet.of(make_vector_df(spark, points[300:]))
    queries = make_vector_df(spark, points[:300])
    exact, approximate = (
        collect_arrays(
            LocalOutlierFactor(search=search).fit(training).score(queries, "raw"), "raw"
        )[0]
        for search in (
            NeighbourSearch(),
            NeighbourSearch(approximate=True, cell_rows=48),
        )
    )
    assert (approximate != exact).any()
    assert np.mean(np.abs(approximate / exact - 1) <= 0.05) >= 0.9
