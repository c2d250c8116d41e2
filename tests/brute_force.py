"""Brute-force reference implementations of the library's algorithms, following their definitions."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def fit_logistic_newton(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method; return the coefficients, then the intercept."""
    design = np.column_stack([vectors, np.ones(len(labels))])
    weights = balanced_weights(labels)
    penalty = np.diag([1.0] * vectors.shape[1] + [0.0])
    solution = np.zeros(design.shape[1])
    for _ in range(60):
        probs = sigmoid(design @ solution)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
        gradient = design.T @ (weights * (probs - labels)) + penalty @ solution
        solution -= np.linalg.solve(hessian, gradient)
    return solution


def parse_trees(nodes: pa.Table) -> list[dict[int, dict]]:
    """Convert a node table into one dictionary of nodes per tree, ordered by tree number."""
    trees = defaultdict(dict)
    for node in nodes.to_pylist():
        trees[node["tree_no"]][node["node_no"]] = node
    return [trees[tree_no] for tree_no in sorted(trees)]


def rows_by_node(tree: dict[int, dict], vectors: np.ndarray) -> dict[int, np.ndarray]:
    """Return the indices of the rows that reach each node."""
    node_rows = {0: np.arange(len(vectors))}
    for node in sorted(tree.values(), key=lambda node: node["node_depth"]):
        if node["feature_no"] >= 0:
            rows = node_rows[node["node_no"]]
            left_mask = vectors[rows, node["feature_no"]] <= node["threshold"]
            node_rows[node["left_no"]], node_rows[node["right_no"]] = (
                rows[left_mask],
                rows[~left_mask],
            )
    return node_rows


def predict_tree(
    tree: dict[int, dict], vectors: np.ndarray, value_fn=lambda leaf: leaf["leaf_value"]
):
    outputs = np.empty(len(vectors))
    for node_no, rows in rows_by_node(tree, vectors).items():
        if tree[node_no]["feature_no"] < 0:
            outputs[rows] = value_fn(tree[node_no])
    return outputs


def expected_tree_output(
    tree: dict[int, dict],
    vector: np.ndarray,
    known_features: set[int],
    node_no: int = 0,
) -> float:
    """Return a tree's expected output for a row, conditioned only on ``known_features``."""
    node = tree[node_no]
    feature = node["feature_no"]
    children = (node["left_no"], node["right_no"])
    if feature < 0:
        return node["leaf_value"]
    if feature in known_features:
        return expected_tree_output(
            tree,
            vector,
            known_features,
            children[int(vector[feature] > node["threshold"])],
        )
    return (
        sum(
            tree[c]["cover"] * expected_tree_output(tree, vector, known_features, c)
            for c in children
        )
        / node["cover"]
    )


def shapley_values(trees: list[dict[int, dict]], vector: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by enumerating all subsets of each tree's split features."""
    values = np.zeros(len(vector))
    for tree in trees:
        split_features = {node["feature_no"] for node in tree.values()} - {-1}
        for feature in split_features:
            for size in range(len(split_features)):
                for subset in combinations(split_features - {feature}, size):
                    contribution = expected_tree_output(
                        tree, vector, {*subset, feature}
                    ) - expected_tree_output(tree, vector, {*subset})
                    values[feature] += (
                        contribution
                        / len(split_features)
                        / math.comb(len(split_features) - 1, size)
                    )
    return values


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int, exclude_self: bool = False
):
    """Return the indices and distances of each query's k nearest neighbours, lowest index first on ties."""
    distances = np.array(
        [np.sqrt(np.square(query - points).sum(axis=1)) for query in queries]
    )
    if exclude_self:
        np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def local_outlier_factors(
    queries: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    point_neighbours, point_distances = nearest(points, points, k, exclude_self=True)
    query_neighbours, query_distances = nearest(queries, points, k)

    def reachability_density(
        neighbours: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        return 1 / (
            1e-10 + np.maximum(distances, point_distances[neighbours, -1]).mean(axis=1)
        )

    point_density = reachability_density(point_neighbours, point_distances)
    return point_density[query_neighbours].mean(axis=1) / reachability_density(
        query_neighbours, query_distances
    )


def rbf_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    return np.array([np.exp(-gamma * np.square(row - b).sum(axis=1)) for row in a])
