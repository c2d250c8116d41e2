"""Tests for near-duplicate components, checked against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm import tables
from tillwatch.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillwatch.llm.near_duplicates.components import (
    connected_components,
    merge_components,
)
from tillwatch.llm.near_duplicates.confirm import Member, find_spanning_links
from tillwatch.llm.near_duplicates.signatures import OnePermutationHasher
from tillwatch.llm.near_duplicates.stars import (
    prune_unlinkable_leaves,
    assign_cross_component_tiles,
    find_unresolved_leaves,
)
from tillwatch.runtime import ship_package, create_local_dataframe


def brute_force_components(texts: list, threshold_percent: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(shingle_sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


@pytest.mark.parametrize("tile_shingles", [250_000, 300])
def test_components_match_brute_force(spark, tile_shingles):
    edit_chain = [make_prose(1, 120)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 1))
    numbered_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Two WORDS", "two  words", "Émile", "émile"],
        *edit_chain,
        *(
            apply_random_edits(make_prose(2, 150), seed, 1 + seed % 3)
            for seed in range(50)
        ),
        *(
            f"{make_prose(3, 90)} {make_prose(seed // 2, 10 + seed)}"
            for seed in range(20)
        ),
        *(" ".join(numbered_words[:length]) for length in (104, 89, 76)),
        *[make_prose(4, 40)] * 150,
        *(apply_random_edits(make_prose(5, 20_000), seed, 50) for seed in range(2)),
    ]
    Random(0).shuffle(texts)
    components_df = find_near_duplicates(
        documents(spark, texts), Similarity(percent=85), tile_shingles
    )
    assert collect_sorted_by_id(components_df) == brute_force_components(texts, 85)


def test_links_similar_leaves_when_hub_is_dissimilar():
    texts = [
        make_prose(1, 100),
        make_prose(2, 100),
        apply_random_edits(make_prose(2, 100), 0, 1),
        make_prose(2, 100),
    ]
    members = [Member(i, i, text.encode()) for i, text in enumerate(texts)]
    assert list(find_spanning_links(members, Similarity())) == [(2, 1), (3, 1)]


def test_only_linkable_leaves_are_assigned_to_tiles(spark):
    ship_package(spark)
    texts = [
        f"{make_prose(0, 60)} {make_prose(seed, 40)}" for seed in (1, 2, 3, 4, 5, 5)
    ]
    leaves_df = spark.range(1, 6).selectExpr(
        "0L hub", "id doc_id", "id component_id", "3L n_tiles"
    )
    leaves_df = find_unresolved_leaves(leaves_df.selectExpr("*", "96 n_shingles"))
    candidates_df = prune_unlinkable_leaves(
        leaves_df, documents(spark, texts).select("doc_id", "text"), Similarity()
    )
    assignments = assign_cross_component_tiles(
        candidates_df, tile_shingles=50
    ).collect()
    assert {row.doc_id for row in assignments} == {4, 5}
    assert {row.tile for row in assignments if row.doc_id == 4} & {
        row.tile for row in assignments if row.doc_id == 5
    }


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(0)
    hasher = OnePermutationHasher(252)
    agreement = []
    for _ in range(50):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        hashes_a = np.sort(hashes[: size * 8 // 10])
        hashes_b = np.sort(hashes[size * 2 // 10 :])
        agreement.append(hasher.signature(hashes_a) == hasher.signature(hashes_b))
    assert np.mean(agreement) == pytest.approx(0.6, abs=0.02)


def test_connected_components_of_shuffled_path_graph(spark):
    path = Random(0).sample(range(24), 24)
    edges = [*(sorted(pair, reverse=True) for pair in zip(path, path[1:])), (101, 100)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "doc_id long, parent long")
    )
    assert dict(components_df.collect()) == {**dict.fromkeys(range(1, 24), 0), 101: 100}
    merged_df = merge_components(
        components_df,
        create_local_dataframe(spark, [(100, 0)], "doc_id long, parent long"),
    )
    assert sorted(merged_df.collect()) == [
        (doc_id, 0) for doc_id in (*range(1, 24), 100, 101)
    ]


@pytest.mark.parametrize("bitmap_words", [1, 1 << 20])
def test_deduplication_is_independent_of_bitmap_size(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(tables, "_BITMAP_WORDS", bitmap_words)
    texts = [*(make_prose(i % 150, 30) for i in range(200)), "a b", "c d", "c d"]
    docs = documents(spark, texts, ids=[*range(200), 200, 200, None])
    docs = with_conflicting_columns(
        docs.withColumn("doc_id", docs.doc_id.cast("int")), "_word", "_bits"
    )
    deduplicated_rows = [
        (row.doc_id, row.text)
        for row in collect_sorted_by_id(drop_near_duplicates(docs))
    ]
    assert deduplicated_rows == [*enumerate(texts[:150]), (200, "a b"), (None, "c d")]


def test_handles_edge_case_inputs(spark):
    texts = [make_prose(1, 30)] * 5 + [None, None]
    docs = documents(spark, texts, ids=[1, 1, 2, None, None, 3, 4])
    docs = with_conflicting_columns(docs, "kept", "component_id", "number")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        1,
        3,
        4,
        None,
        None,
    ]
    assert find_near_duplicates(documents(spark, [])).collect() == []
