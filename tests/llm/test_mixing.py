"""Tests for source mixing: per-source targets, balanced sampling rates and their rounding."""

from random import Random

import numpy as np
import pytest

from tests.comparing import get_physical_plan, override_conf
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.mixing import cycling_weights, mix_documents, plan_mix
from tillwatch.runtime import create_local_dataframe


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    sources = ["Z"] * 600 + ["a"] * 10 + ["b"] * 110 + ["é"] * 200 + [None] * 280
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in sources]
    return documents(spark, [None, "w " * 20_000, *texts[2:]], source=sources)


@pytest.fixture(scope="module")
def plan(docs):
    return (
        plan_mix(docs, cycling_weights(docs))
        .orderBy("doc_id")
        .toPandas()
        .fillna("null")
    )


def test_caps_targets_at_three_times_source_size_and_redistributes_excess(plan):
    source_stats = plan.groupby("source").agg(
        size=("size", "sum"), target=("target", "first")
    )
    capped_targets = 3 * source_stats["size"][["a", "b"]]
    unit_share = (source_stats["size"].sum() - capped_targets.sum()) / 4
    expected = {
        "Z": unit_share,
        **capped_targets,
        "é": unit_share,
        "null": 2 * unit_share,
    }
    assert source_stats.target.to_dict() == pytest.approx(expected)
    assert (plan.source_size == plan.source.map(source_stats["size"])).all()


def test_rates_are_exponentially_tilted_to_meet_target(plan):
    for _, group in plan[plan["size"] > 0].groupby("source"):
        assert (group.rate * group["size"]).sum() == pytest.approx(
            group.target.iloc[0], abs=0.2
        )
        unclipped = group[group.rate.between(1e-9, 3, inclusive="neither")]
        assert (
            unclipped.empty
            or np.ptp(np.log(unclipped.rate) / unclipped["size"]) < 1e-12
        )


def test_copy_counts_round_rates_and_meet_target(plan):
    non_empty = plan[plan["size"] > 0]
    assert ((non_empty.copies - non_empty.rate).abs() <= 1).all()
    assert (
        plan.copies.between(0, 3).all()
        and (plan.taken == plan.copies * plan["size"]).all()
    )
    source_stats = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    np.testing.assert_allclose(source_stats.taken, source_stats.target, rtol=0.001)


def test_sampling_is_independent_of_partitioning(docs, plan):
    mixed_df = mix_documents(docs.repartition(5), cycling_weights(docs))
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(mixed_df)] == plan.doc_id.repeat(
        plan.copies
    ).tolist()


def test_texts_are_not_shuffled(spark, docs, out):
    docs.write.parquet(out)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        physical_plan = get_physical_plan(
            mix_documents(spark.read.parquet(out), cycling_weights(docs))
        )
    assert (
        "hashpartitioning" not in physical_plan
        and physical_plan.count(") ArrowEvalPython") == 1
    )


def test_sampling_is_unchanged_when_sources_exceed_broadcast_limit(
    docs, plan, monkeypatch
):
    monkeypatch.setattr("tillwatch.llm.mixing.targets.BROADCAST_ROWS", 2)
    mixed_df = mix_documents(
        with_conflicting_columns(docs, "size", "ticket", "copies"),
        cycling_weights(docs),
    )
    expected_ids = plan.doc_id.repeat(plan.copies)
    assert [(row.doc_id, row.copies) for row in collect_sorted_by_id(mixed_df)] == [
        (n, "mine") for n in expected_ids
    ]


def test_upsamples_short_documents_when_long_document_exceeds_target(spark):
    sizes = [100, 10, 10, 30]
    sources = ["s", "s", "s", "t"]
    docs = documents(spark, ["w " * size for size in sizes], source=sources)
    weights_df = create_local_dataframe(
        spark, [("s", 2.0), ("t", 3.0)], "source string, weight double"
    )
    assert [row.taken for row in collect_sorted_by_id(plan_mix(docs, weights_df))] == [
        0,
        30,
        30,
        90,
    ]


def test_source_with_one_huge_document_meets_target(spark):
    n_short_docs = {"filled": 10_000, "exchanged": 3_000}
    targets = {"filled": 1_450_000.0, "exchanged": 1_100_000.0, "rest": 1_250_000.0}
    source_size_pairs = [
        (name, size)
        for name, n in n_short_docs.items()
        for size in [1_000_000] + [100] * n
    ]
    sources, sizes = zip(*source_size_pairs, *[("rest", 1_000)] * 500, strict=True)
    docs = documents(spark, ["w " * size for size in sizes], source=sources)
    weights_df = create_local_dataframe(
        spark, targets.items(), "source string, weight double"
    )
    plan = plan_mix(docs, weights_df).toPandas()
    assert plan.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=100
    )
    assert plan.groupby(["source", "size"]).copies.agg(set).to_dict() == {
        ("filled", 1_000_000): {0},
        ("filled", 100): {1, 2},
        ("exchanged", 1_000_000): {1},
        ("exchanged", 100): {0, 1},
        ("rest", 1_000): {2, 3},
    }


def test_size_counts_words_split_on_ascii_whitespace(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    sizes = [
        row.size for row in collect_sorted_by_id(plan_mix(docs, cycling_weights(docs)))
    ]
    assert sizes == [len(split_words(text)) for text in EDGE_CASE_TEXTS]


def test_handles_edge_case_inputs(spark):
    ids = [1, 1, None, 2, 3]
    sources = ["s", "s", "s", "s", "unweighted"]
    docs = documents(
        spark, ["a b", "a b", "c d", "", "e f g h i j"], ids=ids, source=sources
    )
    weights_df = create_local_dataframe(
        spark, [("s", 0.5), ("absent", 1.0)], "source string, weight double"
    )
    rows = collect_sorted_by_id(
        plan_mix(
            with_conflicting_columns(docs, "size", "document", "source_key"), weights_df
        )
    )
    assert [(row.doc_id, row.taken) for row in rows] == [
        (1, 4),
        (1, 4),
        (2, 0),
        (3, 0),
        (None, 4),
    ]
    assert plan_mix(documents(spark, []), weights_df).collect() == []
