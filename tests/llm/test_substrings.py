"""Tests for the wavelet tree, FM-index and substring deduplication job against brute force."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.substrings import blocks, relays, remove_repeated_passages
from tillwatch.llm.substrings.fm_index import FMIndex
from tillwatch.llm.substrings.wavelet import WaveletTree


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=150), st.data())
def test_wavelet_tree_rank_and_range_minimum(values, data):
    tree = WaveletTree(np.array(values))
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    symbol = data.draw(st.sampled_from(values))
    query_range = np.array([[start], [end]])
    assert tree.minimum(query_range) == min(values[start:end])
    ranks = tree.rank(np.array([symbol]), query_range).ravel().tolist()
    assert ranks == [values[:start].count(symbol), values[:end].count(symbol)]


def test_wavelet_tree_size_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probabilities = np.bincount(symbols) / len(symbols)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert (
        WaveletTree(symbols).n_bits / len(symbols)
        < entropy + 2
        < np.log2(len(probabilities))
    )


@settings(deadline=None)
@given(st.lists(st.text("123", min_size=1, max_size=40), min_size=1, max_size=6))
def test_matching_statistics_against_earlier_passages(passages):
    text = np.array([int(symbol) for passage in passages for symbol in f"{passage}0"])
    passage_ids = np.repeat(
        np.arange(len(passages)), [len(passage) + 1 for passage in passages]
    )
    ends = np.flatnonzero(text) + 1
    assert FMIndex(text, passage_ids).matching_statistics(
        text, ends, passage_ids[ends]
    ).tolist() == [
        max(
            n
            for n in range(end + 1)
            if passage[end - n : end] in "0".join(passages[:passage_id])
        )
        for passage_id, passage in enumerate(passages)
        for end in range(1, len(passage) + 1)
    ]


def brute_force_removals(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        removed[doc_id] = {
            start + offset for start in starts for offset in range(window)
        }
        seen.update(ngrams)
    return removed


@pytest.mark.parametrize(
    ("window", "hot_count", "fan_in"),
    [(13, 5000, 10_000), (13, 3, 10_000), (4, 20, 10_000), (13, 3, 2), (4, 20, 3)],
)
def test_removals_match_brute_force(spark, window, hot_count, fan_in):
    rng, passage = Random(window), make_prose(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)),
        *(
            f"{make_prose(n, n)}\n{apply_random_edits(passage, n, n % 3)}\t{make_prose(-n, 5)}"
            for n in range(30)
        ),
        *["echo " * 200, make_prose(7, 12), make_prose(8, 13)] * 2,
        f"{make_prose(99, 50_000)} {passage}",
    ]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    docs = documents(spark, texts, ids=list(corpus))
    rows = remove_repeated_passages(
        docs, window, hot_count=hot_count, fan_in=fan_in
    ).collect()

    expected = brute_force_removals(corpus, window)
    assert len(rows) == len(corpus)
    for row in rows:
        words, removed = split_words(corpus[row.doc_id]), expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for start, end in row.removed for i in range(start, end)] == sorted(
            removed
        )
        assert row.kept_text == " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


def split_by_shard(tables: list[pa.Table]) -> list[pa.Table]:
    combined = pa.concat_tables(tables)
    shards = combined["shard"].to_numpy()
    return [combined.filter(shards == shard) for shard in np.unique(shards)]


def test_fan_in_bounds_rows_per_shard_for_hot_passage():
    layout = blocks.PartitionLayout(window=13, n_parts=200, hot_count=3, fan_in=4)
    docs = [
        pa.table({"block": [n], "doc_id": [-n], "text": [make_prose(0, 13)]})
        for n in range(200)
    ]
    anchor_counts = split_by_shard(
        [blocks.count_anchors(block, layout) for block in docs]
    )
    hot_anchors = pa.table(
        {"anchors": anchor_counts[0]["anchors"][:1], "hot": [[True]]}
    )
    passages = split_by_shard(
        [blocks.extract_passages(block, hot_anchors, layout) for block in docs]
    )

    for level in range(1, layout.n_levels):
        assert max(map(len, anchor_counts)) <= 4 and max(map(len, passages)) <= 4 + 1
        anchor_counts = split_by_shard(
            [relays.merge_reports(shard, layout) for shard in anchor_counts]
        )
        passages = split_by_shard(
            [relays.forward_hot_passages(shard, layout, level) for shard in passages]
        )
    assert list(map(len, anchor_counts)) == [4]
    unresolved = split_by_shard([pa.concat_tables(passages).drop_null()])
    assert [sorted(shard["doc_id"].to_pylist()) for shard in unresolved] == [
        [-199, -191, -127, -63]
    ]


def test_handles_edge_case_inputs(spark):
    texts = [make_prose(1, 20)] * 4 + [make_prose(2, 30)]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 2, 2]), "block", "n_words"
    )
    result_df = (
        remove_repeated_passages(docs)
        .select("doc_id", "n_words", "n_removed")
        .fillna(9)
    )
    assert sorted(result_df.collect()) == [
        (1, 20, 0),
        (1, 20, 0),
        (2, 20, 20),
        (2, 30, 0),
        (9, 20, 20),
    ]
    assert remove_repeated_passages(documents(spark, [None])).collect() == [
        (0, 0, 0, [], "")
    ]
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert remove_repeated_passages(documents(spark, []), fan_in=3).collect() == []
