"""Tests that sequence packing preserves the tokenizer's token IDs and adds little padding."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tillwatch.llm.packing import assemble_sequences, pack_documents
from tillwatch.llm.packing.patterns import shortest_pack_first
from tillwatch.llm.packing.tokens import TOKENIZER_FILE, CachingEncoder

FRAGMENTS = [*"ab1.'é世\n\t  　\x85\x1c", " ", "  ", "'s", " <", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_caching_encoder_matches_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_packing_assigns_each_chunk_once_without_gaps(histogram):
    sequence_lengths = Counter()
    ranks = defaultdict(list)
    for slot in shortest_pack_first(histogram, 16):
        for i in range(slot.count):
            assert sequence_lengths[slot.first_sequence + i] == slot.offset
            sequence_lengths[slot.first_sequence + i] += slot.length
            ranks[slot.length].append(slot.first_rank + i)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert all(n_tokens <= 16 for n_tokens in sequence_lengths.values())


def test_chunk_is_assigned_to_shortest_pack():
    assert shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)[-1] == (2, 0, 1, 1, 6)


def test_short_chunks_of_equal_length_share_sequences():
    assert {slot.count for slot in shortest_pack_first({100: 10**12}, 1024)} == {10**11}


def test_packed_sequences_round_trip_to_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 30_000, "fr"),
        *(make_prose(seed, seed) for seed in range(150)),
    ]
    docs = documents(spark, texts)
    packed_df = pack_documents(docs, capacity=256).cache()
    chunks = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 256).collect()
    }
    packed_df.unpersist()

    restored = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(restored[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert all(chunk.doc_tokens == len(restored[chunk.doc_id]) for chunk in chunks)
    assert sum(row.n_tokens for row in sequences.values()) > 0.99 * 256 * len(sequences)
    assert sorted(pack_documents(docs.repartition(3), capacity=256).collect()) == chunks


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a"] * 7, ids=[1] * 6 + [None]), "length", "ids"
    )
    sequences = assemble_sequences(pack_documents(docs, capacity=12), 12).collect()
    assert sorted((row.n_tokens, len(row.ids) // 4) for row in sequences) == [
        (6, 12),
        (8, 8),
    ]
    assert pack_documents(documents(spark, [])).collect() == []
