"""Tokenize documents and split the token ids into pieces of at most one sequence length."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tillwatch.llm.batches import (
    lengths_to_offsets,
    split_bytes,
    ranges,
    slices,
    get_text_buffers,
)
from tillwatch.llm.workers import prepare_workers, release_freed_memory

SEQUENCE_LENGTH = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 1 << 20
_MAX_KNOWN_BYTES = 8 << 20
_MAX_KNOWN_WORDS = 500_000
_WORDS_PER_CALL = 2000


class CachingEncoder:
    """Wraps a tokenizer with a per-word cache, producing the same ids but encoding only misses.

    A plain byte-level tokenizer always starts a token at the space before a word, so a text can be
    split there and encoded word by word. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._begins_word = _build_word_start_mask(self._tokenizer)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._free_bytes = _MAX_KNOWN_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offsets into it."""
        data, text_offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._look_up(split_bytes(data, word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        # This argument order builds the hash table from the batch's words, not the larger cache.
        match_indices = pc.index_in(self._words, distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        cached_ids = self._ids.filter(match_indices.is_valid())
        ids = pa.concat_arrays(
            [cached_ids, self._learn(distinct_words.take(miss_indices))]
        )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))[
                dict_encoded.indices.to_numpy()
            ]
        )

    def _learn(self, words: pa.Array) -> pa.LargeListArray:
        chunk_starts = range(0, len(words), _WORDS_PER_CALL)
        encoded_chunks = [
            self._ask(words[start : start + _WORDS_PER_CALL]) for start in chunk_starts
        ]
        ids = pa.chunked_array(encoded_chunks, self._ids.type).combine_chunks()
        # Common words appear early, so a full cache skips new words instead of evicting old ones.
        cumulative_bytes = np.cumsum(pc.binary_length(words).to_numpy())
        n_within_budget = int(
            np.searchsorted(cumulative_bytes, self._free_bytes, "right")
        )
        if n_to_cache := min(n_within_budget, _MAX_KNOWN_WORDS - len(self._words)):
            self._words = pa.concat_arrays([self._words, words[:n_to_cache]])
            self._ids = pa.concat_arrays([self._ids, ids[:n_to_cache]])
            self._free_bytes -= cumulative_bytes[n_to_cache - 1]
        return ids

    def _ask(self, words: pa.Array) -> pa.LargeListArray:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.uint32())
        )


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space always starts a token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )
    mask = np.full(256, is_plain_byte_level)
    # Exclude control characters, the space, and the UTF-8 lead bytes of all other whitespace.
    mask[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
    mask[[token.content.encode()[0] for token in added_tokens]] = False
    return mask


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return CachingEncoder(definition)


def _tokenize_into_pieces(
    docs: pa.RecordBatch, encoder: CachingEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, doc_offsets[1:], end_id).astype(ID_TYPE, copy=False)
    doc_tokens = np.diff(doc_offsets) + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    start = ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": split_bytes(ids, lengths_to_offsets(length) * ID_TYPE.itemsize).cast(
                pa.binary()
            ),
        }
    )


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). The tokenizer is loaded
    from a ``tokenizers`` library file, by default in the ``TOKENIZER_DIR`` directory; only the
    driver needs access to it.

    A null or empty text yields only ``end_id``, and a long text yields multiple pieces. Each row is
    a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    definition = path.read_text(encoding="utf-8")
    prepare_workers(docs.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for batch in batches:
            for batch_slice in slices(batch["text"], _SLICE_BYTES):
                yield _tokenize_into_pieces(
                    batch[batch_slice], _get_encoder(definition), capacity, end_id
                )
        release_freed_memory()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECES)
