"""Hashed byte n-gram features for language identification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillwatch.llm.batches import slices, get_text_buffers
from tillwatch.llm.expressions import null_to_empty

_BUCKET_BITS = 13
N_BUCKETS = 1 << _BUCKET_BITS

_MAX_NGRAM_SIZE = 4
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES, _SLICE_ROWS = 128 << 10, 64

# Map ASCII digits, punctuation and whitespace to spaces, as they carry little language signal.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint32
)


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains at least one Unicode letter."""
    return null_to_empty(text).rlike(r"\p{L}")


def profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield L2-normalised square roots of hashed n-gram counts, one matrix per batch slice."""
    for batch_slice in slices(texts, _SLICE_BYTES, _SLICE_ROWS):
        counts = _count_ngrams(texts[batch_slice]).astype(np.float32)
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        yield np.sqrt(counts, out=counts)


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padding = " " * (_MAX_NGRAM_SIZE - 1)
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(" ", lowercased, padding, "")
    )
    letters = np.pad(
        _BYTE_NORMALIZATION_TABLE[data], (0, len(padding)), constant_values=_SPACE
    )

    # Route n-grams starting with two spaces to a discarded row, so none extends into the next text.
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    row_ids[
        (letters[: len(data)] == _SPACE) & (letters[1 : len(data) + 1] == _SPACE)
    ] = len(texts)
    row_ids <<= _BUCKET_BITS
    ngrams = np.zeros(len(data), np.uint32)
    flat_indices = np.empty((_MAX_NGRAM_SIZE, len(data)), np.int64)
    for i in range(_MAX_NGRAM_SIZE):
        ngrams = (ngrams << 8) | letters[i : i + len(data)]
        flat_indices[i] = row_ids | ((ngrams * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS))
    counts = np.bincount(flat_indices.ravel(), minlength=(len(texts) + 1) * N_BUCKETS)
    return counts.reshape(-1, N_BUCKETS)[:-1]
