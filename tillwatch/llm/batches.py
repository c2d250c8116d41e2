"""Executor-side helpers for accessing Arrow text batches as bytes, words and hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing constant: the odd integer nearest 2**64 / golden ratio, for good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices(texts: pa.Array, max_bytes: int, max_rows: int = 10_000) -> Iterator[slice]:
    """Yield batch slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``size`` hashes."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(size):
        ngrams += hashes[offset : offset + count]
        ngrams *= HASH_MULTIPLIER
    return ngrams


@dataclass(frozen=True)
class Words:
    """Flattened words of a text batch. Text ``i`` spans ``strings[bounds[i]:bounds[i + 1]]``."""

    strings: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.strings.cast(pa.binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[encoded.indices.to_numpy()]

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Group the words at ``indices`` by ``offsets`` and join each group with single spaces."""
        word_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.strings.take(indices)
        )
        return pc.binary_join(word_lists, " ")
