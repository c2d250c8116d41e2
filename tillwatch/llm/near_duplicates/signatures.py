"""One-permutation MinHash with optimal densification (Shrivastava 2017), cut into bands."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillwatch.llm.batches import HASH_MULTIPLIER, Words, ngram_hashes, slices

_SIGNED = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if their shingle sets have a Jaccard similarity of ``percent`` or more.

    There are as many bands as it takes for a pair right at that limit to share no bucket with
    ``miss_probability`` at most.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 7
    miss_probability: float = 1e-6

    @property
    def n_bands(self) -> int:
        band_misses = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_misses))
            if band_misses
            else 1
        )

    def links(self, n_shared, size, other_size):
        """Whether sets of two sizes are linked by this overlap, for arrays and columns alike."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """A text's set, with A to Z in lower case. A text shorter than a shingle is one."""
        words = text.lower().split()
        return set(
            zip(*(words[at:] for at in range(min(self.shingle_words, len(words)))))
        )

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted 64-bit hashes of each text's set."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        grams = ngram_hashes(hashes, self.shingle_words)
        for start, end in pairwise(words.bounds):
            if end - start >= self.shingle_words:
                own = np.sort(grams[start : end - self.shingle_words + 1])
                yield np.delete(own, np.flatnonzero(own[1:] == own[:-1]))
            else:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))


class OnePermutationHasher:
    """Cuts the range of one hash into bins, and takes a set's smallest hash in each.

    An empty bin probes the others in a random order of its own, and borrows from the first filled
    one. The orders are tabulated, so a set needs no loop over probes however sparse it is.
    """

    def __init__(self, n_bins: int):
        self._bins = np.arange(n_bins)
        self._edges = self._bins.astype(np.uint64) * np.uint64((2**64 - 1) // n_bins)
        draws = np.random.default_rng(0).random((n_bins, n_bins))
        np.fill_diagonal(draws, -1)
        self._probed_bin = draws.argsort(axis=0)
        self._probe_number = self._probed_bin.argsort(axis=0).astype(np.int16)

    def signature(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """One hash per bin of a non-empty set."""
        first = np.searchsorted(sorted_hashes, self._edges)
        is_filled = first < np.append(first[1:], len(sorted_hashes))
        donors = self._probed_bin[self._probe_number[is_filled].min(axis=0), self._bins]
        return sorted_hashes[first[donors]]


_get_hasher = cache(OnePermutationHasher)


def _compute_signatures(docs: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    shape = similarity.n_bands, similarity.band_rows
    permutation = _get_hasher(math.prod(shape))
    weights = np.full(shape, HASH_MULTIPLIER).cumprod().reshape(shape)

    def buckets(hashes: np.ndarray) -> np.ndarray:
        return (
            (permutation.signature(hashes).reshape(shape) * weights)
            .sum(axis=1)
            .view(np.int64)
        )

    sets = list(similarity.shingle_hashes(docs["text"]))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": [len(hashes) for hashes in sets],
            "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            "buckets": pa.array(
                [buckets(s) if len(s) else [] for s in sets], pa.list_(pa.int64())
            ),
        }
    )


def sign(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """For each ``doc_id`` and ``text``: its set's size and fingerprint, and a bucket per band."""

    def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], _SLICE_BYTES):
                yield _compute_signatures(batch[part], similarity)

    return texts.mapInArrow(sign_batches, _SIGNED)
