"""A compressed FM-index (Ferragina and Manzini 2000) over short passages tagged with document ranks."""

import numpy as np

from tillwatch.llm.substrings.wavelet import WaveletTree

SEPARATOR = 0


class FMIndex:
    """An index over ``text``: passages of positive symbols, each followed by the separator.

    ``doc_ranks`` maps every position to the rank of its passage's document. The index stores only
    two wavelet trees: the Burrows-Wheeler transform, and the document ranks in suffix array order.
    """

    def __init__(self, text: np.ndarray, doc_ranks: np.ndarray):
        suffix_array = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(doc_ranks[suffix_array])

    def matching_statistics(
        self, query_text: np.ndarray, ends: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """For each end offset, return the length of the longest match that ends just before it.

        Only passages with a document rank below the corresponding entry of ``rank_limits`` count.
        ``query_text`` uses the same layout and alphabet as the indexed text. Backward search extends
        all matches one symbol at a time, as long as they still occur in such a passage.
        """
        cumulative_counts = self._transform.smaller
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        suffix_ranges = np.repeat([[0], [cumulative_counts[-1]]], len(ends), axis=1)
        while len(active):
            symbols = query_text[ends[active] - lengths[active] - 1]
            suffix_ranges = cumulative_counts[symbols] + self._transform.rank(
                symbols, suffix_ranges
            )
            matched = np.flatnonzero(
                (symbols != SEPARATOR) & (suffix_ranges[0] < suffix_ranges[1])
            )
            matched = matched[
                self._owners.minimum(suffix_ranges.take(matched, axis=1))
                < rank_limits[active[matched]]
            ]
            active = active[matched]
            suffix_ranges = suffix_ranges.take(matched, axis=1)
            lengths[active] += 1
        return lengths


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Matches never cross a separator, so ties beyond a separator can be left unresolved.
    """
    max_passage_length = np.diff(np.flatnonzero(text == SEPARATOR), prepend=-1).max()
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < max_passage_length:
        if (n_keys := int(keys.max()) + 1) >= 2**31:
            distinct_keys, keys = np.unique(keys, return_inverse=True)
            n_keys = len(distinct_keys)
        keys = keys * n_keys + np.pad(keys[prefix_length:], (0, prefix_length))
        prefix_length *= 2
    return np.argsort(keys)
