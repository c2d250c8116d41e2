"""An entropy-compressed wavelet tree with vectorised range queries."""

from collections.abc import Callable

import numpy as np

from tillwatch.llm.batches import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Stores a sequence of symbols 0, 1, 2, ... in about its entropy plus two bits per symbol.

    Nodes are balanced by symbol frequency rather than alphabet size, so frequent symbols have
    short paths. Ranges are passed as a two-row array of starts and ends.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        n_nodes = 0
        while len(low):
            midpoint = (self.smaller[low] + self.smaller[high]) // 2
            splits.append(
                np.searchsorted(self.smaller, midpoint).clip(low + 1, high - 1)
            )
            sizes.append(self.smaller[high] - self.smaller[low])
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))
            n_nodes += len(low)

            # The next level lists all left children, then all right ones. Leaves are encoded as ~symbol.
            low = np.concatenate([low, splits[-1]])
            high = np.concatenate([splits[-1], high])
            is_internal = high - low > 1
            children.append(
                np.where(is_internal, n_nodes + is_internal.cumsum() - 1, ~low)
                .reshape(2, -1)
                .T
            )
            symbols = np.concatenate(
                [symbols.compress(~bits[-1]), symbols.compress(bits[-1])]
            )
            symbols = symbols[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self._split = np.concatenate(splits)
        self._children = np.concatenate(children).ravel()
        self._start = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before_node = self._ones_before(self._start)

    @property
    def n_bits(self) -> int:
        """The total length of the nodes' bit vectors."""
        return int(self._start[-1])

    def rank(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the start and before the end of its range."""
        return self._descend(
            ranges, lambda query_idx, node, _: symbols[query_idx] >= self._split[node]
        )[1]

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each range. Ranges must be non-empty."""
        return self._descend(
            ranges, lambda _query_idx, _node, left: left[0] == left[1]
        )[0]

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self._ones_before_word.take(word_idx) + ones_in_word

    def _descend(
        self, ranges: np.ndarray, should_go_right: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse to a leaf for each range, and return the leaf symbols and leaf-local ranges."""
        symbols = np.empty(ranges.shape[1], np.int64)
        leaf_ranges = np.empty_like(ranges)
        query_idx = np.arange(len(symbols))
        node = np.zeros_like(symbols)
        while len(query_idx):
            right = (
                self._ones_before(self._start[node] + ranges)
                - self._ones_before_node[node]
            )
            left = ranges - right
            go_right = should_go_right(query_idx, node, left)
            node = self._children[2 * node + go_right]
            ranges = np.where(go_right, right, left)
            done = np.flatnonzero(node < 0)
            active = np.flatnonzero(node >= 0)
            symbols[query_idx[done]], leaf_ranges[:, query_idx[done]] = (
                ~node[done],
                ranges[:, done],
            )
            query_idx = query_idx[active]
            node = node[active]
            ranges = ranges.take(active, axis=1)
        return symbols, leaf_ranges
