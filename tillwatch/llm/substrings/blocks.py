"""Per-block steps of substring deduplication: count anchors, extract passages, apply removals.

A window's *anchor* is its minimizer: the smallest hash among its n-grams of half the window length.
Identical windows have the same anchor, and adjacent windows usually share one.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import Words, lengths_to_offsets, ngram_hashes, ranges

ANCHORS_SCHEMA = "shard long, sender long, anchors array<long>, counts array<int>"
PASSAGES_SCHEMA = "shard long, block long, start int, length int, doc_id long, hot boolean, passage string"
DOCUMENTS_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text string"
)


@dataclass(frozen=True)
class PartitionLayout:
    """The window length, the number of blocks and shards, and the hot-anchor threshold.

    A *lane* is a group in the aggregation tree: ``fan_in`` consecutive blocks form a lane, and
    ``fan_in`` lanes form a lane at the next level.
    """

    window: int
    n_parts: int
    hot_count: int
    fan_in: int

    @property
    def anchor_words(self) -> int:
        return (self.window + 1) // 2

    @property
    def anchors_per_window(self) -> int:
        return self.window - self.anchor_words + 1

    @property
    def n_levels(self) -> int:
        """The depth of the aggregation tree: the first level at which all blocks are in lane 0."""
        return next(n for n in itertools.count(1) if self.fan_in**n >= self.n_parts)

    def lane_of(self, block: np.ndarray | int, level: int = 1) -> np.ndarray | int:
        return block // self.fan_in**level

    def shard_of(self, hashes: np.ndarray, lane: np.ndarray | int) -> np.ndarray:
        """Return each hash's shard, salted by lane so no two lanes send a hash to the same shard."""
        return (hashes % self.n_parts + lane) % self.n_parts


class DocumentBlock:
    """A block of documents, sorted deterministically so word offsets are the same in every pass."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"].combine_chunks()
        self.words = Words.of(docs["text"].combine_chunks())
        self.row_of_word = np.repeat(np.arange(len(docs)), np.diff(self.words.bounds))

    def windows(
        self, word_hashes: np.ndarray, layout: PartitionLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of every window."""
        gram_hashes = ngram_hashes(word_hashes, layout.anchor_words).view(np.int64)
        n_windows = max(len(word_hashes) - layout.window + 1, 0)
        anchors = gram_hashes[:n_windows].copy()
        for offset in range(1, layout.anchors_per_window):
            np.minimum(anchors, gram_hashes[offset : offset + n_windows], out=anchors)
        starts = np.flatnonzero(
            self.row_of_word[:n_windows] == self.row_of_word[layout.window - 1 :]
        )
        return starts, anchors[starts]


def collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the distinct keys, followed by each column's values grouped into one list per key."""
    order = np.argsort(keys)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    offsets = lengths_to_offsets(counts).astype(np.int32)
    return [
        pa.array(distinct_keys),
        *(pa.ListArray.from_arrays(offsets, c[order]) for c in columns),
    ]


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def _is_run_start(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(positions), bool)
    is_start[1:] = (keys[1:] != keys[:-1]) | (positions[1:] != positions[:-1] + 1)
    return is_start


def count_anchors(docs: pa.Table, layout: PartitionLayout) -> pa.Table:
    """Return the block's distinct anchors and their counts, with one row per target shard."""
    block = DocumentBlock(docs)
    starts, anchors = block.windows(block.words.hashes(), layout)
    anchors, counts = np.unique(
        anchors[_is_run_start(starts, anchors)], return_counts=True
    )
    shards = layout.shard_of(anchors, layout.lane_of(block.number))
    return build_anchor_reports(block.number, shards, anchors, counts)


def build_anchor_reports(
    sender: int, shards: np.ndarray, anchors: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Group anchors and their counts into one row per target shard."""
    distinct_shards, anchors, counts = collect_lists_by_key(
        shards, anchors, counts.astype(np.int32)
    )
    senders = np.full(len(distinct_shards), sender)
    return pa.table(
        {
            "shard": distinct_shards,
            "sender": senders,
            "anchors": anchors,
            "counts": counts,
        }
    )


def replace_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return the table with the given columns replaced."""
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def resolve_exact_duplicates(passages: pa.Table) -> pa.Table:
    """Null out the text of passages that exactly duplicate one from an earlier document.

    These rows need no index search and only pass through a shard, so they are routed to the shard
    that matches their block number.
    """
    texts = passages["passage"].combine_chunks()
    doc_ids = passages["doc_id"].to_numpy()
    text_codes = texts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[text_codes]
    return replace_columns(
        passages,
        shard=pc.if_else(is_duplicate, passages["block"], passages["shard"]),
        passage=pc.if_else(is_duplicate, None, texts),
    )


def extract_passages(
    docs: pa.Table, repeated_anchors: pa.Table, layout: PartitionLayout
) -> pa.Table:
    """Extract runs of windows with a repeated anchor as passages shorter than two windows.

    Windows are partitioned by anchor. If the anchor is hot, they are instead partitioned by their
    own hash, salted by lane. Exact duplicates are resolved first, so a shard receives a frequent
    passage from at most one document per block of a single lane.
    """
    block = DocumentBlock(docs)
    word_hashes = block.words.hashes()
    starts, anchors = block.windows(word_hashes, layout)
    reply_indices = pc.index_in(
        pa.array(anchors), pa.array(flatten_lists(repeated_anchors["anchors"]))
    ).fill_null(-1)
    matched = np.flatnonzero(reply_indices.to_numpy() >= 0)
    starts = starts[matched]
    is_hot = flatten_lists(repeated_anchors["hot"])[reply_indices.to_numpy()[matched]]
    window_hashes = ngram_hashes(word_hashes, layout.window).view(np.int64)[starts]
    shard_keys = np.where(is_hot, window_hashes, anchors[matched])

    run_lengths = np.diff(
        np.flatnonzero(_is_run_start(starts, shard_keys)), append=len(starts)
    )
    index_in_run = ranges(np.zeros_like(run_lengths), run_lengths)
    first_windows = np.flatnonzero(index_in_run % layout.anchors_per_window == 0)
    lengths = np.diff(first_windows, append=len(starts)) + layout.window - 1
    starts = starts[first_windows]
    shard_keys = shard_keys[first_windows]
    is_hot = is_hot[first_windows]

    doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
        block.row_of_word[starts]
    ]
    passages = pa.table(
        {
            "shard": layout.shard_of(shard_keys, is_hot * layout.lane_of(block.number)),
            "block": np.full(len(starts), block.number),
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "doc_id": doc_ids,
            "hot": is_hot,
            "passage": block.words.joined(
                ranges(starts, lengths), lengths_to_offsets(lengths)
            ),
        }
    )
    return resolve_exact_duplicates(passages)


def apply_removals(docs: pa.Table, intervals: pa.Table) -> pa.Table:
    """Remove the words covered by any interval from the block's documents."""
    block = DocumentBlock(docs)
    doc_offsets = block.words.bounds
    start_counts, end_counts = (
        np.bincount(flatten_lists(intervals[name]), minlength=doc_offsets[-1] + 1)
        for name in ("starts", "ends")
    )
    is_removed = (start_counts - end_counts).cumsum()[:-1] > 0
    kept_offsets = lengths_to_offsets(~is_removed)[doc_offsets]

    removed_positions = np.flatnonzero(is_removed)
    run_starts = np.flatnonzero(
        _is_run_start(removed_positions, block.row_of_word[removed_positions])
    )
    starts = (
        removed_positions[run_starts]
        - doc_offsets[block.row_of_word[removed_positions[run_starts]]]
    )
    ends = starts + np.diff(run_starts, append=len(removed_positions))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": np.diff(doc_offsets),
            "n_removed": np.diff(doc_offsets) - np.diff(kept_offsets),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(removed_positions[run_starts], doc_offsets).astype(
                    np.int32
                ),
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            ),
            "kept_text": block.words.joined(np.flatnonzero(~is_removed), kept_offsets),
        }
    )
