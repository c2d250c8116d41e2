"""Per-shard processing. All occurrences of an anchor or a window are co-located in one shard."""

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import Words
from tillwatch.llm.substrings.blocks import (
    PartitionLayout,
    flatten_lists,
    collect_lists_by_key,
    replace_columns,
)
from tillwatch.llm.substrings.fm_index import SEPARATOR, FMIndex

REPEATED_ANCHORS_SCHEMA = "sender long, anchors array<long>, hot array<boolean>"
INTERVALS_SCHEMA = "block long, starts array<int>, ends array<int>"

_QUERY_BATCH_SIZE = 1 << 14


def find_repeated_anchors(reports: pa.Table, layout: PartitionLayout) -> pa.Table:
    """Return each sender's anchors that are repeated in the corpus, flagging the hot ones."""
    anchor_idx = np.unique(flatten_lists(reports["anchors"]), return_inverse=True)[1]
    totals = np.bincount(anchor_idx, flatten_lists(reports["counts"]))[anchor_idx]
    is_repeated = totals > 1
    return build_replies(reports, is_repeated, totals[is_repeated] > layout.hot_count)


def build_replies(
    reports: pa.Table, is_repeated: np.ndarray, is_hot: np.ndarray
) -> pa.Table:
    """Group the anchors selected by ``is_repeated`` and their hot flags into one row per sender."""
    lengths = reports["anchors"].combine_chunks().value_lengths().to_numpy()
    senders = np.repeat(reports["sender"].to_numpy(), lengths)
    replies = collect_lists_by_key(
        senders[is_repeated], flatten_lists(reports["anchors"])[is_repeated], is_hot
    )
    return pa.table(replies, names=["sender", "anchors", "hot"])


def find_repeated_intervals(passages: pa.Table, layout: PartitionLayout) -> pa.Table:
    """Return, per block, the word intervals that repeat a window from an earlier document."""
    trimmed = trim_to_repeated_words(passages, layout)
    block, start, length = (
        trimmed[name].to_numpy() for name in ("block", "start", "length")
    )
    return pa.table(
        collect_lists_by_key(block, start, start + length),
        names=["block", "starts", "ends"],
    )


def trim_to_repeated_words(passages: pa.Table, layout: PartitionLayout) -> pa.Table:
    """Trim each passage to its repeated words, dropping passages that have none."""
    starts = passages["start"].to_numpy()
    covered = np.stack([np.zeros_like(starts), passages["length"].to_numpy()])
    is_unresolved = passages["passage"].is_valid().to_numpy()
    if is_unresolved.any():
        covered[:, is_unresolved] = _search_passages(
            passages.filter(is_unresolved), layout.window
        )
    return replace_columns(
        passages,
        shard=passages["block"],
        start=starts + covered[0],
        length=covered[1] - covered[0],
        passage=pa.nulls(len(starts), passages["passage"].type),
    ).filter(covered[0] < covered[1])


def _search_passages(passages: pa.Table, window: int) -> np.ndarray:
    """Index each distinct passage under its first document, then query the index with each passage.

    All later documents containing a passage get the same result, so they share one query.
    """
    encoded = passages["passage"].combine_chunks().dictionary_encode()
    passage_codes = encoded.indices.to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    first_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(first_doc_ids, passage_codes, doc_ids)
    owners = np.unique(first_doc_ids, return_inverse=True)[1].astype(np.int32)

    words = Words.of(encoded.dictionary)
    symbols = words.strings.dictionary_encode().indices.to_numpy() + 1
    text = np.insert(symbols, words.bounds[1:], SEPARATOR)
    starts = words.bounds[:-1] + np.arange(len(owners))
    lengths = np.diff(words.bounds)
    index = FMIndex(text, np.repeat(owners, lengths + 1))

    queries, query_idx = np.unique(
        2 * passage_codes + (doc_ids > first_doc_ids[passage_codes]),
        return_inverse=True,
    )
    covered = []
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        passage_idx, is_later = np.divmod(
            queries[offset : offset + _QUERY_BATCH_SIZE], 2
        )
        owner_limits = owners[passage_idx] + is_later
        covered.append(
            _find_covered_intervals(
                index,
                text,
                starts[passage_idx],
                lengths[passage_idx],
                owner_limits,
                window,
            )
        )
    return np.concatenate(covered, axis=1)[:, query_idx]


def _find_covered_intervals(
    index: FMIndex,
    query_text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    owner_limits: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return each passage's interval covered by matches of at least ``window`` words, possibly empty.

    A passage is shorter than two windows, so its matches overlap. Once a match reaches the
    passage's first word, matches that end earlier cannot extend the interval.
    """
    covered = np.zeros((2, len(starts)), np.int64)
    passage_idx, end = np.arange(len(starts)), lengths
    while len(passage_idx):
        match_lengths = index.matching_statistics(
            query_text, starts[passage_idx] + end, owner_limits[passage_idx]
        )
        is_match = match_lengths >= window
        covered[0, passage_idx[is_match]] = (end - match_lengths)[is_match]
        covered[1, passage_idx[is_match]] = np.maximum(
            covered[1, passage_idx[is_match]], end[is_match]
        )
        is_active = (match_lengths < end) & (end > window)
        passage_idx = passage_idx[is_active]
        end = end[is_active] - 1
    return covered
