"""Tree aggregation by lane, which prevents any shard from receiving a hot key from every block.

The same few footers appear in every block of a web corpus. Their anchors and windows are aggregated
up a tree of lanes, and each intermediate shard forwards a single entry per key.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.substrings.blocks import (
    PartitionLayout,
    build_anchor_reports,
    flatten_lists,
    resolve_exact_duplicates,
    replace_columns,
)
from tillwatch.llm.substrings.shards import trim_to_repeated_words, build_replies


def merge_reports(reports: pa.Table, layout: PartitionLayout) -> pa.Table:
    """Sum the counts per anchor for the next level, capping them just above the hot threshold."""
    shard = reports["shard"][0].as_py()
    anchors, anchor_codes = np.unique(
        flatten_lists(reports["anchors"]), return_inverse=True
    )
    counts = np.minimum(
        np.bincount(anchor_codes, flatten_lists(reports["counts"])),
        max(layout.hot_count, 1) + 1,
    )
    lanes = (shard - layout.shard_of(anchors, lane=0)) % layout.n_parts
    return build_anchor_reports(
        shard, layout.shard_of(anchors, lanes // layout.fan_in), anchors, counts
    )


def propagate_replies(reports: pa.Table, repeated: pa.Table) -> pa.Table:
    """Propagate the next level's repeated anchors back to the senders that reported them."""
    reported_anchors = pa.array(flatten_lists(reports["anchors"]))
    repeated_anchors = pa.array(flatten_lists(repeated["anchors"]))
    reply_indices = (
        pc.index_in(reported_anchors, repeated_anchors).fill_null(-1).to_numpy()
    )
    return build_replies(
        reports,
        reply_indices >= 0,
        flatten_lists(repeated["hot"])[reply_indices[reply_indices >= 0]],
    )


def forward_hot_passages(
    passages: pa.Table, layout: PartitionLayout, level: int
) -> pa.Table:
    """Forward the earliest copy of each hot passage to the next level.

    The other passages are already co-located with all their matches, so they are resolved here.
    """
    should_forward = pc.and_(passages["hot"], passages["passage"].is_valid())
    hot_passages = passages.filter(should_forward)
    block_ids = hot_passages["block"].to_numpy()
    unsalted_shards = hot_passages["shard"].to_numpy() - layout.lane_of(
        block_ids, level
    )
    forwarded = replace_columns(
        hot_passages,
        shard=layout.shard_of(unsalted_shards, layout.lane_of(block_ids, level + 1)),
    )
    resolved = trim_to_repeated_words(
        passages.filter(pc.invert(should_forward)), layout
    )
    return pa.concat_tables([resolved, resolve_exact_duplicates(forwarded)])
