"""The substring deduplication job, run as two shuffle round trips between blocks and shards."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.llm.substrings import blocks, relays, shards
from tillwatch.runtime import ship_package, get_target_parallelism


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = 4 << 20,
    hot_count: int = 5000,
    fan_in: int = 10_000,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Shards are partitioned by content rather than by document, so each passage is searched in only
    one index and the work scales linearly with the corpus:

    1. Blocks of about ``block_bytes`` of text report their anchor counts and get back the repeated
       anchors. A window whose anchor occurs once is unique, so most text skips the second round trip.
    2. The passages around repeated anchors are shuffled to those anchors' shards. To avoid skew, the
       windows of an anchor that occurs more than ``hot_count`` times are spread across all shards.
    3. Each shard builds an FM-index, computes matching statistics against earlier documents, and
       returns the intervals that are at least one window long. Hashes are used only for
       partitioning; matching compares the actual words.

    A shard receives a given anchor or hot window from at most ``fan_in`` senders. With more blocks
    than that, both are combined by tree aggregation. The result does not depend on ``fan_in``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    intervals and ``kept_text``, the remaining words joined by single spaces. Windows are matched
    against the original input, and repeats within a document are kept. Null text has no words, and
    long text is never truncated. Rows with equal ids are not deduplicated against each other, and
    null ids sort last. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    spark = docs.sparkSession
    ship_package(spark)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(n_bytes // block_bytes + 1, get_target_parallelism(spark))
    layout = blocks.PartitionLayout(window, n_partitions, hot_count, fan_in)

    # All three passes over the blocks reuse the same shuffle files.
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_partitions)).alias("block")
    by_block = docs.select(block_id, F.col("doc_id").cast("long"), "text").groupBy(
        "block"
    )

    reports = by_block.applyInArrow(
        lambda group: blocks.count_anchors(group, layout), blocks.ANCHORS_SCHEMA
    )
    passages = by_block.cogroup(_find_repeated_anchors(reports, layout)).applyInArrow(
        lambda group, replies: blocks.extract_passages(group, replies, layout),
        blocks.PASSAGES_SCHEMA,
    )
    return by_block.cogroup(_find_repeated_intervals(passages, layout)).applyInArrow(
        blocks.apply_removals, blocks.DOCUMENTS_SCHEMA
    )


def _find_repeated_anchors(
    reports: DataFrame, layout: blocks.PartitionLayout, level: int = 1
) -> GroupedData:
    """Return the repeated anchors, grouped by the sender that reported them.

    Counts are aggregated up the tree, and replies are propagated back down.
    """
    by_shard = reports.groupBy("shard")
    if level == layout.n_levels:
        replies = by_shard.applyInArrow(
            lambda group: shards.find_repeated_anchors(group, layout),
            shards.REPEATED_ANCHORS_SCHEMA,
        )
    else:
        merged_reports = by_shard.applyInArrow(
            lambda group: relays.merge_reports(group, layout), blocks.ANCHORS_SCHEMA
        )
        replies = by_shard.cogroup(
            _find_repeated_anchors(merged_reports, layout, level + 1)
        ).applyInArrow(relays.propagate_replies, shards.REPEATED_ANCHORS_SCHEMA)
    return replies.groupBy("sender")


def _find_repeated_intervals(
    passages: DataFrame, layout: blocks.PartitionLayout, level: int = 1
) -> GroupedData:
    """Return the intervals of repeated words in the passages, grouped by block."""
    by_shard = passages.groupBy("shard")
    if level == layout.n_levels:
        intervals = by_shard.applyInArrow(
            lambda group: shards.find_repeated_intervals(group, layout),
            shards.INTERVALS_SCHEMA,
        )
        return intervals.groupBy("block")
    forwarded = by_shard.applyInArrow(
        lambda group: relays.forward_hot_passages(group, layout, level),
        blocks.PASSAGES_SCHEMA,
    )
    return _find_repeated_intervals(forwarded, layout, level + 1)
