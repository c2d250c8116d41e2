"""Remove passages that also occur in an earlier document, using one FM-index per shard."""

from tillwatch.llm.substrings.dedup import remove_repeated_passages

__all__ = ["remove_repeated_passages"]
