"""Cluster near-duplicate documents by word shingle similarity and keep one per cluster."""

from tillwatch.llm.near_duplicates.dedup import (
    drop_near_duplicates,
    find_near_duplicates,
)
from tillwatch.llm.near_duplicates.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]
