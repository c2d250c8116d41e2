"""Tokenize documents and pack them into training sequences with little padding."""

from tillwatch.llm.packing.sequences import (
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from tillwatch.llm.packing.tokens import cut_pieces

__all__ = ["assemble_sequences", "cut_pieces", "pack_documents", "place_pieces"]
