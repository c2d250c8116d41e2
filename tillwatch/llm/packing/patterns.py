"""Shortest-pack-first packing of a length histogram (Krell et al. 2021)."""

import heapq
from collections.abc import Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """``count`` consecutive sequences with the same piece lengths, totalling ``used`` tokens each."""

    used: int
    first_sequence: int
    count: int


class SlotAssignment(NamedTuple):
    """Maps ``count`` pieces of one length, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[SlotAssignment]:
    """Assign pieces, longest first, to the pattern with the most free space.

    If they do not fit there, just enough new sequences are created for the remaining pieces of that
    length. Each length creates at most one pattern and splits at most one, so there are at most
    ``2 * capacity`` patterns of up to ``capacity`` slots, regardless of the number of pieces.
    """
    patterns: list[PackingPattern] = []
    slots, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_remaining := histogram[length] - n_placed:
            if patterns and patterns[0].used + length <= capacity:
                used, first_sequence, count = heapq.heappop(patterns)
            else:
                used = 0
                first_sequence = n_sequences
                count = -(-n_remaining // (capacity // length))
                n_sequences += count
            n_assigned = min(count, n_remaining)
            slots.append(
                SlotAssignment(length, n_placed, n_assigned, first_sequence, used)
            )
            heapq.heappush(
                patterns, PackingPattern(used + length, first_sequence, n_assigned)
            )
            if n_assigned < count:
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        used, first_sequence + n_assigned, count - n_assigned
                    ),
                )
            n_placed += n_assigned
    return slots
