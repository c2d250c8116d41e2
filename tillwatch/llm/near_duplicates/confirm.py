"""Verify candidates by comparing full shingle sets within tiles of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.batches import lengths_to_offsets
from tillwatch.llm.near_duplicates.signatures import Similarity
from tillwatch.llm.tables import skew_join
from tillwatch.runtime import get_target_parallelism

_ROWS_PER_BATCH = 4096


class Member(NamedTuple):
    """A document in a tile, with its current component id."""

    doc_id: int
    component_id: int
    text: bytes


def verify_links(
    tile_assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Link each component to the smallest component it is connected to within a tile.

    ``tile_assignments`` has ``hub``, ``tile`` (within the hub's star), ``doc_id`` and
    ``component_id`` columns.
    """
    return _apply_per_tile(
        tile_assignments,
        texts,
        lambda _, members: find_spanning_links(members, similarity),
        "doc_id long, parent long",
    )


def compare_with_hub(
    tile_assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Count the shingles each leaf shares with its hub, and hash the rest into ``extras``."""

    def diff_against_hub(hub: int, members: list[Member]) -> Iterator[tuple]:
        hub_shingles = set().union(
            *(similarity.shingles(m.text) for m in members if m.doc_id == hub)
        )
        for doc_id, component_id, text in members:
            if doc_id != hub:
                leaf_shingles = similarity.shingles(text)
                extras = [
                    xxhash.xxh3_64_intdigest(b" ".join(s)) >> 1
                    for s in leaf_shingles - hub_shingles
                ]
                yield hub, doc_id, component_id, len(leaf_shingles) - len(
                    extras
                ), extras

    schema = "hub long, doc_id long, component_id long, in_hub long, extras array<long>"
    return _apply_per_tile(tile_assignments, texts, diff_against_hub, schema)


def find_spanning_links(
    members: list[Member], similarity: Similarity
) -> list[tuple[int, int]]:
    """Return ``(old, new)`` component id pairs that merge the similar members of a tile.

    A member of the largest known component acts as the hub and is compared with all members first.
    Each member still outside the hub's component is then compared with all members in turn.
    """
    shingle_to_id, id_counter = {}, count()
    shingle_sets = [
        np.fromiter(
            map(shingle_to_id.setdefault, similarity.shingles(member.text), id_counter),
            np.int64,
        )
        for member in members
    ]
    sizes = np.array([len(ids) for ids in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    initial_labels = [member.component_id for member in members]
    labels = np.array(initial_labels)
    _, first_indices, counts = np.unique(labels, return_index=True, return_counts=True)
    hub = first_indices[counts.argmax()]

    for iteration, pivot in enumerate([hub, *range(len(members))]):
        if iteration and labels[pivot] == labels[hub]:
            continue
        in_pivot = np.zeros(len(shingles), bool)
        in_pivot[shingle_sets[pivot]] = True
        n_shared = np.add.reduceat(
            in_pivot.take(shingles), lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        linked_labels = labels[similarity.links(n_shared, sizes[pivot], sizes)]
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return sorted(
        {(old, new) for old, new in zip(initial_labels, labels.tolist()) if new < old}
    )


def _apply_per_tile(
    tile_assignments: DataFrame,
    texts: DataFrame,
    func: Callable[[int, list[Member]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the hub id and members of each tile.

    Most tiles have only two members, so they are read from one sorted stream, not as Arrow groups.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        results = (
            result
            for (hub, _), tile_rows in groupby(rows, itemgetter(0, 1))
            for result in func(hub, [Member(*row[2:]) for row in tile_rows])
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return (
        skew_join(tile_assignments, texts, ["doc_id"], F.struct("hub", "tile"))
        .select("hub", "tile", "doc_id", "component_id", F.col("text").cast("binary"))
        .repartition(
            get_target_parallelism(tile_assignments.sparkSession), "hub", "tile"
        )
        .sortWithinPartitions("hub", "tile", "doc_id")
        .mapInArrow(process_partition, schema)
    )
