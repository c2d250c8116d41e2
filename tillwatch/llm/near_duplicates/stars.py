"""Candidate star graphs: each LSH bucket links its documents (leaves) to its smallest id (hub).

This gives at most one edge per document and band. Buckets with the same hub form one star, so any
two documents that share a bucket also share a star. Stars are compared in tiles of bounded size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.near_duplicates.confirm import compare_with_hub
from tillwatch.llm.near_duplicates.signatures import Similarity
from tillwatch.llm.tables import skew_join, materialize_to_parquet
from tillwatch.operators.lookup import LookupTable
from tillwatch.runtime import checkpoint


def build_star_leaves(shingle_sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per ``hub`` and leaf ``doc_id``, with ``n_shingles`` and the star's ``n_tiles``."""
    members = shingle_sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    hubs = checkpoint(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("count"))
        .where("count > 1")
    )
    leaves = (
        skew_join(members, hubs.drop("count"), ["bucket"], "doc_id", counts=hubs)
        .where("doc_id > hub")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )
    n_tiles = _partition_count("n_shingles", tile_shingles)
    return materialize_to_parquet(
        _with_star_aggregates(
            materialize_to_parquet(leaves, "spokes"), n_tiles=n_tiles
        ),
        "leaves",
    )


def assign_hub_tiles(leaves: DataFrame) -> DataFrame:
    """Hash-partition each star's leaves into tiles, and replicate the hub to every tile."""
    leaf_tiles = leaves.select(
        "hub", _partition_index("n_tiles").alias("tile"), "doc_id", "component_id"
    )
    return leaf_tiles.union(
        leaf_tiles.select("hub", "tile").distinct().select("*", "hub", "hub")
    )


def find_unresolved_leaves(leaves: DataFrame) -> DataFrame:
    """Return the leaves of stars that span multiple components.

    Adds ``smallest``, the minimum shingle count among the star's leaves, and ``is_stray``, which
    flags leaves outside the star's largest component.
    """
    star_stats = (
        leaves.groupBy("hub", "component_id")
        .agg(F.count("*").alias("count"), F.min("n_shingles").alias("smallest"))
        .groupBy("hub")
        .agg(
            F.max(F.struct("count", "component_id")).alias("largest"),
            F.min("smallest").alias("smallest"),
            F.sum("count").alias("count"),
        )
        .where("largest.count < count")
    )
    is_outside_largest = F.col("component_id") != F.col("largest.component_id")
    leaves_with_stats = LookupTable(star_stats, ["hub"]).attach(
        leaves, spread_by="doc_id"
    )
    return leaves_with_stats.select(
        *leaves.columns, "smallest", is_outside_largest.alias("is_stray")
    )


def prune_unlinkable_leaves(
    leaves: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter out leaves that provably have no link to another component of their star.

    A leaf's overlap with a leaf of another component is at most its overlap with the hub plus its
    remaining shingles that occur in multiple components. This upper bound prunes, in linear time,
    the many documents that only share a passage or are distinct variations of a template.
    """
    hub_diffs = materialize_to_parquet(
        compare_with_hub(assign_hub_tiles(leaves), texts, similarity), "extras"
    )
    extras = hub_diffs.select(
        "hub", "doc_id", "component_id", F.explode("extras").alias("shingle")
    )
    cross_component_shingles = (
        extras.groupBy("hub", "shingle")
        .agg((F.min("component_id") < F.max("component_id")).alias("crosses"))
        .where("crosses")
    )
    shared_extras = LookupTable(cross_component_shingles, ["hub", "shingle"]).attach(
        extras, spread_by="doc_id"
    )
    overlap_bounds = (
        hub_diffs.select("hub", "doc_id", "in_hub")
        .union(shared_extras.select("hub", "doc_id", F.lit(1)))
        .groupBy("hub", "doc_id")
        .agg(F.sum("in_hub").alias("at_most"))
    )
    max_overlap = F.least("at_most", "n_shingles")
    return leaves.join(overlap_bounds, ["hub", "doc_id"]).where(
        similarity.links(
            max_overlap, F.col("n_shingles"), F.greatest(max_overlap, "smallest")
        )
    )


def assign_cross_component_tiles(leaves: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles so each ``is_stray`` leaf shares one with every other leaf of its star."""
    leaves_with_grid = _with_star_aggregates(
        leaves,
        n_rows=_partition_count(
            F.when(F.col("is_stray"), F.col("n_shingles")), tile_shingles
        ),
        n_columns=_partition_count("n_shingles", tile_shingles),
    ).where("n_rows > 0")

    width = F.col("n_columns")
    row_start = _partition_index("n_rows") * width
    column_tiles = F.sequence(
        _partition_index("n_columns"), F.col("n_rows") * width - 1, width
    )
    row_and_column_tiles = F.array_union(
        column_tiles, F.sequence(row_start, row_start + width - 1)
    )
    tiles = F.when(F.col("is_stray"), row_and_column_tiles).otherwise(column_tiles)
    return leaves_with_grid.select(
        "hub", F.explode(tiles).alias("tile"), "doc_id", "component_id"
    )


def _partition_count(n_shingles: Column | str, tile_shingles: int) -> Column:
    return F.ceil(F.sum(n_shingles) / tile_shingles)


def _partition_index(n_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("hub", "doc_id"), F.col(n_partitions_col))


def _with_star_aggregates(leaves: DataFrame, **aggregates: Column) -> DataFrame:
    """Add per-star aggregates with a join, since a window would send a whole star to one task."""
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return LookupTable(leaves.groupBy("hub").agg(*agg_columns), ["hub"]).attach(
        leaves, spread_by="doc_id"
    )
