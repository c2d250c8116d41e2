"""Near-duplicate pipeline: MinHash signatures, candidate stars, verification and clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.near_duplicates import stars
from tillwatch.llm.near_duplicates.components import (
    connected_components,
    merge_components,
)
from tillwatch.llm.near_duplicates.confirm import verify_links
from tillwatch.llm.near_duplicates.signatures import Similarity, sign
from tillwatch.llm.tables import (
    wrap_in_row_struct,
    split_by_ids,
    skew_join,
    materialize_to_parquet,
    semi_join_by_id,
)
from tillwatch.llm.workers import prepare_workers
from tillwatch.runtime import checkpoint

TILE_SHINGLES = 250_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id reachable through links, and that document is kept.
    Identical shingle sets are deduplicated first. MinHash buckets then generate candidate stars,
    whose links are verified on the full sets in tiles of about ``tile_shingles`` shingles. Bucket
    size is not capped: two documents that share a bucket and meet the similarity threshold end up
    in the same component, even if they are not similar to the bucket's hub.

    A null or wordless text has an empty shingle set and no links; long texts are not truncated.
    Rows that share an id may be linked through any of that id's texts. Rows with a null id are
    excluded from matching and kept, with a null component. Other columns are ignored, and empty
    input gives empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize_to_parquet(sign(texts, similarity), "signatures")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    shingle_sets = _deduplicate_shingle_sets(signatures.where(is_eligible))
    components = _find_similar_components(
        shingle_sets, texts, similarity, tile_shingles
    )

    set_components = _with_component_id(
        shingle_sets.select("fingerprint", "doc_id"), components
    ).drop("doc_id")
    rows = signatures.drop("buckets")
    return (
        skew_join(
            rows.where(is_eligible),
            set_components,
            ["fingerprint"],
            "doc_id",
            counts=shingle_sets,
        )
        .select("doc_id", "n_shingles", "component_id")
        .union(rows.where(~is_eligible).select("doc_id", "n_shingles", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, preserving the schema of ``docs``.

    If several rows share the kept id, the one whose text sorts first is retained. Rows with a null
    id are always retained. Rows whose id is known to have nothing to drop are not shuffled.
    """
    has_id = F.col("doc_id").isNotNull()
    duplicate_ids = materialize_to_parquet(
        find_near_duplicates(docs, similarity)
        .where(has_id)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1"),
        "losing",
    )
    rows = wrap_in_row_struct(docs.where(has_id), ()).withColumn(
        "doc_id", F.col("row.doc_id").cast("long")
    )
    candidate_rows, unaffected_rows = split_by_ids(rows, duplicate_ids)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = (
        candidate_rows.join(duplicate_ids.where("NOT kept"), "doc_id", "anti")
        .withColumn("number", row_number)
        .where("number = 1")
    )
    return (
        unaffected_rows.select("row.*")
        .union(deduplicated.select("row.*"))
        .union(docs.where(~has_id))
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its minimum ``doc_id`` and row ``count``."""
    shingle_sets = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("buckets").alias("buckets"),
        F.count("*").alias("count"),
    )
    return materialize_to_parquet(shingle_sets, "sets")


def _find_similar_components(
    shingle_sets: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> DataFrame:
    leaves = stars.build_star_leaves(shingle_sets, tile_shingles)
    candidate_ids = leaves.select(F.explode(F.array("hub", "doc_id")).alias("doc_id"))
    texts = materialize_to_parquet(
        semi_join_by_id(texts, candidate_ids).distinct(), "candidates"
    )
    tile_assignments = stars.assign_hub_tiles(
        leaves.withColumn("component_id", F.col("doc_id"))
    )
    components = connected_components(verify_links(tile_assignments, texts, similarity))

    # Only stars that span multiple tiles can still have leaf pairs left to compare.
    multi_tile_leaves = leaves.where("n_tiles > 1")
    if not multi_tile_leaves.count():
        return components
    multi_tile_leaves = materialize_to_parquet(
        _with_component_id(multi_tile_leaves, components), "apart"
    )
    unresolved_leaves = materialize_to_parquet(
        stars.find_unresolved_leaves(multi_tile_leaves), "unsettled"
    )
    if not unresolved_leaves.count():
        return components
    linkable_leaves = materialize_to_parquet(
        stars.prune_unlinkable_leaves(unresolved_leaves, texts, similarity), "hopeful"
    )
    if not linkable_leaves.where("is_stray").count():
        return components
    tile_assignments = checkpoint(
        stars.assign_cross_component_tiles(linkable_leaves, tile_shingles)
    )
    return merge_components(
        components, verify_links(tile_assignments, texts, similarity)
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
