"""Connected components by hooking to smaller neighbours and shortcutting (Liu and Tarjan 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.tables import materialize_to_parquet
from tillwatch.operators.lookup import LookupTable


def connected_components(links: DataFrame) -> DataFrame:
    """Compute each document's ``component_id`` from links of a ``doc_id`` to a smaller ``parent``.

    The component id is the smallest reachable id. The root document itself is not in the result.
    """
    while True:
        links = materialize_to_parquet(links, "links")
        non_star_nodes = materialize_to_parquet(_find_non_star_nodes(links), "restless")
        if not non_star_nodes.count():
            return links.groupBy("doc_id").agg(F.min("parent").alias("component_id"))
        links = _relink_to_min_parents(links, non_star_nodes)


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Update a :func:`connected_components` result with additional links between component ids."""
    merged = connected_components(links)
    id_mapping = LookupTable(merged.toDF("component_id", "new"), ["component_id"])
    relabelled = id_mapping.attach(components, spread_by="doc_id", how="left")
    return merged.union(relabelled.select("doc_id", F.coalesce("new", "component_id")))


def _find_non_star_nodes(links: DataFrame) -> DataFrame:
    """Return nodes with a parent plus a child or second parent; ``least`` is the minimum parent."""
    endpoints = links.selectExpr(
        "stack(2, doc_id, parent, parent, NULL) AS (node, above)"
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.min("above").alias("least"),
            F.max(F.coalesce("above", "node")).alias("greatest"),
        )
        .where("least < greatest")
        .drop("greatest")
    )


def _relink_to_min_parents(links: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Replace link endpoints with their minimum parents, keeping each node linked to its own.

    The number of links never grows, and every path is roughly halved in length.
    """
    for endpoint, other_endpoint in (("doc_id", "parent"), ("parent", "doc_id")):
        min_parents = LookupTable(
            non_star_nodes.toDF(endpoint, f"above_{endpoint}"), [endpoint]
        )
        links = min_parents.attach(links, spread_by=other_endpoint, how="left")
    new_child = F.expr("if(above_doc_id < parent, above_doc_id, doc_id)")
    new_parent = F.coalesce("above_parent", "parent")
    return links.where(new_child != new_parent).select(
        F.greatest(new_child, new_parent).alias("doc_id"),
        F.least(new_child, new_parent).alias("parent"),
    )
