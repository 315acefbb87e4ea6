"""Graph traversal in a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.storage import materialize, release_materialized


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given edges (``node``, ``target``) that are unique on ``node``.

    A root is a target with no outgoing edge. Both columns are null for a node that is in, or leads into, a cycle.

    Uses pointer jumping: each iteration replaces a node's pointer with its target's, doubling the distance covered.
    Any unresolved path to a root resolves at least one node per iteration, so no progress means only cycles remain.
    """
    pointers = _find_furthest_targets(edges)
    return pointers.selectExpr(
        "node", "if(ended, target, NULL) AS root", "if(ended, depth, NULL) AS depth"
    )


def _find_furthest_targets(edges: DataFrame) -> DataFrame:
    pointers = materialize(
        edges.selectExpr("node", "target", "1L AS depth", "false AS ended")
    )
    unresolved_count = pointers.count()
    while unresolved_count:
        next_hops = pointers.toDF("target", "next_target", "next_depth", "next_ended")
        updated_pointers = (
            pointers.where("NOT ended")
            .join(next_hops, "target", "left")
            .selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_ended, true) AS ended",
            )
        )
        previous_pointers = pointers
        pointers = materialize(pointers.where("ended").unionByName(updated_pointers))
        release_materialized(previous_pointers)
        previous_count = unresolved_count
        unresolved_count = pointers.where("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return pointers


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration links every node to the minimum of its smaller neighbours, contracts the resulting trees to their
    roots and recurses on the edges between trees. The number of active nodes at least halves every two iterations.
    """
    edges = (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    edges = materialize(edges)
    if edges.isEmpty():
        return edges
    pointers = _find_furthest_targets(
        edges.groupBy("node").agg(F.min("root").alias("target"))
    )
    trees = pointers.select("node", "target")
    # Deduplicate here: a large tree's edges become duplicates, which compress too well for Spark to detect the skew.
    root_edges = _relabel(edges.toDF("a", "b"), "a", trees).distinct()
    root_components = connected_components(_relabel(root_edges, "b", trees))
    merged_trees = _relabel(trees.toDF("a", "b"), "b", root_components).selectExpr(
        "a AS node", "b AS root"
    )
    components = materialize(merged_trees.unionByName(root_components))
    release_materialized(edges, pointers, root_components)
    return components


def _relabel(edges: DataFrame, endpoint_col: str, roots: DataFrame) -> DataFrame:
    """Replace one endpoint of each edge with its root, if it has one."""
    joined = edges.join(roots.toDF(endpoint_col, "root"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, F.coalesce("root", endpoint_col)).drop(
        "root"
    )
