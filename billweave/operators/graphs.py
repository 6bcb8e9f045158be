"""Join-based graph algorithms. The number of iterations grows logarithmically with path length."""

from pyspark.sql import DataFrame

from billweave.functions.expressions import aliased_columns
from billweave.operators.reshape import union_by_name
from billweave.operators.skew import salted_join, adaptive_skew_join
from billweave.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(node, other)``, map each ``node`` to ``root``, the smallest node in its component.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count
    or collect a node's neighbours in a single task.
    """
    parent_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "root")


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given a forest with one ``(node, parent)`` row per non-root.

    Uses pointer jumping: each iteration points a node to its ancestor's ancestor, doubling the distance covered.
    """
    initial_ancestors = parents.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS done"
    )
    ancestors, unresolved_count = materialize_with_count(initial_ancestors)
    max_path_length, distance = unresolved_count, 1
    while unresolved_count:
        if distance > max_path_length:
            raise ValueError("the links contain a cycle")
        next_ancestors = ancestors.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "done AS next_done",
        )
        updated_ancestors = salted_join(
            ancestors, next_ancestors, ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "next_done IS NOT FALSE AS done",
        )
        ancestors, unresolved_count = materialize_with_count(
            updated_ancestors, "NOT done"
        )
        distance *= 2
    return ancestors.drop("done")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge to its parent's smallest parent, if any."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparent = salted_join(edges, grandparents, ["parent"], "left")
    return with_grandparent.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its other parents to its smallest parent."""
    with_min_parent = adaptive_skew_join(edges, _min_parents(edges), ["node"])
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = union_by_name(
        [
            edges.selectExpr("node", "true AS is_child"),
            edges.selectExpr("parent AS node"),
        ]
    )
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(tangled="bool_or(is_child) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )
