"""Iterative graph algorithms. Each takes a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from noonhouse.operators.joins import lookup
from noonhouse.sources.scratch import written


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow the single ``target`` of each ``node`` to its ``root``, counting the ``hops``.

    Both are null if the chain leads to a cycle. Uses pointer jumping: each iteration replaces a
    pointer with its target's pointer, doubling the distance covered. An unfinished acyclic chain
    resolves at least one node per iteration, so once none resolves, all the rest lead to cycles.
    """
    paths = written(edges.selectExpr("node", "target", "1L AS hops", "false AS ended"))
    while True:
        next_paths = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        paths = written(
            lookup(paths, next_paths, "target").selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "NOT ended AND coalesce(onward.ended, true) AS just_ended",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        if paths.where("just_ended").isEmpty():
            return paths.selectExpr(
                "node",
                "if(ended, target, NULL) AS root",
                "if(ended, hops, NULL) AS hops",
            )


def find_ancestors(tree: DataFrame) -> DataFrame:
    """Return the closure table (``node``, ``ancestor``, ``distance``), including self-pairs.

    Traversal stops at a null or nonexistent ``parent``. On a cycle, each ancestor appears once.
    """
    valid_parents = tree.selectExpr("node AS parent")
    edges = lookup(tree, valid_parents, "parent", "left_semi").where("node <> parent")
    paths = written(
        tree.selectExpr("node", "node AS ancestor", "0L AS distance").unionByName(
            edges.selectExpr("node", "parent AS ancestor", "1L AS distance")
        )
    )
    depth = 1
    while not (frontier := paths.where(f"distance = {depth}")).isEmpty():
        next_paths = paths.selectExpr(
            "node AS via", "ancestor", f"distance + {depth} AS distance"
        )
        extended_paths = lookup(
            frontier.selectExpr("node", "ancestor AS via"), next_paths, "via", "inner"
        )
        paths = written(
            paths.unionByName(extended_paths.drop("via"))
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by a representative node.

    Each edge is a short array ``nodes`` of distinct nodes. Every iteration maps each node to the
    neighbour with the smallest hash and drops edges that contract to a single node. Rehashing each
    iteration shrinks any graph by a constant factor, including long chains (randomised
    contraction: Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges = written(edges.select("nodes"))
    while True:
        leader_expr = f"array_min(transform(nodes, id -> struct(xxhash64(id, {len(mappings)}), id AS id)))"
        edge_nodes = edges.selectExpr(
            "nodes AS link", f"{leader_expr} AS leader"
        ).selectExpr("link", "leader", "explode(link) AS node")
        mappings.append(
            edge_nodes.groupBy("node").agg(expr("min(leader).id AS component"))
        )
        edges = written(
            lookup(edge_nodes, mappings[-1], "node", "inner")
            .groupBy("link")
            .agg(expr("sort_array(collect_set(component)) AS nodes"))
            .where("size(nodes) > 1")
            .select("nodes")
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup(mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels
