"""Tests for roots, ancestors and connected components against naive reference implementations."""

import random
from collections import defaultdict

from noonhouse.operators.graphs import find_ancestors, connected_components, find_roots
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def traverse_path(node: int, parents: dict) -> list[int]:
    """Return the path from ``node``, stopping at a root or before revisiting a node."""
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots_handles_long_chains_stars_and_cycles(cluster):
    parents = {node: node + 1 for node in range(70)}
    parents |= {node: 64 for node in range(100, 200)}
    parents |= {300: 301, 301: 300, 310: 311, 311: 312, 312: 310, 320: 321, 321: 310}
    roots_df = find_roots(
        make_df(cluster, "node bigint, target bigint", parents.items())
    )
    paths = [traverse_path(node, parents) for node in sorted(parents)]
    assert collect_sorted_rows(roots_df) == [
        (
            (path[0], None, None)
            if path[-1] in parents
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]


def test_find_ancestors_stops_at_missing_parents_and_traverses_cycles_once(cluster):
    parents = {node: node + 1 for node in range(9)} | {20: 21, 21: 22, 22: 20, 23: 20}
    terminal_nodes = {9: 99, 30: None, 31: 31}
    ancestors_df = find_ancestors(
        make_df(
            cluster, "node bigint, parent bigint", (parents | terminal_nodes).items()
        )
    )
    assert collect_sorted_rows(ancestors_df) == sorted(
        (node, ancestor, distance)
        for node in parents | terminal_nodes
        for distance, ancestor in enumerate(traverse_path(node, parents))
    )


def test_connected_components_match_sequential_edge_merging(cluster):
    rng = random.Random(11)
    edges = [(node, node + 1, None) for node in range(150)]
    edges += [(200, leaf, None) for leaf in range(201, 300)]
    edges += [tuple(rng.sample(range(400, 700), 3)) for _ in range(60)]
    expected = []
    for edge in edges:
        nodes = set(edge) - {None}
        overlapping = [group for group in expected if group & nodes]
        expected = [group for group in expected if not group & nodes] + [
            nodes.union(*overlapping)
        ]

    edges_df = make_df(cluster, "a bigint, b bigint, c bigint", edges)
    actual = defaultdict(list)
    components_df = connected_components(
        edges_df.selectExpr("array_compact(array(a, b, c)) AS nodes")
    )
    for node, component in collect_sorted_rows(components_df):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))
