"""Test connected components and hierarchy operators against brute-force graph traversal."""

import random
from collections import Counter, defaultdict

import pytest

from staffweave.operators.components import connected_components
from staffweave.operators.hierarchy import Hierarchy
from tests.support import assert_same_rows, table


@pytest.mark.parametrize(
    "edges_per_task", [100_000, 120], ids=["one pass", "several passes"]
)
def test_components_of_chains_stars_and_random_edges(spark, edges_per_task):
    rng = random.Random(3)
    nodes = [f"n{i}é" for i in range(900)]
    rng.shuffle(nodes)
    edges = list(zip(nodes[:400], nodes[1:400])) + [
        (nodes[400], leaf) for leaf in nodes[401:700]
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(120)] + [
        ("alone", "alone")
    ] * 2

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        table(spark, "a string, b string", [*edges, ("loose", None)]), edges_per_task
    )
    assert_same_rows(
        result_df.collect(),
        [(node, min(members)) for node, members in components.items()],
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(table(spark, "a long, b long", [])).collect() == []


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Build a parent map with cycles of varied length, deep chains (one orphaned), random trees and isolated nodes."""
    rng = random.Random(4)
    unused_ids = rng.sample(range(1_000), 1_000)
    parent_by_node = {}
    for length in (1, 2, 3, 4, 8, 13, 37):
        cycle = [unused_ids.pop() for _ in range(length)]
        parent_by_node.update(zip(cycle, cycle[1:] + cycle[:1]))
    for chain_parent in (None, -1, cycle[5]):
        chain = [unused_ids.pop() for _ in range(70)]
        parent_by_node.update(zip(chain, [chain_parent, *chain]))
    for _ in range(300):
        parent_by_node[unused_ids.pop()] = rng.choice(list(parent_by_node))
    self_loop_node = unused_ids.pop()
    return {
        **parent_by_node,
        unused_ids.pop(): None,
        unused_ids.pop(): -2,
        self_loop_node: self_loop_node,
    }


@pytest.fixture(scope="module")
def hierarchy(spark, parents) -> Hierarchy:
    rows = [(node, parent, pay_of(node)) for node, parent in parents.items()]
    return Hierarchy(table(spark, "node int, parent int, pay double", rows))


def pay_of(node: int) -> float | None:
    return node * 1.5 if node % 7 else None


def get_ancestor_path(node: int, parents: dict) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_hierarchy_resolves_roots_depths_and_cycles(hierarchy, parents):
    expected = []
    for node in parents:
        path = get_ancestor_path(node, parents)
        next_parent = parents[path[-1]]
        if next_parent in path:
            expected.append(
                (node, min(path[path.index(next_parent) :]), None, next_parent == node)
            )
        else:
            expected.append((node, path[-1], len(path) - 1, False))
    assert_same_rows(
        hierarchy.tops().select("node", "top", "depth", "in_cycle").collect(), expected
    )


def test_hierarchy_aggregates_descendants(hierarchy, parents):
    descendant_depths = defaultdict(dict)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_path(node, parents)[1:], 1):
            descendant_depths[ancestor][node] = depth
    expected = [
        (
            node,
            Counter(depths.values())[1],
            len(depths),
            max(depths.values()),
            sum(filter(None, map(pay_of, depths)), 0.0),
        )
        for node, depths in descendant_depths.items()
    ]
    assert_same_rows(hierarchy.totals_below("pay").collect(), expected)
