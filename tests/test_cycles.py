"""Loops of directed graphs, against reachability worked out node by node."""

from __future__ import annotations

import random

import pytest

from lexrel.operators.cycles import loop_groups


def by_reachability(edges: list[tuple[int, int]]) -> set[tuple[int, int, int]]:
    ways: dict[int, set[int]] = {}
    for source, destination in edges:
        ways.setdefault(source, set()).add(destination)

    def reached(node: int) -> set[int]:
        found, todo = set(), [node]
        while todo:
            new = ways.get(todo.pop(), set()) - found
            found |= new
            todo += new
        return found

    reach = {node: reached(node) for node in ways}
    groups = {n: {m for m in reach[n] if n in reach.get(m, ())} for n in reach if n in reach[n]}
    return {(n, min(group), len(group)) for n, group in groups.items()}


def found(spark, edges) -> set[tuple[int, int, int]]:
    rows = loop_groups(spark.createDataFrame(edges, "source bigint, destination bigint")).collect()
    assert len(rows) == len({r.node_id for r in rows})
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("nodes,edges", [(30, 35), (60, 75), (12, 40)])
def test_loops_of_random_graphs(spark, nodes, edges):
    draw = random.Random(nodes)
    graph = [(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(edges)]
    graph += graph[:5]
    assert found(spark, graph) == by_reachability(graph)
    assert found(spark, [(b, a) for a, b in graph]) == by_reachability(graph)


def test_long_loop_chains_and_single_nodes(spark):
    order = random.Random(2).sample(range(100, 400), 300)
    loop = list(zip(order, order[1:] + order[:1]))
    chain = [(i, i + 1) for i in range(1000, 1050)] + [(1050, order[0]), (order[5], 2000)]
    graph = loop + chain + [(3000, 3000), (order[0], order[0]), (None, 5), (5, None)]
    expected = {(node, 100 if 100 in order else min(order), 300) for node in order} | {(3000, 3000, 1)}
    assert found(spark, graph) == expected


def test_without_loops(spark):
    assert found(spark, []) == set() and found(spark, [(1, 2), (2, 3), (1, 3)]) == set()
