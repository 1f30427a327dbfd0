import math
from itertools import pairwise, permutations
from random import Random

from tests.brute_force import pagerank_scores
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows
from tidemark.operators.graphs.components import connected_components
from tidemark.operators.graphs.pagerank import pagerank
from tidemark.operators.graphs.spreading import propagate_values
from tidemark.operators.graphs.triangles import triangle_products
from tidemark.operators.graphs.walks import find_best_routes, find_profitable_cycles
from tidemark.scratch import RollingCheckpoint

EDGE_SCHEMA = "graph int, source string, target string, multiplier double, label int"


def make_edges_df(spark, *edges):
    return make_df(
        spark, EDGE_SCHEMA, [(*edge, label) for label, edge in enumerate(edges)]
    )


def add_reverse_edges(*edges):
    return [
        *edges,
        *((graph, b, a, 1 / multiplier) for graph, a, b, multiplier in edges),
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [f"c{i:03}" for i in range(150)]
    edges = [(1, a, b, 1.0) for a, b in pairwise(chain)] + [(1, "z", "z", 1.0)]
    edges += [(2, leaf, "hub", 1.0) for leaf in chain[5:]] * 2
    expected = [(1, node, "c000", 150) for node in chain] + [(1, "z", "z", 1)]
    expected += [(2, node, "c005", 146) for node in [*chain[5:], "hub"]]
    actual = connected_components(make_edges_df(spark, *edges), ["graph"])
    assert_same_rows(actual, expected)


def test_pagerank_matches_reference(spark):
    graphs = {
        1: {("a", "b"): 2},
        2: {("hub", "a"): 1, ("hub", "b"): 5, ("b", "c"): 2, ("x", "y"): 1},
    }
    rows = [
        (graph, *endpoints, weight)
        for graph, edge_weights in graphs.items()
        for edge, weight in edge_weights.items()
        for endpoints in (edge, edge[::-1])
    ]
    edges_df = make_df(
        spark, "graph int, source string, target string, weight bigint", rows
    )
    actual = pagerank(edges_df, ["graph"], damping=0.4, tolerance=1e-11)
    expected = [
        (g, *row)
        for g, edge_weights in graphs.items()
        for row in pagerank_scores(edge_weights, 0.4)
    ]
    assert_same_rows(actual, expected)


def test_pagerank_does_not_broadcast_graph_data(spark, monkeypatch):
    plans, original_save = [], RollingCheckpoint.save

    def record_plan_and_save(checkpoint, df):
        plans.append(get_physical_plan(df))
        return original_save(checkpoint, df)

    monkeypatch.setattr(RollingCheckpoint, "save", record_plan_and_save)
    rows = [(1, "a", "b", 2), (1, "b", "a", 2)]
    edges_df = make_df(
        spark, "graph int, source string, target string, weight bigint", rows
    )
    actual = pagerank(edges_df, ["graph"])
    assert_same_rows(actual, [(1, "a", 1, 0.5), (1, "b", 1, 0.5)])
    assert plans
    assert not any("Broadcast" in plan for plan in [*plans, get_physical_plan(actual)])


def test_finds_each_triangle_once_per_direction(spark):
    rng = Random(7)
    nodes = ["hub", "é", "Z", *"abcdefg"]
    hub_edges = [(1, "hub", node, rng.random()) for node in nodes]
    edges = add_reverse_edges(
        *hub_edges, *((1, *rng.sample(nodes, 2), rng.random()) for _ in range(18))
    )
    max_multiplier = {
        (a, b): multiplier
        for _, a, b, multiplier in sorted(edges, key=lambda edge: edge[3])
    }
    expected = [
        (1, a, b, c, max_multiplier[a, b] * max_multiplier[b, c] * max_multiplier[c, a])
        for a, b, c in permutations(nodes, 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= max_multiplier.keys()
    ]
    assert_same_rows(
        triangle_products(make_edges_df(spark, *edges), ["graph"]), expected
    )


def test_values_propagate_along_shortest_paths(spark):
    edges = [
        (1, "s", "a", 2.0),
        (1, "s", "a", 8.0),
        (1, "a", "b", 3.0),
        (1, "b", "c", 0.5),
    ]
    edges_df = make_edges_df(
        spark, *add_reverse_edges(*edges, (1, "x", "y", 1.0), (2, "s", "a", 1.0))
    )
    edges_df = edges_df.selectExpr(
        "*", "if(graph = 1 AND source = 's', 10D, NULL) AS known"
    )
    expected = [
        (1, "s", 0, 10.0),
        (1, "a", 1, 40.0),
        (1, "b", 2, 120.0),
        (1, "c", 3, 60.0),
    ]
    expected += [(graph, node, None, None) for graph, node in zip((1, 1, 2, 2), "xysa")]
    assert_same_rows(propagate_values(edges_df, ["graph"]), expected)


def test_route_may_revisit_nodes_but_stops_at_destination(spark):
    edges = [
        (1, "a", "goal", 1.0),
        (1, "a", "b", 3.0),
        (1, "b", "a", 1.0),
        (1, "goal", "a", 99.0),
    ]
    actual = find_best_routes(make_edges_df(spark, *edges), ["graph"], "goal", 4)
    assert sorted(collect_rows(actual)) == [
        (1, "a", 3.0, [1, 2, 0]),
        (1, "b", 3.0, [2, 1, 2, 0]),
    ]


def test_finds_long_marginally_profitable_cycle(spark):
    def make_cycle(graph, last_multiplier):
        return [
            (graph, a, b, last_multiplier if b == "a" else 2.0)
            for a, b in pairwise("abcdefga")
        ]

    edges = [
        *make_cycle(1, (1 + 1e-9) / 64),
        *make_cycle(2, (1 - 1e-9) / 64),
        (1, "tail", "c", 50.0),
    ]
    edges.append((3, "a", "a", 1.5))
    cycles = sorted(
        collect_rows(find_profitable_cycles(make_edges_df(spark, *edges), ["graph"]))
    )
    assert [(graph, len(route)) for graph, _, route in cycles] == [(1, 7), (3, 1)]
    for _, start, route in cycles:
        assert edges[route[0]][1] == start == edges[route[-1]][2]
        assert math.prod(edges[label][3] for label in route) > 1
