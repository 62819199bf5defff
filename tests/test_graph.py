"""Test the graph algorithms against Python reference implementations on random, deep and skewed graphs."""

import random
import threading
from collections import defaultdict
from unittest.mock import patch

import pytest

from tests.ahead import prefetch_results
from tests.checks import rows
from tests.exports import make_issue, make_issue_rows
from worktally.operators import graph
from worktally.plans.dependencies import blocker_impact
from worktally.scratch import restage, stage


def make_chain_edges(prefix: str, length: int) -> set[tuple[str, str]]:
    return {(f"{prefix}{n:03d}", f"{prefix}{n + 1:03d}") for n in range(length)}


def make_cycle_edges(prefix: str, size: int) -> set[tuple[str, str]]:
    return make_chain_edges(prefix, size - 1) | {
        (f"{prefix}{size - 1:03d}", f"{prefix}000")
    }


def tangle() -> set[tuple[str, str]]:
    """Build a graph with sparse random edges, a dense DAG, a high-degree hub, linked cycles and self-loops."""
    rng = random.Random(5)
    edges = {(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(100)}
    edges |= {
        (f"d{a:02d}", f"d{b:02d}")
        for a in range(36)
        for b in range(36)
        if a // 12 + 1 == b // 12
    }
    edges |= {(f"s{n}", "hub") for n in range(60)} | {
        ("hub", f"s{n}") for n in range(0, 60, 2)
    }
    for n in range(5):
        edges |= make_cycle_edges(f"q{n}-", 3) | {
            (f"q{n}-000", f"between{n}"),
            (f"between{n}", f"q{n + 1}-001"),
        }
    return edges | {
        ("loop", "loop"),
        ("into loop", "loop"),
        ("q1-002", "q1-002"),
        ("between2", "between2"),
    }


def deep() -> set[tuple[str, str]]:
    """Build a long chain, a long cycle and a layered DAG where each node depends on both nodes of the next layer."""
    layered_edges = {
        (f"l{a}{n:03d}", f"l{b}{n + 1:03d}")
        for n in range(100)
        for a in "ab"
        for b in "ab"
    }
    return make_chain_edges("c", 200) | make_cycle_edges("o", 150) | layered_edges


def compute_hop_distances(edges: set[tuple[str, str]]) -> dict[str, dict[str, int]]:
    """Return the BFS distance from each node to every node reachable in one or more hops."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        distances[start], frontier, hops = {}, {start}, 0
        while frontier:
            hops += 1
            frontier = {
                dst for node in frontier for dst in successors[node]
            } - distances[start].keys()
            distances[start] |= dict.fromkeys(frontier, hops)
    return distances


def compute_shortest_paths(edges: set[tuple[str, str]]) -> list[tuple[str, str, int]]:
    return sorted(
        (src, dst, hops)
        for src, reachable in compute_hop_distances(edges).items()
        for dst, hops in reachable.items()
        if src != dst
    )


def shortest_paths(table, edges):
    return rows(graph.shortest_paths(table)), compute_shortest_paths(edges)


def shortest_paths_from_some_sources(table, edges):
    sources = {"c000", "c150", "o007", "la000", "s1", "q0-000", "r1", "r2", "absent"}
    sources_df = table.sparkSession.createDataFrame(
        [(node,) for node in sources], "src string"
    )
    return rows(graph.shortest_paths(table, sources_df)), [
        path for path in compute_shortest_paths(edges) if path[0] in sources
    ]


def connected_components(table, edges):
    undirected_edges = {
        edge for src, dst in edges if src != dst for edge in ((src, dst), (dst, src))
    }
    expected = sorted(
        (node, min(reachable))
        for node, reachable in compute_hop_distances(undirected_edges).items()
    )
    return rows(graph.connected_components(table)), expected


def cyclic_groups(table, edges):
    distances = compute_hop_distances(edges)
    expected = {
        frozenset(other for other in distances[node] if node in distances[other])
        for node in distances
    } - {frozenset()}
    components = defaultdict(list)
    for node, component_id in rows(graph.find_cyclic_components(table)):
        components[component_id].append(node)
    return sorted(components.values()), sorted(map(sorted, expected))


def longest_chains(table, edges):
    rng = random.Random(1)
    distances = compute_hop_distances(edges)
    weighted_edges = [(src, dst, 1, rng.randint(-5, 20)) for src, dst in sorted(edges)]
    weighted_edges += [
        (node, None, 0, rng.randint(-5, 20))
        for node in sorted(distances)
        if not distances[node] or rng.random() < 0.2
    ]
    solvable_nodes = [
        node
        for node in distances
        if not any(other in distances[other] for other in distances[node])
    ]
    path_lengths = {None: (0, 0)}
    for node in sorted(solvable_nodes, key=lambda name: len(distances[name])):
        candidates = [
            (path_lengths[blocker][0] + a, path_lengths[blocker][1] + b)
            for src, blocker, a, b in weighted_edges
            if src == node
        ]
        path_lengths[node] = tuple(map(max, zip(*candidates)))

    weighted_edges_df = table.sparkSession.createDataFrame(
        weighted_edges, "node string, blocker string, a int, b int"
    )
    return rows(graph.longest_paths(weighted_edges_df, ["a", "b"])), [
        (node, *path_lengths[node]) for node in sorted(solvable_nodes)
    ]


class PassCounter(threading.local):
    passes = 0


@pytest.fixture(scope="module")
def outcome_of(request, spark):
    """Provide a lookup of the actual result, reference result and pass count by algorithm and graph shape."""
    counter = PassCounter()

    def stage_and_count_pass(df):
        counter.passes += 1
        return stage(df)

    def restage_and_count_pass(previous_df, df):
        counter.passes += 1
        return restage(previous_df, df)

    def run(algorithm, shape):
        counter.passes, edges = 0, shape()
        actual, expected = algorithm(
            spark.createDataFrame(sorted(edges), "src string, dst string").coalesce(1),
            edges,
        )
        return actual, expected, counter.passes

    with patch.object(graph, "stage", stage_and_count_pass), patch.object(
        graph, "restage", restage_and_count_pass
    ):
        yield from prefetch_results(request, run)


@pytest.mark.parametrize("shape", [tangle, deep])
@pytest.mark.parametrize(
    "algorithm",
    [
        shortest_paths,
        shortest_paths_from_some_sources,
        connected_components,
        cyclic_groups,
        longest_chains,
    ],
)
def test_algorithm_matches_reference_within_pass_limit(outcome_of, algorithm, shape):
    actual, expected, passes = outcome_of(algorithm=algorithm, shape=shape)
    assert actual == expected
    assert passes < 30


@pytest.fixture
def staged_sizes(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame staged by the graph algorithms."""
    row_counts = []

    def track_row_counts(write_fn):
        def write_and_count(*dfs):
            staged_df = write_fn(*dfs)
            row_counts.append(staged_df.count())
            return staged_df

        return write_and_count

    monkeypatch.setattr(graph, "stage", track_row_counts(stage))
    monkeypatch.setattr(graph, "restage", track_row_counts(restage))
    return row_counts


def test_shortest_paths_skips_pairs_unreachable_from_sources(spark, staged_sizes):
    hub_edges = {
        edge for n in range(1000) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    }
    edges_df = spark.createDataFrame(
        sorted(make_chain_edges("c", 30) | hub_edges), "src string, dst string"
    )
    paths_df = graph.shortest_paths(
        edges_df, spark.createDataFrame([("c000",)], "src string")
    )
    assert rows(paths_df) == [("c000", f"c{n:03d}", n) for n in range(1, 31)]
    assert max(staged_sizes) == 2030


def test_upstream_totals_count_each_node_once_in_trees_cycles_and_diamonds(spark):
    rng = random.Random(7)
    in_tree = {
        (f"in{n}", f"in{rng.randrange(max(n - 3, 0), n)}") for n in range(1, 25)
    } | {("in0", "q0-000")}
    out_tree = {
        (f"out{rng.randrange(max(n - 3, 0), n)}", f"out{n}") for n in range(1, 25)
    } | {("d30", "out0")}
    edges = (
        tangle()
        | in_tree
        | out_tree
        | make_cycle_edges("o", 8)
        | make_chain_edges("t", 9)
        | {("t009", "o003"), ("side", "out7")}
    )
    distances = {
        node: reachable | {node: 0}
        for node, reachable in compute_hop_distances(edges).items()
    }
    expected = defaultdict(list)
    for node, reachable in distances.items():
        for dst, hops in reachable.items():
            expected[dst, node[0]].append(hops)

    edges_df = spark.createDataFrame(sorted(edges), "src string, dst string").coalesce(
        1
    )
    values_df = spark.createDataFrame(
        [(node, node[0], 1) for node in distances],
        "node string, kind string, nodes long",
    )
    totals_df = graph.upstream_totals(
        edges_df, values_df.coalesce(1), "kind", ["nodes"]
    )
    assert rows(totals_df) == sorted(
        (*key, len(hops), max(hops)) for key, hops in expected.items()
    )


def test_blocker_impact_avoids_materializing_node_pairs_for_deep_trees(
    spark, export, staged_sizes
):
    """Two 100-issue chains converge on A-0, which depends on two more 100-issue chains."""
    dependents = [
        make_issue(f"A-{n}", remaining=3600, waits_on=[f"A-{max(n - 2, 0)}"])
        for n in range(1, 201)
    ]
    blockers = [make_issue(f"A-{n}", waits_on=[f"A-{n + 2}"]) for n in range(201, 401)]
    export_dir = export(
        issues=make_issue_rows(
            make_issue("A-0", waits_on=["A-201", "A-202"]), *dependents, *blockers
        )
    )
    impact = {
        key: tuple(metrics) for key, *metrics in rows(blocker_impact(spark, export_dir))
    }
    assert (impact["A-0"], impact["A-400"]) == (
        (2, 200, 1, 200.0, 100),
        (1, 300, 1, 200.0, 200),
    )
    assert max(staged_sizes) == 401
