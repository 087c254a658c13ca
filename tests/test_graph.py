"""Test the graph algorithms against breadth-first search reference implementations."""

import functools
import itertools
import math
import random

import pytest

from tablewarden.operators import graph
from tablewarden.operators.relational import union_all
from tablewarden.sources import scratch
from tests.support import make_df, normalize_rows


def generate_random_edges(
    seed: int, num_nodes: int, num_edges: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "none": [],
    "loop": [(1, 1)],
    "chain": list(itertools.pairwise(range(65))),
    "ring with a tail": [*itertools.pairwise(range(60)), (40, 0)],
    "two-way star": [(0, n) for n in range(1, 40)] + [(n, 0) for n in range(1, 60)],
    "sparse": generate_random_edges(1, 90, 115),
    "layered": [(min(edge), max(edge)) for edge in generate_random_edges(2, 30, 150)],
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return [(f"n{child}", f"n{parent}") for child, parent in GRAPHS[request.param]]


def create_graph_dataframes(spark, edges):
    nodes = sorted({"alone", *itertools.chain(*edges)})
    return (
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(spark, "child string, parent string", edges),
    )


def distances(edges) -> dict[str, dict[str, int]]:
    hops_by_source = {}
    for source in {"alone", *itertools.chain(*edges)}:
        hops = hops_by_source[source] = {source: 0}
        queue = [source]
        for node in queue:
            for parent in {p for c, p in edges if c == node} - hops.keys():
                hops[parent] = hops[node] + 1
                queue.append(parent)
    return hops_by_source


def find_strongly_connected_components(edges) -> dict[str, set[str]]:
    reachable = distances(edges)
    return {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }


def compute_longest_path_lengths(edges):
    @functools.cache
    def get_depth(node: str) -> int:
        return max((1 + get_depth(p) for c, p in edges if c == node != p), default=0)

    return get_depth


def test_shortest_paths(spark, edges):
    expected = [
        (a, b, n) for a, hops in distances(edges).items() for b, n in hops.items() if n
    ]
    assert normalize_rows(
        graph.shortest_paths(create_graph_dataframes(spark, edges)[1])
    ) == normalize_rows(expected)


def test_connected_components(spark, edges):
    undirected_distances = distances(edges + [edge[::-1] for edge in edges])
    expected = [
        (node, min(reachable)) for node, reachable in undirected_distances.items()
    ]
    assert normalize_rows(
        graph.connected_components(*create_graph_dataframes(spark, edges))
    ) == normalize_rows(expected)


def test_topological_levels(spark, edges):
    components = find_strongly_connected_components(edges)
    get_level = compute_longest_path_lengths(
        [(min(components[c]), min(components[p])) for c, p in edges]
    )
    expected = [
        (
            node,
            min(component),
            len(component) > 1 or (node, node) in edges,
            get_level(min(component)),
        )
        for node, component in components.items()
    ]
    assert normalize_rows(
        graph.compute_topological_levels(*create_graph_dataframes(spark, edges))
    ) == normalize_rows(expected)


def test_ancestor_and_descendant_counts(spark, edges):
    reachable = distances(edges)
    components = find_strongly_connected_components(edges)
    expected = [
        (
            node,
            len(ancestors) - 1,
            sum(node in other_ancestors for other_ancestors in reachable.values()) - 1,
            ancestors.keys() == components[node],
        )
        for node, ancestors in reachable.items()
    ]
    assert normalize_rows(
        graph.count_ancestors_and_descendants(*create_graph_dataframes(spark, edges))
    ) == normalize_rows(expected)


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames that the graph algorithms materialize."""
    materialized_dfs = []
    original_materialize = scratch.materialize

    def materialize_and_record(df):
        materialized_dfs.append(materialized_df := original_materialize(df))
        return materialized_df

    for module in (graph, scratch):
        monkeypatch.setattr(module, "materialize", materialize_and_record)
    return materialized_dfs


@pytest.mark.parametrize("order", ["rising", "falling", "shuffled"])
@pytest.mark.parametrize("shape", ["ring", "mutual chain"])
def test_long_cycles_converge_in_logarithmic_iterations(spark, written, shape, order):
    nodes = [f"n{number:03d}" for number in range(256)]
    if order != "rising":
        nodes = (
            nodes[::-1]
            if order == "falling"
            else random.Random(1).sample(nodes, len(nodes))
        )
    chain_edges = list(itertools.pairwise(nodes))
    back_edges = (
        [(nodes[-1], nodes[0])]
        if shape == "ring"
        else [edge[::-1] for edge in chain_edges]
    )
    actual = dict(
        graph.strongly_connected_components(
            *create_graph_dataframes(spark, chain_edges + back_edges)
        ).collect()
    )
    assert actual == {"alone": "alone"} | dict.fromkeys(nodes, "n000")
    doubling_passes = sum("far" in df.columns for df in written)
    assert doubling_passes <= (math.log2(len(nodes)) + 2 if shape == "ring" else 0)
    assert len(written) <= 5 * math.log2(len(nodes))


def test_deep_tree_counts_do_not_materialize_transitive_closure(spark, written):
    chain_edges = list(itertools.pairwise(range(500)))
    edges = [
        (f"n{a}", f"n{b}") for a, b in chain_edges + [(1000 + n, n) for n in range(500)]
    ]
    actual = {
        row[0]: row[1:]
        for row in graph.count_ancestors_and_descendants(
            *create_graph_dataframes(spark, edges)
        ).collect()
    }
    assert (actual["n0"], actual["n499"]) == ((499, 1, False), (0, 999, True))
    assert union_all(df.select() for df in written).count() < 60 * len(edges)


def test_depths_are_correct_when_path_doubling_exceeds_budget(spark, monkeypatch):
    monkeypatch.setattr(graph, "_STRIDES_PER_EDGE", 2)
    monkeypatch.setattr(graph, "_STRIDES_ANYWAY", 0)
    edges = [
        (f"n{child}", f"n{parent}")
        for child, parent in GRAPHS["layered"]
        if child != parent
    ]
    get_depth = compute_longest_path_lengths(edges)
    expected = {(child, get_depth(child)) for child, _ in edges}
    assert normalize_rows(
        graph.compute_depths(create_graph_dataframes(spark, edges)[1])
    ) == normalize_rows(expected)
