"""Test the graph operators against plain Python reference implementations."""

import random

import pytest

from landfall.operators.graphs import (
    connected_components,
    follow_links,
    resolve_pointers,
)
from landfall.storage import create_small_df
from tests.helpers import rows

LINKS_SCHEMA = "chain int, node string, successor string"


def walk_chain(successors, max_steps):
    path = []
    node = ""
    while node in successors and node not in path and len(path) != max_steps:
        path.append(node)
        node = successors[node]
    step_by_node = {node: step for step, node in enumerate(path)}
    return [
        (step, node, step_by_node.get(successors[node]))
        for step, node in enumerate(path)
    ]


@pytest.mark.parametrize("large_group", [4, 1000], ids=["by_joins", "within_a_row"])
@pytest.mark.parametrize("max_steps", [None, 1, 3])
def test_follow_links_handles_cycles_dead_ends_and_unreachable_nodes(
    spark, max_steps, large_group
):
    rng = random.Random(5)
    chains = {0: {"": "0", **{str(i): str(i + 1) for i in range(15)}, "15": "7"}}
    for chain in range(1, 80):
        nodes = rng.sample(["", *"abcdefg"], rng.randint(1, 8))
        chains[chain] = {
            node: rng.choice([*nodes, *nodes, "missing", None]) for node in nodes
        }
    links_df = create_small_df(
        spark,
        [(chain, *link) for chain in chains for link in chains[chain].items()],
        LINKS_SCHEMA,
    )
    result_df = follow_links(links_df, ["chain"], max_steps, large_group)
    assert rows(result_df, "chain", "step", "node", "next_step") == [
        (chain, *step)
        for chain, successors in chains.items()
        for step in walk_chain(successors, max_steps)
    ]


def test_follow_links_handles_chains_around_large_group_threshold(spark):
    links = [
        (n, str(step or ""), str(step + 1))
        for n in (999, 1000, 1300)
        for step in range(n)
    ]
    result_df = follow_links(create_small_df(spark, links, LINKS_SCHEMA), ["chain"])
    assert rows(result_df, "chain", "step", "node") == [
        (n, int(node or 0), node) for n, node, _ in links
    ]


def test_resolve_pointers_returns_root_or_null_for_cycles(spark):
    rng = random.Random(6)
    pointers = {node: rng.randrange(130) for node in range(120)} | {
        500: 500,
        501: 500,
        502: 503,
        503: 502,
    }
    pointers |= {node: node + 1 for node in range(200, 270)} | {
        node: 200 for node in range(300, 400)
    }

    def find_root(node):
        for hops in range(1, len(pointers) + 1):
            node = pointers[node]
            if node not in pointers:
                return node, hops
        return None, None

    result_df = resolve_pointers(
        create_small_df(spark, list(pointers.items()), "node int, target int")
    )
    assert rows(result_df) == [(node, *find_root(node)) for node in sorted(pointers)]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, node) for node in range(200, 299)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        create_small_df(spark, edges, "one int, other int")
    )
    assert rows(result_df) == [
        (node, min(members))
        for node, members in sorted(components.items())
        if node != min(members)
    ]
