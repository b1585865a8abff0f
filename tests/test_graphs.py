"""Compare chain, cycle and connected-component results with a naive graph traversal."""

import random

from earnmark.operators import graphs
from earnmark.reports.ownership import resolve_final_operators
from tests.support import to_multiset, make_df


def test_resolves_final_operators_through_long_chains_and_cycles(spark):
    rng = random.Random(8)
    names = [f"n{number}" for number in rng.sample(range(10**6), 700)]
    chain = names[:200]
    cycle = names[200:290]
    tail = names[290:400]
    rest = names[400:]
    edges = {
        **dict(zip(chain, chain[1:])),
        **dict(zip(cycle, cycle[1:] + cycle[:1])),
        **dict(zip(tail, tail[1:] + cycle[:1])),
        **{name: rng.choice(rest) for name in rest},
        **{"self": "self", "to self": "self", "ping": "pong", "pong": "ping"},
    }
    expected = []
    for name in edges.keys() - {
        name for name, target in edges.items() if name == target
    }:
        path = [name]
        while (next_node := edges.get(path[-1], path[-1])) not in path:
            path.append(next_node)
        terminal_cycle = path[path.index(next_node) :]
        expected.append(
            (
                name,
                min(terminal_cycle),
                path.index(min(terminal_cycle)),
                len(terminal_cycle) > 1,
            )
        )
    mapping_df = make_df(spark, "variants string, std_operator string", edges.items())
    assert to_multiset(resolve_final_operators(mapping_df)) == to_multiset(expected)


def test_connected_components_converge_quickly_on_long_paths(spark, monkeypatch):
    rng = random.Random(9)
    shuffled = [f"a{number:04}" for number in rng.sample(range(1000), 300)]
    ascending, star = ([f"{letter}{n:04}" for n in range(300)] for letter in "bc")
    edges = [*zip(shuffled, shuffled[1:]), *zip(ascending, ascending[1:])]
    edges += [(star[-1], name) for name in star]
    components = [shuffled, ascending, star, ["alone"]]
    nodes_df = make_df(
        spark, "name string", [(name,) for nodes in components for name in nodes]
    )

    checkpoint_calls = []
    checkpoint = graphs.checkpoint
    monkeypatch.setattr(
        graphs, "checkpoint", lambda df: checkpoint_calls.append(1) or checkpoint(df)
    )
    labels_df = graphs.connected_components(
        nodes_df, make_df(spark, "one string, other string", edges)
    )
    assert to_multiset(labels_df) == to_multiset(
        (name, min(nodes)) for nodes in components for name in nodes
    )
    assert len(checkpoint_calls) < 30
