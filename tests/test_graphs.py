from collections import defaultdict

from lanebook.operators.graphs import (
    connected_components,
    resolve_chains,
    connected_components_from_edges,
)
from tests.support import collect_rows, table


def test_long_chain_and_high_degree_link_each_form_one_component(spark):
    chain = [(node, link) for node in range(200) for link in (node, node + 1)]
    shared_link = [(node, -1) for node in range(1000, 3000)]
    isolated = [(5000, 5000), (5000, 5000), (5001, None), (5002, None)]
    memberships_df = table(
        spark, "node int, link int", [*chain, *shared_link, *isolated]
    )
    components = defaultdict(list)
    for node, component in collect_rows(connected_components(memberships_df)):
        components[component].append(node)
    assert sorted(components.values()) == [[*range(200)], [*range(1000, 3000)]]
    assert all(component in nodes for component, nodes in components.items())


def test_empty_input_returns_no_components(spark):
    assert (
        collect_rows(connected_components(table(spark, "node int, link int", []))) == []
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(i, i + 1) for i in range(70)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 103), (103, 101), (200, 200)]
    resolved_df = resolve_chains(
        table(spark, "source int, target int", [*chain, *cycle_with_tail])
    )
    assert collect_rows(resolved_df) == [
        *((i, 70, 70 - i, False) for i in range(70)),
        *((source, None, None, True) for source, _ in cycle_with_tail),
    ]


def test_components_from_edges_handles_chains_stars_and_self_loops(spark):
    chain = [(node, node + 1) for node in range(100)]
    star = [(1000, node) for node in range(1001, 2000)]
    edges_df = table(spark, "a long, b long", [*chain, *star, *star, (5000, 5000)])
    components = defaultdict(list)
    for node, component in collect_rows(connected_components_from_edges(edges_df)):
        components[component].append(node)
    assert sorted(components.values()) == [[*range(101)], [*range(1000, 2000)]]
    assert all(component in nodes for component, nodes in components.items())
