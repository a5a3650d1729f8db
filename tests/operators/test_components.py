from collections import defaultdict
from itertools import pairwise

from patronage.operators.components import connected_components


def test_finds_chain_star_and_cycle_components(frame):
    chain = [f"c{n * 37 % 101}" for n in range(101)]
    star = [f"s{n}" for n in range(50)]
    cycle = ["", " ", "\U0001f600"]
    edges = [
        *pairwise(chain),
        *((leaf, star[7]) for leaf in star),
        *pairwise(cycle * 3),
        ("loop", "loop"),
        ("x", None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        frame("a string, b string", *edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, cycle))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_no_edges(frame):
    assert connected_components(frame("a long, b long")).collect() == []
