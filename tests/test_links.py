from collections import defaultdict
from random import Random

import pytest

from ordermill.operators.components import connected_components
from tests.support import create_df


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    components = set()
    for edge in edges:
        if None not in edge and edge[0] != edge[1]:
            overlapping = {
                component for component in components if component & set(edge)
            }
            components = components - overlapping | {
                frozenset(edge).union(*overlapping)
            }
    return components


def generate_edge_case_links() -> list[tuple]:
    """Return edges for a long path in ID order, a star and a sparse random graph, plus self-loop and null edges."""
    rng = Random(5)
    path_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(-1, node) for node in range(1_000, 1_300)]
    sparse_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    return (
        path_edges
        + star_edges
        + star_edges
        + sparse_edges
        + [(2**63 - 1, -(2**63)), (5_000, 5_000), (5_001, None)]
    )


@pytest.mark.parametrize("links_in_memory", [50, 1_000_000])
def test_connected_components_match_brute_force(
    spark, as_if_large, configure, links_in_memory
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    edges = generate_edge_case_links()
    components_df = connected_components(
        create_df(spark, "node long, other long", edges), links_in_memory
    )
    nodes_by_root = defaultdict(list)
    for row in components_df.collect():
        nodes_by_root[row.root].append(row.node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, brute_force_components(edges))
    )
