"""Test connected components against a pure-Python label propagation."""

import random

from scoregap import limits
from scoregap.llm.components import connected_components
from tests.comparing import collect_rows
from tests.llm.corpora import find_connected_components, table


def test_handles_paths_hubs_and_duplicate_edges_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            limits.MAX_BROADCAST_ROWS.name: 0,
        }
    )
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, spoke) for spoke in range(500, 700)),
        (7000, 7000),
        (2**62, 800),
    ] * 2
    rng.shuffle(edges)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_rows(
        connected_components(table(spark, edges, "one long, other long", partitions=8))
    )
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_no_edges(spark):
    assert connected_components(table(spark, [], "one long, other long")).count() == 0
