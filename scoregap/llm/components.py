"""Distributed connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoregap.llm.hot_keys import aggregate_for_skew_join
from scoregap.operators.frames import aggregate, project
from scoregap.operators.staging import stage

# Approximate maximum number of edges a task contracts at a time.
_EDGE_BATCH_SIZE = 1_000_000

_LINK_SCHEMA = "node long, parent long"


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node `0 .. n_nodes - 1` of an in-memory graph to the lowest node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, codes = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(codes, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with an edge from each node to the lowest node in its local component."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _is_star_forest(links: DataFrame) -> bool:
    """Check that no node has two parents, or both a parent and a child."""
    node_roots = links.selectExpr(
        "stack(2, node, parent, parent, parent) AS (id, root)"
    )
    return (
        not aggregate(node_roots, ["id"], torn="min(root) < max(root)")
        .filter("torn")
        .count()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component_id`, the lowest node (root) of its component.

    `edges` must have two non-null integer columns. Direction, duplicates and self-loops are ignored. Each iteration
    contracts edges within partitions, attaches every node to its lowest neighbour, and moves all edges one step
    towards the roots (path halving). Neighbours are only aggregated or joined, so no task collects a whole component.
    """
    links = stage(edges.mapInArrow(_contract_edges, _LINK_SCHEMA))
    while not _is_star_forest(links.frame):
        min_parents = links.for_join(
            aggregate_for_skew_join(links.frame, ["node"], lowest="min(parent)")
        )
        joined = links.frame.join(
            project(min_parents, parent="node", above="lowest"), "parent", "left"
        ).join(min_parents, "node")
        relinked = project(
            joined,
            node="if(parent = lowest, node, lowest)",
            parent="coalesce(above, parent)",
        )
        previous = links
        links = stage(
            relinked.hint("rebalance", "node").mapInArrow(_contract_edges, _LINK_SCHEMA)
        )
        previous.release()
    components = aggregate_for_skew_join(
        links.frame, ["node"], component_id="min(parent)"
    ).select("node", "component_id")
    return links.for_join(components)
