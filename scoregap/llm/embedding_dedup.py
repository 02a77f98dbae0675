"""Exact near-duplicate detection for embeddings, using tiled comparison in principal-component order.

Unit vectors are rotated so that the leading dimensions account for most of their norm. Dot products are accumulated
a few dimensions at a time. The remaining dimensions contribute at most the product of the two suffix norms, so a
pair is pruned as soon as this upper bound falls below the threshold.

Exact duplicates are collapsed into one representative, weighted by their count. Each label's vectors are then
hash-partitioned into blocks, and each task compares two blocks tile by tile. It returns one row per vector, with its
link count and lowest reachable id, so pairs are never materialized, even for a very large near-duplicate cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoregap.llm.components import connected_components, find_component_roots
from scoregap.llm.hot_keys import aggregate_for_skew_join
from scoregap.llm.vectors import to_matrix, normalize_rows, filter_valid_vectors
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import StagedTable, stage

# Exceeds the rounding error of rotation and summation. Pairs this close to the threshold are checked unrotated.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TiledComparison:
    """Compares vectors in the basis `axes`, in tiles of `tile_rows` by `tile_rows` pairs, `step` dimensions at a time."""

    axes: np.ndarray
    threshold: float
    step: int
    tile_rows: int = 256

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of two rotated tiles that are still in a candidate pair after upper-bound pruning."""
        rows = np.arange(len(left))
        columns = np.arange(len(right))
        partial_dots = 0.0
        for start in range(0, len(self.axes), self.step):
            stop = start + self.step
            partial_dots = (
                partial_dots + left[rows, start:stop] @ right[columns, start:stop].T
            )
            suffix_norms = np.linalg.norm(left[rows, stop:], axis=1), np.linalg.norm(
                right[columns, stop:], axis=1
            )
            is_candidate = (
                partial_dots + np.outer(*suffix_norms) >= self.threshold - _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_dots = partial_dots[row_mask][:, column_mask]
            if not len(rows):
                break
        return rows, columns

    def compare(self, blocks: pa.Table) -> pa.Table:
        """Compare two blocks, or one with itself. Return each linked vector's link count and lowest reachable id."""
        blocks = blocks.sort_by([("block", "ascending"), ("vec_id", "ascending")])
        ids, block_ids, weights = (
            blocks[name].to_numpy() for name in ("vec_id", "block", "weight")
        )
        unit_vectors = normalize_rows(to_matrix(blocks["embedding"], len(self.axes)))
        rotated = unit_vectors @ self.axes
        sides = [np.flatnonzero(block_ids == block_ids[end]) for end in (0, -1)]
        tiles = (
            np.split(side, np.arange(self.tile_rows, len(side), self.tile_rows))
            for side in sides
        )
        sorted_ids, roots = np.unique(ids, return_inverse=True)
        link_counts = np.zeros(len(ids), np.int64)
        for left, right in (
            pair for pair in product(*tiles) if pair[0][0] <= pair[1][0]
        ):
            rows, columns = self.survivors(rotated[left], rotated[right])
            left, right = left[rows], right[columns]
            is_linked = (
                unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            ) & (left[:, None] < right)
            link_counts[left] += is_linked @ weights[right]
            link_counts[right] += weights[left] @ is_linked
            rows, columns = np.nonzero(
                is_linked & (roots[left][:, None] != roots[right])
            )
            if len(rows):
                roots = find_component_roots(
                    len(ids), roots[left[rows]], roots[right[columns]]
                )[roots]
        return pa.table(
            {"vec_id": ids, "n_links": link_counts, "reached": sorted_ids[roots]}
        ).filter(link_counts > 0)


def compute_principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return an orthonormal basis as columns, ordered by decreasing share of the unit vectors' total squared norm."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims, n_dims))
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"], n_dims))
            total += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": total.take(flat_indices)}
        )

    partial_moments = vectors.select("embedding").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    flat_indices, sums = partial_moments.groupBy("cell").sum("moment").toArrow().columns
    moment_matrix = np.zeros((n_dims, n_dims))
    moment_matrix.put(flat_indices.to_numpy(), sums.to_numpy())
    return np.ascontiguousarray(np.linalg.eigh(moment_matrix).eigenvectors[:, ::-1])


def _find_exact_duplicates(vectors: DataFrame) -> StagedTable:
    """Return each `vec_id` with a duplicated label and vector, with its group's lowest id (`original_id`) and size (`weight`)."""
    hash_exprs = {
        "digest": "xxhash64(1, label, embedding)",
        "check": "xxhash64(2, label, embedding)",
    }
    hashes = project(vectors, "vec_id", **hash_exprs)
    groups = aggregate_for_skew_join(
        hashes, [*hash_exprs], original_id="min(vec_id)", weight="count(*)"
    )
    return stage(
        hashes.join(groups.filter("weight > 1"), [*hash_exprs]).drop(*hash_exprs)
    )


def _with_original_ids(df: DataFrame, duplicates: StagedTable) -> DataFrame:
    joined = df.join(duplicates.for_join(), "vec_id", "left")
    return with_columns(
        joined,
        original_id="coalesce(original_id, vec_id)",
        weight="coalesce(weight, 1L)",
    )


def _compare_blocks(
    vectors: DataFrame, comparison: TiledComparison, block_rows: int
) -> DataFrame:
    """Hash-partition each label's vectors into blocks and run `comparison` on every pair of those blocks."""
    block_counts = stage(
        aggregate(vectors, ["label"], blocks=f"ceil(count(*) / {block_rows})")
    )
    bucketed = with_columns(
        vectors.join(block_counts.for_join(), "label"),
        block="pmod(xxhash64(vec_id), blocks)",
    )
    replicated = with_columns(bucketed, partner="explode(sequence(0, blocks - 1))")
    block_pairs = with_columns(
        replicated, low="least(block, partner)", high="greatest(block, partner)"
    ).drop("blocks", "partner")
    schema = "vec_id long, n_links long, reached long"
    return block_pairs.groupBy("label", "low", "high").applyInArrow(
        lambda blocks: comparison.compare(blocks), schema
    )


def cluster_duplicate_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = 8192
) -> DataFrame:
    """Link vectors with the same `label` whose double-precision cosine similarity is at least `threshold`.

    Returns one row per `vec_id` with `n_links`, `component_id` (the lowest id in its connected component) and `kept`
    (whether the vector has that id). A vector has no links if its label or id is null, or if it is null, empty, zero
    or contains a null or non-finite value. Exact duplicates, identified by a 128-bit hash, are always linked.
    Shorter vectors are zero-padded, and duplicate rows count once. Other columns are ignored. Empty input returns an
    empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    valid_vectors = (
        filter_valid_vectors(embeddings, "label")
        .filter("label IS NOT NULL")
        .dropDuplicates(["vec_id"])
    )
    vectors = stage(valid_vectors, width="coalesce(max(size(embedding)), 1)")
    n_dims = vectors.measures["width"]
    duplicates = _find_exact_duplicates(vectors.frame)
    originals = (
        _with_original_ids(vectors.frame, duplicates)
        .filter("vec_id = original_id")
        .drop("original_id")
    )
    comparison = TiledComparison(
        compute_principal_axes(originals, n_dims), threshold, step=max(n_dims // 8, 16)
    )
    matches = stage(
        _compare_blocks(originals, comparison, block_rows)
    ).frame.withColumnRenamed("vec_id", "node")
    vectors.release()

    components = connected_components(matches.select("node", "reached"))
    linked_nodes = stage(
        aggregate(matches, ["node"], n_links="sum(n_links)").join(
            components, "node", "left"
        )
    )
    ids = project(embeddings, vec_id="bigint(vec_id)").distinct()
    members = _with_original_ids(ids, duplicates).withColumnRenamed(
        "original_id", "node"
    )
    return project(
        members.join(linked_nodes.for_join(), "node", "left"),
        "vec_id",
        n_links="coalesce(n_links, 0L) + weight - 1",
        component_id="coalesce(component_id, node)",
        kept="vec_id <=> coalesce(component_id, node)",
    )
