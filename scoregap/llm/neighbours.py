"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Centroids are fitted to a bounded sample and held in memory as a graph. Each vector is assigned to the list of its
nearest centroid, and boundary vectors are replicated to several lists. A query traverses the graph and probes the
lists whose centroids are within a given distance ratio of the nearest. That ratio is tuned by measuring recall
against brute-force search.

Lists with adjacent ids are close in vector space and are stored together as a bundle. A query or boundary vector is
shuffled once per bundle, along with its list ids in that bundle, rather than once per list.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scoregap.llm.batches import to_list_array, chunk_by_size, mark_run_starts
from scoregap.llm.centroids import CentroidGraph, fit_balanced_centroids
from scoregap.llm.shard_search import HITS_SCHEMA, search_top_k
from scoregap.llm.vectors import to_matrix, normalize_rows, filter_valid_vectors
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import StagedTable, stage


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. `max_sample_rows` and `max_lists` bound memory usage; every row is still indexed.

    A bundle that exceeds `shard_rows`, for example due to duplicates, is split, and a query reads all its shards.
    """

    list_rows: int = 256
    max_lists: int = 16_384
    max_sample_rows: int = 100_000
    max_copies: int = 4
    boundary_ratio: float = 1.05
    shard_rows: int = 8_192
    seed: int = 0


@dataclass(frozen=True)
class _Router:
    """Routes vectors and queries to posting lists.

    Each vector is augmented with an extra dimension so that its norm equals `radius`. The vectors nearest to a
    normalized query are then those with the largest inner product.
    """

    graph: CentroidGraph | None
    width: int
    radius: float
    settings: IndexConfig
    bundle_lists: int = 1

    def lift(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = to_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        ).astype(np.float32)

    def directions(self, queries: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return normalize_rows(to_matrix(queries, self.width + 1)).astype(np.float32)

    def homes(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.graph.homes(
            self.lift(vectors), self.settings.boundary_ratio, self.settings.max_copies
        )

    def probes(self, queries: pa.Array | pa.ChunkedArray, ratio: float) -> np.ndarray:
        return self.graph.near(
            self.graph.search(self.directions(queries), ratio), ratio
        )

    def bundles(
        self, assign_lists: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ) -> Column:
        """Return the list ids that `assign_lists` selects for each row's `embedding`, as one array per bundle."""
        bytes_per_vector = 32 * len(self.graph.centroids)

        def route_chunk(vectors: pa.Array) -> pa.ListArray:
            rows, list_ids = assign_lists(vectors)
            order = np.lexsort((list_ids, rows))
            rows = rows[order]
            list_ids = list_ids[order].astype(np.int32)
            starts = np.flatnonzero(
                mark_run_starts(rows, list_ids // self.bundle_lists)
            )
            bundles = to_list_array(list_ids, np.diff(starts, append=len(list_ids)))
            return to_list_array(
                bundles, np.bincount(rows[starts], minlength=len(vectors))
            )

        @F.arrow_udf("array<array<int>>")
        def route(vectors: pa.Array) -> pa.Array:
            chunks = chunk_by_size(np.full(len(vectors), bytes_per_vector))
            return pa.concat_arrays([route_chunk(vectors[chunk]) for chunk in chunks])

        return route("embedding")

    def per_bundle(self, routed: DataFrame) -> DataFrame:
        """Explode `bundles` into one row per vector and bundle, with `vec_id`, `embedding`, `lists` and `bundle`."""
        exploded = project(routed, "vec_id", "embedding", lists="explode(bundles)")
        return with_columns(exploded, bundle=f"lists[0] DIV {self.bundle_lists}")


def _top_k_per_query(hits: DataFrame, count: int) -> DataFrame:
    """Return the top `count` distinct hits per query. Spark applies the limit in each task before the shuffle."""
    ranked = with_columns(
        hits,
        rank="dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return (
        ranked.filter(f"rank <= {count}")
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _sample(vectors: StagedTable, max_rows: int, seed: int) -> pa.Table:
    """Sample at most `max_rows` rows using a seeded hash of the id."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(max(vectors.rows, 1)))
    return (
        vectors.frame.filter(sample_key < max_rows)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


@dataclass(frozen=True)
class PostingIndex:
    """An index of all valid `vectors`, each stored once with its list ids, and the number of `shards` per bundle."""

    router: _Router
    vectors: StagedTable
    shards: StagedTable

    def postings(self) -> DataFrame:
        """Return the posting list entries, one row per `vec_id` and `list_id`."""
        return project(
            self.vectors.frame, "vec_id", list_id="explode(flatten(bundles))"
        )

    def _usable(self, queries: DataFrame) -> DataFrame:
        truncated = project(
            queries, "vec_id", embedding=f"slice(embedding, 1, {self.router.width})"
        )
        return filter_valid_vectors(truncated).dropDuplicates(["vec_id"])

    def recall_curve(
        self, queries: DataFrame, count: int, max_queries: int = 300
    ) -> Callable[[float], float]:
        """Return recall as a function of the ratio, measured against brute force on up to `max_queries` queries."""
        router, width = self.router, self.router.width
        single_list = {"lists": "array(0)"}
        sample = (
            with_columns(self._usable(queries), **single_list)
            .orderBy(F.xxhash64("vec_id"))
            .limit(max_queries)
            .toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search_top_k(
                    sample, pa.table(batch), width, count
                ).to_batches()

        ground_truth = _top_k_per_query(
            project(
                self.vectors.frame, "vec_id", "embedding", **single_list
            ).mapInArrow(search_partition, HITS_SCHEMA),
            count,
        )
        true_postings = (
            self.postings().join(F.broadcast(ground_truth), "vec_id").toArrow()
        )
        query_rows = pc.index_in(true_postings["query_id"], sample["vec_id"]).to_numpy()
        hit_keys = query_rows * count + true_postings["rank"].to_numpy()

        def compute_recall(ratio: float) -> float:
            is_probed = router.probes(sample["embedding"], ratio)[
                query_rows, true_postings["list_id"].to_numpy()
            ]
            return (
                len(set(hit_keys[is_probed])) / len(set(hit_keys))
                if len(hit_keys)
                else 1.0
            )

        return compute_recall

    def ratio_for(
        self, queries: DataFrame, count: int, target_recall: float = 0.96
    ) -> float:
        """Find the lowest distance ratio that reaches `target_recall`, growing its margin over 1 by 20% per step."""
        recall_at = self.recall_curve(queries, count)
        margin = 0.005
        while recall_at(1 + margin) < min(target_recall, 1):
            margin *= 1.2
        return 1 + margin

    def search(
        self, queries: DataFrame, count: int = 20, ratio: float | None = None
    ) -> DataFrame:
        """Return the top `count` neighbours found per query: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

        Queries have the same columns as the indexed table, and matches on their own id are excluded. Ties are broken
        by lowest id. Invalid queries return no rows. If `ratio` is omitted, it is tuned with `ratio_for`.
        """
        router = self.router
        width = self.router.width
        shard_rows = self.router.settings.shard_rows
        ratio = ratio or self.ratio_for(queries, count)
        probed_bundles = router.bundles(
            lambda vectors: np.nonzero(router.probes(vectors, ratio))
        )
        probes = router.per_bundle(
            stage(self._usable(queries).withColumn("bundles", probed_bundles)).frame
        )
        block_counts = aggregate(
            probes, ["bundle"], blocks=f"ceil(count(*) / {shard_rows})"
        )
        # Each task processes one shard of a bundle and one block of the queries that probe it.
        split_counts = stage(
            block_counts.join(self.shards.for_join(), "bundle")
        ).for_join()

        def salt_and_group(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salt_exprs = {
                salt_col: f"pmod(xxhash64(vec_id), {salt_col}s)",
                replica_col: f"explode(sequence(0, {replica_col}s - 1))",
            }
            salted = project(
                df.join(split_counts, "bundle"),
                "vec_id",
                "embedding",
                "lists",
                "bundle",
                **salt_exprs,
            )
            return salted.groupBy("bundle", "shard", "block")

        tasks = salt_and_group(probes, "block", "shard").cogroup(
            salt_and_group(router.per_bundle(self.vectors.frame), "shard", "block")
        )
        return _top_k_per_query(
            tasks.applyInArrow(
                lambda block, shard: search_top_k(block, shard, width, count),
                HITS_SCHEMA,
            ),
            count,
        )


def build_index(
    embeddings: DataFrame, settings: IndexConfig = IndexConfig()
) -> PostingIndex:
    """Build an index of each row's `embedding`, keyed by `vec_id`.

    Rows without an id, and vectors that are null, empty, zero or have a null or non-finite component, are dropped.
    Shorter vectors are zero-padded, rows are deduplicated by id, and other columns are ignored. An index built from
    an empty table returns no hits.
    """
    vectors = stage(
        filter_valid_vectors(embeddings).dropDuplicates(["vec_id"]),
        width="coalesce(max(size(embedding)), 1)",
        radius="coalesce(max(aggregate(embedding, 0D, (length, part) -> hypot(length, part))), 1D)",
    )
    router = _Router(
        None, vectors.measures["width"], vectors.measures["radius"], settings
    )
    sample = _sample(vectors, settings.max_sample_rows, settings.seed)["embedding"]
    points = (
        np.vstack([*map(router.lift, sample.chunks)])
        if len(sample)
        else router.lift(pa.array([[0.0]]))
    )
    list_count = min(
        vectors.rows // settings.list_rows + 1, settings.max_lists, len(points)
    )
    centroids = fit_balanced_centroids(
        points, list_count, np.random.default_rng(settings.seed)
    )
    lists_per_bundle = max(settings.shard_rows * list_count // max(vectors.rows, 1), 1)
    router = replace(
        router, graph=CentroidGraph.of(centroids), bundle_lists=lists_per_bundle
    )
    routed = stage(vectors.frame.withColumn("bundles", router.bundles(router.homes)))
    vectors.release()
    shard_counts = aggregate(
        router.per_bundle(routed.frame),
        ["bundle"],
        shards=f"ceil(count(*) / {settings.shard_rows})",
    )
    return PostingIndex(router, routed, stage(shard_counts))
