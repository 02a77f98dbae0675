"""Score profiles: k-means over the five scores.

Each iteration of Lloyd's algorithm scans all candidates, so initialization matters. Several cheap restarts run on
a coarse, fixed-size grid and are compared with a quantile split by total score. The best result is refined on the
full dataset. Sums are exact, so unlike MLlib's k-means, the result doesn't depend on partitioning.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoregap.functions.exact import exact_avg, mean, sum_totals, to_total
from scoregap.functions.scores import clip
from scoregap.functions.text import literal
from scoregap.layers.silver import cleaned_candidates, with_overall_score
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.ordering import compute_distribution
from scoregap.operators.staging import run_concurrently, stage
from scoregap.schema import SCORES

# For scores from 0 to 1000, the grid has at most 13**5 cells, regardless of the number of candidates.
_CELL_WIDTH = 80
_NUM_RESTARTS = 6
_GRID_STEPS = 40

# Scores have no range check. If any exceeds this magnitude, all differences are scaled down so squares don't overflow.
_MAX_SAFE_MAGNITUDE = 2.0**500


@dataclass(frozen=True)
class _Groups:
    """Mean score vectors and row counts for groups of candidates."""

    means: np.ndarray
    rows: np.ndarray

    @classmethod
    def collect(cls, groups_df: DataFrame) -> "_Groups":
        table = groups_df.toArrow().sort_by([(score, "ascending") for score in SCORES])
        return cls(
            np.column_stack([table[score] for score in SCORES]),
            table["rows"].to_numpy(),
        )

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.square(self.means - centroid).sum(axis=1) for centroid in centroids]
        )

    def merged_around(self, centroids: np.ndarray) -> "_Groups":
        assignments = self.squared_distances(centroids).argmin(axis=0)
        weights = self.rows * (assignments == np.unique(assignments)[:, None])
        return _Groups(
            np.stack([np.average(self.means, 0, w) for w in weights]),
            weights.sum(axis=1),
        )

    @property
    def separation(self) -> float:
        """Uncentered between-cluster sum of squares. For the same candidates, a higher value means lower inertia."""
        return self.rows @ np.square(self.means).sum(axis=1)


def _init_from_grid(points_df: DataFrame, num_clusters: int, seed: int) -> _Groups:
    """Return the best of several k-means++ runs on the grid cells, weighted by candidate count."""
    cell_exprs = {
        f"cell_{index}": f"int({score} / {_CELL_WIDTH})"
        for index, score in enumerate(SCORES)
    }
    mean_exprs = {score: exact_avg(score) for score in SCORES}
    grid = _Groups.collect(
        aggregate(
            with_columns(points_df, **cell_exprs),
            list(cell_exprs),
            rows="count(*)",
            **mean_exprs,
        )
    )
    if len(grid.rows) <= num_clusters:
        return grid

    def run_kmeans(rng: np.random.Generator) -> _Groups:
        centroids = rng.choice(grid.means, 1, p=grid.rows / grid.rows.sum())
        while len(centroids) < num_clusters:
            sampling_weights = grid.rows * grid.squared_distances(centroids).min(axis=0)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(grid.means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(_GRID_STEPS):
            centroids = grid.merged_around(centroids).means
        return grid.merged_around(centroids)

    return max(
        map(run_kmeans, np.random.default_rng(seed).spawn(_NUM_RESTARTS)),
        key=lambda run: run.separation,
    )


def _init_from_ranking(points_df: DataFrame, num_clusters: int) -> _Groups:
    """Split candidates into buckets of roughly equal size by total score."""
    sum_exprs = {score: sum_totals(to_total(score)) for score in SCORES}
    distribution_df = compute_distribution(
        with_overall_score(points_df), [], "overall_score", **sum_exprs
    )
    bucketed_df = with_columns(
        distribution_df,
        part=f"({num_clusters} * (2 * rows_below + row_count)) DIV (2 * group_rows)",
    )
    mean_exprs = {score: mean(sum_totals(score), "sum(row_count)") for score in SCORES}
    return _Groups.collect(
        aggregate(bucketed_df, ["part"], rows="sum(row_count)", **mean_exprs)
    )


def _init_centroids(points_df: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    clipped_df = project(points_df, **{score: clip(score) for score in SCORES})
    initializers = [
        lambda: _init_from_grid(clipped_df, num_clusters, seed),
        lambda: _init_from_ranking(clipped_df, num_clusters),
    ]
    return max(
        run_concurrently(points_df.sparkSession, lambda init: init(), initializers),
        key=lambda groups: groups.separation,
    ).means


def _centroid_offsets(centroid: np.ndarray, scale: float = 1.0) -> list[str]:
    scaled_coords = zip(SCORES, (centroid * scale).tolist(), strict=True)
    return [
        f"({score} * {literal(scale)} - {literal(value)})"
        for score, value in scaled_coords
    ]


def _assign_clusters(
    points_df: DataFrame, centroids: np.ndarray, output_col: str, scale: float
) -> DataFrame:
    """Add the nearest centroid's index as `output_col` and its scaled squared distance as `<output_col>_distance`."""
    distance_exprs = {
        f"_to_{index}": " + ".join(
            f"{offset} * {offset}" for offset in _centroid_offsets(centroid, scale)
        )
        for index, centroid in enumerate(centroids)
    }
    # `least` needs two arguments even with a single centroid. NaN is safe padding because it sorts above any number.
    min_distance = f"least({', '.join(distance_exprs)}, double('nan'))"
    index_cases = " ".join(
        f"WHEN {column} THEN {index}" for index, column in enumerate(distance_exprs)
    )
    assigned_df = with_columns(
        with_columns(points_df, **distance_exprs),
        **{
            output_col: f"CASE {min_distance} {index_cases} END",
            f"{output_col}_distance": min_distance,
        },
    )
    return assigned_df.drop(*distance_exprs)


def _refine_centroids(
    points_df: DataFrame,
    centroids: np.ndarray,
    num_clusters: int,
    tolerance: float,
    scale: float,
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Run Lloyd's algorithm until the fraction of reassigned candidates is within `tolerance` or centroids repeat.

    Returns the centroids and a mapping from cluster index to cluster mean.
    """
    # The previous iteration's centroids and cluster means, used to count how many candidates are reassigned.
    previous: tuple[np.ndarray, dict[int, np.ndarray]] | None = None
    seen_centroids = set()
    # Clamp each mean to [min, max] so rounding can't leave identical points at a nonzero distance from their centroid.
    mean_exprs = {
        score: f"greatest(least({exact_avg(score)}, max({score})), min({score}))"
        for score in SCORES
    }
    while True:
        assigned_df = _assign_clusters(points_df, centroids, "cluster", scale)
        comparison_df = (
            _assign_clusters(assigned_df, previous[0], "earlier", scale)
            if previous
            else with_columns(assigned_df, earlier="-1")
        )
        cluster_stats = aggregate(
            comparison_df,
            ["cluster"],
            rows="count(*)",
            moved="count_if(cluster <> earlier)",
            **mean_exprs,
        )
        cluster_stats = sorted(cluster_stats.collect())
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.rows for row in cluster_stats
        ):
            return previous

        means = {
            row.cluster: np.array([row[score] for score in SCORES])
            for row in cluster_stats
        }
        if centroids.tobytes() in seen_centroids:
            return centroids, means
        seen_centroids.add(centroids.tobytes())
        previous = (centroids, means) if len(means) == len(centroids) else None
        centroids = np.stack(list(means.values()))
        if len(centroids) < num_clusters:
            # Reinitialize an empty cluster at the point farthest from its nearest centroid, if there is one.
            off_centroid_df = _assign_clusters(
                points_df, centroids, "cluster", scale
            ).filter("cluster_distance > 0")
            if (
                farthest := off_centroid_df.orderBy(
                    F.desc("cluster_distance"), "row_id"
                )
                .select(*SCORES)
                .first()
            ):
                centroids = np.vstack([centroids, farthest])
                previous = None


def cluster_profiles(
    silver: DataFrame, num_clusters: int = 5, seed: int = 42, tolerance: float = 0.009
) -> DataFrame:
    """Return each candidate's cluster, numbered from 1 by ascending mean score, and distance to the cluster mean.

    At most a `tolerance` fraction of candidates is closer to another cluster's mean. Fewer than `num_clusters`
    clusters are returned only if there are fewer distinct score vectors.
    """
    max_abs_score = f"max(greatest({', '.join(f'abs({score})' for score in SCORES)}))"
    staged = stage(
        silver.select("row_id", "faixa_renda", *SCORES), largest=max_abs_score
    )
    points_df = staged.frame
    if not staged.rows:
        return project(
            points_df,
            "row_id",
            "faixa_renda",
            cluster_number="1L",
            centre_distance="0D",
        )

    scale = _MAX_SAFE_MAGNITUDE / max(staged.measures["largest"], _MAX_SAFE_MAGNITUDE)
    centroids, means = _refine_centroids(
        points_df,
        _init_centroids(points_df, num_clusters, seed),
        num_clusters,
        tolerance,
        scale,
    )
    sorted_indices = sorted(means, key=lambda index: (means[index] * scale).sum())
    number_cases = " ".join(
        f"WHEN {index} THEN {number}L" for number, index in enumerate(sorted_indices, 1)
    )
    distance_cases = (
        f"WHEN {index} THEN {reduce('hypot({}, {})'.format, _centroid_offsets(means[index]))}"
        for index in means
    )
    return project(
        _assign_clusters(points_df, centroids, "cluster", scale),
        "row_id",
        "faixa_renda",
        cluster_number=f"CASE cluster {number_cases} END",
        centre_distance=f"CASE cluster {' '.join(distance_cases)} END",
    )


def score_profile_clusters(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Cluster the cleaned candidates into five score profiles, keeping their income bands."""
    return cluster_profiles(cleaned_candidates(spark, data_dir), seed=seed)
