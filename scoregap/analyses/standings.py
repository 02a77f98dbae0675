"""Candidate ranks, deviations and deciles by overall score within each exam year."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import INCOME_BANDS, NOT_STATED
from scoregap.functions import windows
from scoregap.functions.exact import exact_avg
from scoregap.functions.labels import PUBLIC_OR_PRIVATE
from scoregap.functions.text import literal
from scoregap.layers.silver import (
    cleaned_candidates,
    filter_known_exam_year,
    with_overall_score,
)
from scoregap.operators.dedup import top_n_per_key
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.lookup import Lookup, join_lookups
from scoregap.operators.ordering import compute_distribution, build_rank_lookup
from scoregap.operators.staging import stage


def _get_scored_candidates(silver: DataFrame) -> DataFrame:
    return with_overall_score(filter_known_exam_year(silver))


def rank_candidates(silver: DataFrame) -> DataFrame:
    """Compute each candidate's national rank, state rank (known states only) and the percentage who scored lower.

    Ranks are computed on distinct scores and joined back, which avoids sorting the candidates.
    """
    candidates = stage(
        project(
            _get_scored_candidates(silver),
            "row_id",
            "ano",
            "uf",
            "overall_score",
            known="regiao IS NOT NULL",
        )
    ).frame
    ranked = join_lookups(
        candidates,
        build_rank_lookup(
            candidates,
            ["ano"],
            "overall_score",
            "national_rank",
            pct_below="100D * rows_below / group_rows",
        ),
        build_rank_lookup(
            candidates.filter("known"), ["ano", "uf"], "overall_score", "state_rank"
        ),
    )
    return ranked.select(
        "row_id",
        "ano",
        "uf",
        "overall_score",
        "national_rank",
        "state_rank",
        "pct_below",
    )


def best_candidates(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` candidates per year, state and school type (public or private)."""
    group_cols = ["ano", "uf", "tipo_escola"]
    eligible = _get_scored_candidates(silver).filter(
        f"regiao IS NOT NULL AND {PUBLIC_OR_PRIVATE}"
    )
    top_candidates = top_n_per_key(
        eligible, group_cols, ["overall_score DESC", "row_id"], count
    )
    return top_candidates.select(
        *group_cols, "sort_position", "row_id", "numero_inscricao", "overall_score"
    )


def deviations(silver: DataFrame) -> DataFrame:
    """Compute each candidate's deviation from the municipal, state and national means, and their national z-score."""
    candidates = stage(
        _get_scored_candidates(silver).select(
            "row_id", "ano", "uf", "co_municipio_prova", "overall_score"
        )
    ).frame
    mean_expr = exact_avg("overall_score")
    stddev_expr = (
        "if(min(overall_score) < max(overall_score), stddev_pop(overall_score), NULL)"
    )

    def build_stats_lookup(*keys: str, **measures: str) -> Lookup:
        return Lookup(
            aggregate(candidates, keys, members="count(*)", **measures),
            keys,
            count_column="members",
        )

    joined = join_lookups(
        candidates,
        build_stats_lookup("ano", "co_municipio_prova", municipal_mean=mean_expr),
        build_stats_lookup("ano", "uf", state_mean=mean_expr),
        build_stats_lookup("ano", national_mean=mean_expr, national_spread=stddev_expr),
    )
    return project(
        joined,
        "row_id",
        "ano",
        "overall_score",
        municipal_deviation="overall_score - municipal_mean",
        state_deviation="overall_score - state_mean",
        national_deviation="overall_score - national_mean",
        z_score="try_divide(overall_score - national_mean, national_spread)",
    )


def income_mix_of_deciles(silver: DataFrame) -> DataFrame:
    """Count candidates per year, score decile and income band. Tied scores share a decile."""
    band_counts = {
        band: f"count_if(faixa_renda = {literal(band)})"
        for band in (*INCOME_BANDS, NOT_STATED)
    }
    distribution = compute_distribution(
        _get_scored_candidates(silver), ["ano"], "overall_score", **band_counts
    )
    with_decile = with_columns(
        distribution, decile="1 + (10 * rows_below) DIV group_rows"
    )
    by_band = with_decile.unpivot(
        ["ano", "decile"], list(band_counts), "faixa_renda", "rows"
    )
    return with_columns(
        aggregate(
            by_band, ["ano", "decile", "faixa_renda"], row_count="sum(rows)"
        ).filter("row_count > 0"),
        pct_of_decile=windows.percent_of_group("row_count", ["ano", "decile"]),
        pct_of_band=windows.percent_of_group("row_count", ["ano", "faixa_renda"]),
    )


def candidate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national and state rank of each cleaned candidate."""
    return rank_candidates(cleaned_candidates(spark, data_dir, use_states_table=True))


def top_candidates_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates per year, state and school type."""
    return best_candidates(cleaned_candidates(spark, data_dir, use_states_table=True))


def candidate_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned candidate's score with the municipal, state and national means."""
    return deviations(cleaned_candidates(spark, data_dir))


def decile_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income band composition of each year's score deciles."""
    return income_mix_of_deciles(cleaned_candidates(spark, data_dir))
