"""Gaps and rankings by state, municipality and school."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import MUNICIPALITY_DIGITS, SCHOOL_DIGITS
from scoregap.functions import windows
from scoregap.functions.exact import (
    add_totals,
    exact_avg,
    rounded_mean,
    sum_totals,
    to_total,
)
from scoregap.functions.parsing import is_digits
from scoregap.layers import gold
from scoregap.layers.silver import cleaned_candidates, filter_known_exam_year
from scoregap.layers.totals import to_totals
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.lookup import Lookup, join_aggregate_lookups
from scoregap.operators.ordering import build_rank_lookup
from scoregap.operators.staging import stage
from scoregap.schema import SCORES


def state_trends(silver: DataFrame) -> DataFrame:
    """Compute the school and income gaps in maths per state and exam year, and their changes over time."""
    totals = to_totals(filter_known_exam_year(silver).filter("regiao IS NOT NULL"))
    gaps = project(
        gold.compute_cohort_gaps(totals, ["uf", "ano"]),
        "uf",
        "ano",
        "qtd_participantes",
        school_gap="gap_escola_privada_publica",
        income_gap="gap_renda_alta_baixa",
    )
    return with_columns(
        gaps,
        school_gap_change=windows.change_from_previous("school_gap", "ano", ["uf"]),
        income_gap_change=windows.change_from_previous("income_gap", "ano", ["uf"]),
        school_gap_since_base=windows.change_from_baseline("school_gap", "ano", ["uf"]),
    )


def rank_municipalities(silver: DataFrame) -> DataFrame:
    """Rank municipalities that have both school types by private-public gap, nationally and within their state."""
    valid_rows = silver.filter(
        f"regiao IS NOT NULL AND {is_digits('co_municipio_prova', MUNICIPALITY_DIGITS)}"
    )
    group_cols = ["uf", "co_municipio_prova"]
    metric_cols = [
        "public_rows",
        "private_rows",
        "nota_media_publica",
        "nota_media_privada",
        "gap_privada_publica",
    ]
    municipal_gaps = gold.compute_school_type_gaps(valid_rows, group_cols).filter(
        "public_rows > 0 AND private_rows > 0"
    )
    staged = stage(municipal_gaps.select(*group_cols, *metric_cols))
    gaps = staged.frame
    return join_aggregate_lookups(
        staged,
        build_rank_lookup(gaps, [], "gap_privada_publica", "national_rank"),
        build_rank_lookup(gaps, ["uf"], "gap_privada_publica", "state_rank"),
        Lookup(
            aggregate(gaps, ["uf"], state_mean_gap=exact_avg("gap_privada_publica")),
            ["uf"],
        ),
    )


def rank_schools(silver: DataFrame, min_rows: int = 10) -> DataFrame:
    """Rank schools with at least `min_rows` candidates by yearly mean score, adding its change since last ranked."""
    school_stats = aggregate(
        filter_known_exam_year(silver).filter(is_digits("co_escola", SCHOOL_DIGITS)),
        ["ano", "co_escola"],
        row_count="count(*)",
        mean_score=rounded_mean(
            sum_totals(add_totals(*map(to_total, SCORES))), f"{len(SCORES)} * count(*)"
        ),
    )
    eligible = stage(school_stats.filter(f"row_count >= {min_rows}"))
    ranked = join_aggregate_lookups(
        eligible, build_rank_lookup(eligible.frame, ["ano"], "mean_score", "year_rank")
    )
    return with_columns(
        ranked,
        score_change=windows.change_from_previous("mean_score", "ano", ["co_escola"]),
    )


def means_by_state_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate counts and subject means used in the state comparison."""
    return gold.state_school_scores(
        cleaned_candidates(spark, data_dir, use_states_table=True)
    )


def state_yearly_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly gap trend for each state."""
    return state_trends(cleaned_candidates(spark, data_dir, use_states_table=True))


def municipal_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by their private-public gap."""
    return rank_municipalities(
        cleaned_candidates(spark, data_dir, use_states_table=True)
    )


def school_ranking(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Rank schools by mean score within each year."""
    return rank_schools(cleaned_candidates(spark, data_dir), min_rows)
