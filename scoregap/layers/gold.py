"""Gold layer: published means and gaps, computed from Silver rows or their pre-aggregated totals.

The three main tables use similar column names for different metrics:

- by income: the mean of all five subjects;
- by state: the mean of maths and essay, rounded for each school type and then subtracted;
- by year: maths only, subtracted first and then rounded.

Metrics are computed exactly, then rounded half to even to one decimal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoregap.codes import NOT_STATED
from scoregap.functions.exact import (
    add_totals,
    round_half_even,
    rounded_gap,
    rounded_mean,
    sum_totals,
)
from scoregap.functions.labels import COHORT_FILTERS, band_order
from scoregap.functions.text import literal
from scoregap.layers.totals import to_totals, roll_up
from scoregap.operators.frames import aggregate, with_columns, sort_report, project
from scoregap.schema import ESSAY_SCORE, MATHS_SCORE, SCORES

INCOME_TABLE = "gold_nota_media_por_renda"
STATE_TABLE = "gold_publica_vs_privada_uf"
YEARLY_TABLE = "gold_evolucao_gap_anual"
REGIONAL_TABLE = "gold_indicadores_regionais"


def compute_subject_means(
    rows: DataFrame, group_keys: Sequence[str], subjects: Sequence[str] = SCORES
) -> DataFrame:
    """Compute the non-null registration id count, the subject means and the mean of those means per group."""
    means = {
        subject.replace("nota_", "nota_media_"): rounded_mean(subject, "row_count")
        for subject in subjects
    }
    overall_mean = rounded_mean(add_totals(*subjects), f"{len(subjects)} * row_count")
    totals_df = roll_up(rows, group_keys).filter("row_count > 0")
    return project(
        totals_df,
        *group_keys,
        qtd_participantes="id_count",
        **means,
        nota_media_geral=overall_mean,
    )


def income_scores(rows: DataFrame) -> DataFrame:
    """Return participant counts and mean scores by ascending income band. Unknown income is last, with a null label."""
    bands_df = with_columns(
        compute_subject_means(rows, ["faixa_renda"]),
        faixa_renda=f"nullif(faixa_renda, {literal(NOT_STATED)})",
    )
    return sort_report(bands_df, band_order("faixa_renda"))


def regional_scores(rows: DataFrame) -> DataFrame:
    """Return participant counts and mean scores per region."""
    return sort_report(
        compute_subject_means(rows.filter("regiao IS NOT NULL"), ["regiao"]), "regiao"
    )


def state_school_scores(rows: DataFrame) -> DataFrame:
    """Return the participant counts and maths and essay means underlying `state_gaps`, per state and school type."""
    filtered_df = rows.filter("regiao IS NOT NULL AND tipo_escola IS NOT NULL")
    return compute_subject_means(
        filtered_df, ["uf", "regiao", "tipo_escola"], (MATHS_SCORE, ESSAY_SCORE)
    )


def _pivot_cohort_totals(
    totals_df: DataFrame, group_keys: Sequence[str], total: str, cohorts: dict[str, str]
) -> DataFrame:
    """Pivot in one pass to `all_rows`, `<cohort>_total` and `<cohort>_rows` columns per group."""
    measures = {"all_rows": "sum(row_count)"}
    for name, predicate in cohorts.items():
        measures[f"{name}_total"] = sum_totals(total, where=predicate)
        measures[f"{name}_rows"] = f"sum(row_count) FILTER (WHERE {predicate})"
    return aggregate(totals_df, group_keys, **measures).filter("all_rows > 0")


def compute_school_type_gaps(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each school type's mean of maths and essay per group, and the gap as rounded private - rounded public."""
    cohorts = {
        "unstated": f"tipo_escola = {literal(NOT_STATED)}",
        "private": COHORT_FILTERS["private"],
        "public": COHORT_FILTERS["public"],
    }
    pivoted_df = _pivot_cohort_totals(
        to_totals(rows.filter("tipo_escola IS NOT NULL")),
        group_keys,
        add_totals(MATHS_SCORE, ESSAY_SCORE),
        cohorts,
    )
    unstated, private, public = (
        rounded_mean(f"{name}_total", f"2 * {name}_rows") for name in cohorts
    )
    return project(
        pivoted_df,
        *group_keys,
        "public_rows",
        "private_rows",
        nota_media_nao_informado=unstated,
        nota_media_privada=private,
        nota_media_publica=public,
        gap_privada_publica=round_half_even(f"{private} - {public}"),
    )


def state_gaps(rows: DataFrame) -> DataFrame:
    """Return the private-public gap for each known state, largest first."""
    gaps_df = compute_school_type_gaps(
        rows.filter("regiao IS NOT NULL"), ["uf", "regiao"]
    ).drop("public_rows", "private_rows")
    return sort_report(gaps_df, "-gap_privada_publica", "uf")


def compute_cohort_gaps(
    totals_df: DataFrame,
    group_keys: Sequence[str],
    total: str = MATHS_SCORE,
    scores_per_row: str = "1",
) -> DataFrame:
    """Compute the overall row count, the four cohort means and the school and income gaps per group.

    `total` is an expression that sums `scores_per_row` scores per candidate.
    """
    pivoted_df = _pivot_cohort_totals(totals_df, group_keys, total, COHORT_FILTERS)
    public, private, low, high = (
        (f"{name}_total", f"{scores_per_row} * {name}_rows") for name in COHORT_FILTERS
    )
    return project(
        pivoted_df,
        *group_keys,
        qtd_participantes="all_rows",
        nota_media_publica=rounded_mean(*public),
        nota_media_privada=rounded_mean(*private),
        gap_escola_privada_publica=rounded_gap(*private, *public),
        nota_media_renda_baixa=rounded_mean(*low),
        nota_media_renda_alta=rounded_mean(*high),
        gap_renda_alta_baixa=rounded_gap(*high, *low),
    )


def yearly_gaps(rows: DataFrame, subjects: Sequence[str] = (MATHS_SCORE,)) -> DataFrame:
    """Return the school and income gaps in the mean of `subjects` for each non-null exam year."""
    totals_df = to_totals(rows.filter("ano IS NOT NULL"))
    return sort_report(
        compute_cohort_gaps(
            totals_df, ["ano"], add_totals(*subjects), str(len(subjects))
        ),
        "ano",
    )


# The tables that every run publishes.
MAIN_TABLES = {
    INCOME_TABLE: income_scores,
    STATE_TABLE: state_gaps,
    YEARLY_TABLE: yearly_gaps,
}
