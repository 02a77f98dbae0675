"""Score gap breakdowns by subject, income and percentile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoregap.functions import windows
from scoregap.functions.exact import add_totals, exact_avg
from scoregap.functions.labels import (
    COHORT_FILTERS,
    INCOME_STATED,
    PUBLIC_OR_PRIVATE,
    cohort_names,
)
from scoregap.layers import gold
from scoregap.layers.silver import (
    cleaned_candidates,
    filter_known_exam_year,
    with_overall_score,
)
from scoregap.layers.totals import roll_up
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.ordering import compute_percentiles
from scoregap.schema import MATHS_SCORE, SCORES


def aggregate_by_school_type(
    silver: DataFrame, group_cols: Sequence[str], score: str, **measures: str
) -> DataFrame:
    """Compute `rows`, `mean` and each extra measure per group, pivoted into `public_*` and `private_*` columns."""
    agg_exprs = {}
    for cohort in ("public", "private"):
        agg_exprs[f"{cohort}_rows"] = f"count_if({COHORT_FILTERS[cohort]})"
    for cohort in ("public", "private"):
        agg_exprs[f"{cohort}_mean"] = exact_avg(
            f"if({COHORT_FILTERS[cohort]}, {score}, NULL)"
        )
        agg_exprs |= {
            f"{cohort}_{name}": f"{measure} FILTER (WHERE {COHORT_FILTERS[cohort]})"
            for name, measure in measures.items()
        }
    return aggregate(silver.filter(PUBLIC_OR_PRIVATE), group_cols, **agg_exprs)


def subject_gaps(rows: DataFrame) -> DataFrame:
    """Compute the yearly Gold table for each subject and their mean ('nota_geral') from Silver rows or totals."""
    group_cols = ["ano", "tipo_escola", "faixa_renda"]
    totals = with_columns(
        roll_up(filter_known_exam_year(rows), group_cols),
        nota_geral=add_totals(*SCORES),
    )
    by_subject = totals.unpivot(
        [*group_cols, "row_count"], [*SCORES, "nota_geral"], "subject", "total"
    )
    return gold.compute_cohort_gaps(
        by_subject,
        ["ano", "subject"],
        "total",
        f"if(subject = 'nota_geral', {len(SCORES)}, 1)",
    )


def income_gradient(silver: DataFrame) -> DataFrame:
    """Compute each income code's yearly mean overall score, gaps to the previous and lowest codes, and row share."""
    scored = with_overall_score(filter_known_exam_year(silver).filter(INCOME_STATED))
    by_income = aggregate(
        scored,
        ["ano", "renda_codigo"],
        row_count="count(*)",
        mean_score=exact_avg("overall_score"),
    )
    return with_columns(
        by_income,
        step_from_previous=windows.change_from_previous(
            "mean_score", "renda_codigo", ["ano"]
        ),
        gap_from_lowest=windows.change_from_baseline(
            "mean_score", "renda_codigo", ["ano"]
        ),
        pct_of_year=windows.percent_of_group("row_count", ["ano"]),
    )


def gaps_at_equal_income(silver: DataFrame) -> DataFrame:
    """Compute the private-public gap in overall score per region and income band."""
    scored = with_overall_score(silver.filter("regiao IS NOT NULL"))
    return with_columns(
        aggregate_by_school_type(scored, ["regiao", "faixa_renda"], "overall_score"),
        gap="private_mean - public_mean",
    )


def decompose_school_gap(silver: DataFrame) -> DataFrame:
    """Decompose each year's private-public maths gap into within-income and income-mix components.

    Only income codes present in both school types are included, weighted by their share of private candidates.
    """
    by_income = aggregate_by_school_type(
        filter_known_exam_year(silver).filter(INCOME_STATED),
        ["ano", "renda_codigo"],
        MATHS_SCORE,
    )
    private_mean, public_mean = (
        f"sum({cohort}_rows * {cohort}_mean) / sum({cohort}_rows)"
        for cohort in ("private", "public")
    )
    yearly = aggregate(
        by_income.filter("public_rows > 0 AND private_rows > 0"),
        ["ano"],
        public_rows="sum(public_rows)",
        private_rows="sum(private_rows)",
        total_gap=f"{private_mean} - {public_mean}",
        within_income_gap="sum(private_rows * (private_mean - public_mean)) / sum(private_rows)",
    )
    return with_columns(yearly, income_mix_gap="total_gap - within_income_gap")


def gaps_by_percentile(
    silver: DataFrame, levels: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute the four cohorts' exact maths percentiles and the school and income gaps per year and level."""
    cohort_rows = project(
        filter_known_exam_year(silver),
        "ano",
        MATHS_SCORE,
        cohort=f"explode({cohort_names()})",
    )
    # Collapse rows with no cohort to one placeholder score so a year still appears when all its cohorts are empty.
    scores = with_columns(cohort_rows, score=f"if(cohort IS NULL, 0D, {MATHS_SCORE})")
    pivoted = aggregate(
        compute_percentiles(scores, ["ano", "cohort"], "score", levels),
        ["ano", "percentile_level"],
        **{
            f"{name}_score": f"max(score) FILTER (WHERE cohort = '{name}')"
            for name in COHORT_FILTERS
        },
    )
    return with_columns(
        pivoted,
        school_gap="private_score - public_score",
        income_gap="high_income_score - low_income_score",
    )


def yearly_gaps_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly school and income gaps per subject and overall."""
    return subject_gaps(cleaned_candidates(spark, data_dir))


def income_code_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score gradient across the 17 income codes."""
    return income_gradient(cleaned_candidates(spark, data_dir))


def school_gap_within_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare private and public school candidates within the same region and income band."""
    return gaps_at_equal_income(
        cleaned_candidates(spark, data_dir, use_states_table=True)
    )


def school_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each year's school gap is explained by income mix."""
    return decompose_school_gap(cleaned_candidates(spark, data_dir))


def percentile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the school and income gaps across score percentiles."""
    return gaps_by_percentile(cleaned_candidates(spark, data_dir))
