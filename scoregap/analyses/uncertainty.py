"""Confidence intervals for score gaps: analytic intervals per state and bootstrap intervals per year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoregap.analyses.gaps import aggregate_by_school_type
from scoregap.analyses.resampling import resample_totals
from scoregap.codes import INCOME_SERIES, SCHOOL_SERIES
from scoregap.functions.exact import TOTAL_PARTS, mean, sum_totals, to_total
from scoregap.functions.labels import cohort_names
from scoregap.functions.scores import overall_score
from scoregap.functions.text import to_ddl, literal
from scoregap.layers.silver import cleaned_candidates, filter_known_exam_year
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.schema import ESSAY_SCORE, MATHS_SCORE

_Z_95 = 1.96
_MIN_BOOTSTRAP_ROWS = 30
_SERIES = {
    SCHOOL_SERIES: ("private", "public"),
    INCOME_SERIES: ("high_income", "low_income"),
}


def state_intervals(silver: DataFrame) -> DataFrame:
    """Compute each state's private-public gap in the mean of maths and essay, with standard error and 95% CI."""
    scored = with_columns(
        silver.where("regiao IS NOT NULL"),
        score=overall_score((MATHS_SCORE, ESSAY_SCORE)),
    )
    state_stats = aggregate_by_school_type(
        scored, ["uf"], "score", variance="var_samp(score)"
    )
    gaps = project(
        state_stats.where("public_rows > 1 AND private_rows > 1"),
        "uf",
        "public_rows",
        "private_rows",
        gap="private_mean - public_mean",
        standard_error="sqrt(public_variance / public_rows + private_variance / private_rows)",
    )
    return with_columns(
        gaps,
        gap_low=f"gap - {_Z_95} * standard_error",
        gap_high=f"gap + {_Z_95} * standard_error",
    )


def bootstrap_intervals(
    silver: DataFrame, resamples: int = 250, seed: int = 42
) -> DataFrame:
    """Compute each year's school and income gaps in maths, with 95% Poisson bootstrap percentile intervals.

    Each resample gives every candidate a Poisson(1) weight, so n candidates with the same score have a combined
    Poisson(n) weight. Scores are therefore counted first, and sampling cost scales with distinct scores rather
    than candidates. Each count has its own seed, which makes the result independent of partitioning.
    """
    cohort_rows = project(
        filter_known_exam_year(silver),
        "ano",
        MATHS_SCORE,
        member=f"explode({cohort_names()})",
    )
    # Collapse rows with no cohort to one placeholder group so a year still appears when all its cohorts are empty.
    scores = project(
        cohort_rows,
        "ano",
        cohort="coalesce(member, 'none')",
        score=f"if(member IS NULL, 0D, {MATHS_SCORE})",
    )
    score_counts = project(
        aggregate(scores, ["ano", "cohort", "score"], rows="count(*)"),
        "ano",
        "cohort",
        "rows",
        **{part: f"{to_total('score')}.{part}" for part in TOTAL_PARTS},
        seed=f"shiftrightunsigned(xxhash64({seed}L, ano, cohort, score), 1)",
    )
    resampled = score_counts.repartition(
        silver.sparkSession.sparkContext.defaultParallelism, "seed"
    ).mapInPandas(
        partial(resample_totals, parts=TOTAL_PARTS, resamples=resamples),
        f"ano bigint, cohort string, resample bigint, {to_ddl(dict.fromkeys(['rows', *TOTAL_PARTS], 'double'))}",
    )

    measures = {}
    for name in (name for pair in _SERIES.values() for name in pair):
        cohort_filter = f"cohort = '{name}'"
        measures[f"{name}_rows"] = (
            f"coalesce(sum(rows) FILTER (WHERE {cohort_filter}), 0)"
        )
        measures[name] = mean(
            sum_totals(f"struct({', '.join(TOTAL_PARTS)})", cohort_filter),
            measures[f"{name}_rows"],
        )
    series = ", ".join(
        f"struct({literal(name)} AS serie, {upper} - {lower} AS gap, least({upper}_rows, {lower}_rows) AS smaller)"
        for name, (upper, lower) in _SERIES.items()
    )
    gaps = aggregate(resampled, ["ano", "resample"], **measures).selectExpr(
        "ano", "resample", f"inline(array({series}))"
    )

    def build_bound_expr(quantile: float) -> str:
        has_min_rows = (
            f"max(smaller) FILTER (WHERE resample = 0) >= {_MIN_BOOTSTRAP_ROWS}"
        )
        return f"if({has_min_rows}, percentile(gap, {quantile}) FILTER (WHERE resample > 0), NULL)"

    observed_gap = "max(gap) FILTER (WHERE resample = 0)"
    return aggregate(
        gaps,
        ["ano", "serie"],
        gap=observed_gap,
        gap_low=build_bound_expr(0.025),
        gap_high=build_bound_expr(0.975),
    )


def gap_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state gaps with confidence intervals, so results for small states aren't over-interpreted."""
    return state_intervals(cleaned_candidates(spark, data_dir, use_states_table=True))


def bootstrap_gap_intervals(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return yearly gaps with bootstrap confidence intervals."""
    return bootstrap_intervals(cleaned_candidates(spark, data_dir), seed=seed)
