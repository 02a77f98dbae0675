"""Yearly score gaps adjusted for candidate demographics, by regression and by raking to a common population."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import LOW_INCOME, PUBLIC
from scoregap.functions import windows
from scoregap.functions.exact import exact_avg
from scoregap.functions.labels import COHORT_FILTERS, INCOME_STATED, PUBLIC_OR_PRIVATE
from scoregap.layers.silver import (
    cleaned_candidates,
    filter_known_exam_year,
    with_overall_score,
)
from scoregap.models.solvers import fit_indicator_regression, rake
from scoregap.operators.frames import aggregate, with_columns
from scoregap.schema import MATHS_SCORE

# The control variables, each mapped to its reference category in the regression.
BASELINES = {"faixa_renda": LOW_INCOME, "tipo_escola": PUBLIC, "regiao": "Sudeste"}


def _aggregate_cells(silver: DataFrame, score_col: str) -> DataFrame:
    """Compute the count (`rows`) and `mean` score per year and combination of known labels (at most 75 per year)."""
    labelled = filter_known_exam_year(silver).where(
        f"regiao IS NOT NULL AND tipo_escola IS NOT NULL AND {INCOME_STATED}"
    )
    return aggregate(
        labelled, ["ano", *BASELINES], rows="count(*)", mean=exact_avg(score_col)
    )


def regress_on_labels(silver: DataFrame) -> DataFrame:
    """Regress overall score on income, school type and region, returning each label's coefficient per year.

    Least squares on the cell means, weighted by row count, is equivalent to least squares on individual candidates.
    Years without a unique solution are omitted.
    """

    def fit_year(cells: pd.DataFrame) -> pd.DataFrame:
        terms = (
            fit_indicator_regression(cells, BASELINES)
            .rename_axis("term_name")
            .reset_index(name="coefficient")
        )
        return terms.assign(ano=cells["ano"].iloc[0], row_count=cells["rows"].sum())

    cells = _aggregate_cells(
        with_overall_score(silver.where(PUBLIC_OR_PRIVATE)), "overall_score"
    )
    output_schema = "ano bigint, term_name string, coefficient double, row_count bigint"
    return cells.groupBy("ano").applyInPandas(fit_year, output_schema)


def reweight_years(silver: DataFrame) -> DataFrame:
    """Compute each year's maths mean and gaps, raked to the region, income and school type marginals of all years.

    The metrics are null for a year that cannot be raked to those marginals, for example when a label is missing.
    """

    def rake_year(cells: pd.DataFrame) -> pd.DataFrame:
        return cells.assign(weight=rake(cells, list(BASELINES)))

    targets = {
        f"{name}_target": f"{windows.group_sum('rows', [name])} / everyone"
        for name in BASELINES
    }
    cells_with_total = with_columns(
        _aggregate_cells(silver, MATHS_SCORE), everyone=windows.group_sum("rows")
    )
    cells = with_columns(cells_with_total, **targets, weight="double(NULL)")

    def weighted_mean(condition: str) -> str:
        return f"try_divide(sum(weight * mean) FILTER (WHERE {condition}), sum(weight) FILTER (WHERE {condition}))"

    public, private, low_income, high_income = map(
        weighted_mean, COHORT_FILTERS.values()
    )
    return aggregate(
        cells.groupBy("ano").applyInPandas(rake_year, cells.schema),
        ["ano"],
        row_count="sum(rows)",
        weighted_mean=weighted_mean("true"),
        school_gap=f"{private} - {public}",
        income_gap=f"{high_income} - {low_income}",
    )


def adjusted_gap_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly income, school and region gaps, each controlling for the other two factors."""
    return regress_on_labels(cleaned_candidates(spark, data_dir, use_states_table=True))


def reweighted_yearly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comparable yearly gaps by reweighting every year to the same candidate distribution."""
    return reweight_years(cleaned_candidates(spark, data_dir, use_states_table=True))
