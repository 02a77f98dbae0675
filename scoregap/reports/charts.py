"""Dashboard datasets: three chart series and a headline metric, each derived from a Gold table."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import INCOME_SERIES, SCHOOL_SERIES
from scoregap.functions.exact import round_half_even
from scoregap.functions.labels import COHORT_FILTERS, band_order
from scoregap.layers import gold
from scoregap.layers.silver import cleaned_candidates
from scoregap.operators.frames import aggregate, with_columns, sort_report, project


def income_series(income_df: DataFrame) -> DataFrame:
    """Return the overall mean score and axis sort order of each non-null income band."""
    bands_df = with_columns(
        income_df.filter("faixa_renda IS NOT NULL"),
        ordem_renda=band_order("faixa_renda"),
    )
    return sort_report(
        bands_df.select("faixa_renda", "ordem_renda", "nota_media_geral"), "ordem_renda"
    )


def top_states(state_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` states with the largest gaps. Ties are broken by state code, and null gaps sort last."""
    row_number_expr = (
        "bigint(row_number() OVER (ORDER BY gap_privada_publica DESC NULLS LAST, uf))"
    )
    top_states_df = with_columns(state_df, sort_position=row_number_expr).filter(
        f"sort_position <= {count}"
    )
    return top_states_df.select("sort_position", "uf", "regiao", "gap_privada_publica")


def gap_series(yearly_df: DataFrame) -> DataFrame:
    """Unpivot the school and income gaps into two yearly time series, keeping rows with a null gap."""
    series_columns = {
        SCHOOL_SERIES: "gap_escola_privada_publica",
        INCOME_SERIES: "gap_renda_alta_baixa",
    }
    return project(yearly_df, "ano", **series_columns).unpivot(
        "ano", None, "serie", "gap"
    )


def headline_gap(income_df: DataFrame) -> DataFrame:
    """Return one row with the overall mean scores of the highest and lowest income bands and their difference."""
    high_mean, low_mean = (
        f"max(nota_media_geral) FILTER (WHERE {COHORT_FILTERS[cohort]})"
        for cohort in ("high_income", "low_income")
    )
    return aggregate(
        income_df,
        [],
        nota_media_renda_alta=high_mean,
        nota_media_renda_baixa=low_mean,
        gap_renda_alta_baixa=round_half_even(f"{high_mean} - {low_mean}"),
    )


def chart_income_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall mean score of `candidates` by income band."""
    return income_series(gold.income_scores(cleaned_candidates(spark, data_dir)))


def chart_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the largest private-public school gap."""
    return top_states(
        gold.state_gaps(cleaned_candidates(spark, data_dir, use_states_table=True))
    )


def chart_gap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school and income gaps of `candidates` by exam year."""
    return gap_series(gold.yearly_gaps(cleaned_candidates(spark, data_dir)))


def income_headline_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score gap between the highest and lowest income bands of `candidates`."""
    return headline_gap(gold.income_scores(cleaned_candidates(spark, data_dir)))
