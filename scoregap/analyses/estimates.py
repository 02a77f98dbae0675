"""Fast estimates for exploratory analysis: approximate quantiles and distinct counts, and stratified sampling."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.layers.silver import cleaned_candidates, filter_known_exam_year
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.ordering import add_random_row_numbers
from scoregap.operators.staging import stage
from scoregap.schema import MATHS_SCORE, SCORES
from scoregap.sources.tables import read_states, read_table

STRATA = ("batch_year", "faixa_renda", "tipo_escola")

_DISTINCT_COUNT_COLUMNS = {
    "distinct_ids": "nu_inscricao",
    "distinct_municipalities": "co_municipio_prova",
    "distinct_schools": "co_escola",
}

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def sketched_quantiles(silver: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile scores per year, income band and subject."""
    sketches = {
        score: f"percentile_approx({score}, array(0.1, 0.5, 0.9), {round(1 / relative_error)})"
        for score in SCORES
    }
    aggregated = aggregate(
        filter_known_exam_year(silver),
        ["ano", "faixa_renda"],
        row_count="count(*)",
        **sketches,
    )
    by_subject = aggregated.unpivot(
        ["ano", "faixa_renda", "row_count"], None, "subject", "found"
    )
    quantiles = {"p10": "found[0]", "p50": "found[1]", "p90": "found[2]"}
    return project(
        by_subject, "ano", "faixa_renda", "subject", "row_count", **quantiles
    )


def sketched_distinct_counts(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Estimate distinct registrations, municipalities and schools per state, by batch year and across all years.

    The input is scanned once: the all-years estimates come from merging the yearly sketches.
    """
    known_state_rows = raw.withColumnRenamed("sg_uf_prova", "uf").join(
        states, "uf", "left_semi"
    )
    # Hash the values first, because the sketch ignores empty strings.
    sketches = {
        name: f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    yearly = aggregate(
        known_state_rows, ["uf", "batch_year"], row_count="count(*)", **sketches
    )
    return aggregate(
        with_columns(yearly, batch_year="explode(array(batch_year, NULL))"),
        ["uf", "batch_year"],
        row_count="sum(row_count)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in _DISTINCT_COUNT_COLUMNS
        },
    )


def draw_sample(
    silver: DataFrame, *columns: str, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Randomly sample exactly ceil(n / `downsample_factor`) rows per stratum of size n, with weights summing to n.

    The sample depends only on the seed and the row ids, not on partitioning or row order.
    """
    staged = stage(silver.select(*STRATA, "row_id", *columns))
    sample_size = f"(group_rows + {downsample_factor - 1}) DIV {downsample_factor}"
    sampled = add_random_row_numbers(
        staged.frame, STRATA, "row_id", seed, staged.rows, limit=sample_size
    )
    weighted = with_columns(
        sampled,
        draw_number="rows_below + 1",
        sample_weight=f"group_rows / ({sample_size})",
    )
    return weighted.select(*STRATA, "draw_number", "sample_weight", "row_id", *columns)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cleaned candidates' p10, median and p90 scores per year, income band and subject."""
    return sketched_quantiles(cleaned_candidates(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct registrations, municipalities and schools per state in `candidates`."""
    return sketched_distinct_counts(
        read_table(spark, data_dir, "candidates"), read_states(spark, data_dir)
    )


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible 10% sample of Silver covering every year, income band and school type."""
    return draw_sample(cleaned_candidates(spark, data_dir), MATHS_SCORE, seed=seed)
