"""Row-level extracts for inspecting individual candidates, including those excluded from Silver."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.functions import labels, scores
from scoregap.functions.exact import round_half_even
from scoregap.functions.parsing import registration_id
from scoregap.functions.text import count_true
from scoregap.layers import silver
from scoregap.operators.dedup import top_n_per_key
from scoregap.operators.frames import with_columns, project
from scoregap.operators.ordering import add_row_numbers
from scoregap.schema import (
    MATHS_SCORE,
    PARSED_TYPES,
    RAW_CODES,
    RAW_SCORES,
    SILVER_NAMES,
)
from scoregap.sources.tables import read_table

PREVIEW_COLUMNS = (
    "numero_inscricao",
    "uf",
    "regiao",
    "tipo_escola",
    "faixa_renda",
    MATHS_SCORE,
)


def parse_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Parse every raw row and add `unread_fields`, the count of non-null numeric fields that failed to parse."""
    numeric_columns = (*RAW_CODES, *RAW_SCORES)
    parsed_df = silver.parse(
        with_columns(
            raw_df,
            _delivered=count_true(f"{name} IS NOT NULL" for name in numeric_columns),
        )
    )
    parsed_count = count_true(
        f"{SILVER_NAMES[name]} IS NOT NULL" for name in numeric_columns
    )
    return project(
        parsed_df, "row_id", *PARSED_TYPES, unread_fields=f"_delivered - {parsed_count}"
    )


def add_income_labels(raw_df: DataFrame) -> DataFrame:
    """Map each raw row's income code to its currency range, income band and band sort order."""
    labelled_df = project(
        raw_df,
        "row_id",
        renda_codigo="q006",
        renda_descricao=labels.income_range("q006"),
        faixa_renda=labels.income_band("q006"),
    )
    return with_columns(labelled_df, ordem_renda=labels.band_order("faixa_renda"))


def average_available_scores(typed_df: DataFrame) -> DataFrame:
    """Average the finite scores in each typed row, so candidates who missed one exam day are still included."""
    score_count = scores.count_finite(RAW_SCORES)
    mean_score = scores.mean_of_finite(RAW_SCORES)
    return project(
        typed_df, "row_id", scores_present=score_count, nota_media=mean_score
    )


def clamp_and_round_scores(typed_df: DataFrame) -> DataFrame:
    """Clamp typed scores to [0, 1000], round them to one decimal and count the out-of-range scores per row."""
    clamped_scores = {name: round_half_even(scores.clip(name)) for name in RAW_SCORES}
    out_of_range_count = count_true(
        f"NOT isnan({name}) AND NOT {scores.on_scale(name)}" for name in RAW_SCORES
    )
    return project(
        typed_df, "row_id", **clamped_scores, clipped_scores=out_of_range_count
    )


def regenerate_registration_ids(raw_df: DataFrame) -> DataFrame:
    """Number each batch's rows consecutively from 0 by `row_id`, and derive registration ids from those numbers."""
    return project(
        add_row_numbers(
            raw_df.select("row_id", "batch_year"), ["batch_year"], "row_id"
        ),
        "row_id",
        "batch_year",
        batch_position="rows_below",
        new_inscricao=registration_id("batch_year", "rows_below"),
    )


def preview(layer_df: DataFrame, *columns: str, count: int = 5) -> DataFrame:
    """Return the first `count` rows by `row_id` for each batch year of any layer."""
    return top_n_per_key(layer_df, ["batch_year"], ["row_id"], count).select(
        "batch_year", "sort_position", *columns
    )


def parse_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all `candidates` rows into typed columns, including absent candidates."""
    return parse_raw_rows(read_table(spark, data_dir, "candidates"))


def income_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income labels for all `candidates` rows."""
    return add_income_labels(read_table(spark, data_dir, "candidates"))


def candidate_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned candidate's mean score across the five subjects."""
    scored_df = silver.with_mean_score(silver.cleaned_candidates(spark, data_dir))
    return scored_df.select("row_id", "ano", "numero_inscricao", "nota_media")


def partial_score_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the available scores in each row of `typed_candidates`."""
    return average_available_scores(read_table(spark, data_dir, "typed_candidates"))


def clip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp and round the scores of `typed_candidates` to the exam's scale."""
    return clamp_and_round_scores(read_table(spark, data_dir, "typed_candidates"))


def assign_registration_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate new registration ids for all `candidates` rows."""
    return regenerate_registration_ids(read_table(spark, data_dir, "candidates"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five Silver rows of each batch year."""
    return preview(
        silver.cleaned_candidates(spark, data_dir, use_states_table=True),
        *PREVIEW_COLUMNS,
    )
