"""Jobs that build a single layer or Gold table from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.layers import gold
from scoregap.layers.silver import LabelEnricher, cleaned_candidates
from scoregap.operators.frames import conform_to_schema
from scoregap.plans import steps
from scoregap.plans.run_reports import RetentionCounts, show, build_yearly_entries
from scoregap.schema import (
    BRONZE_TYPES,
    CSV_EXTRA_COLUMNS,
    FULL_SILVER_TYPES,
    SILVER_TYPES,
    text_types,
)
from scoregap.sources.delimited import read_archive
from scoregap.sources.lake import Lake
from scoregap.sources.tables import read_states, read_table


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    source: str = "sintetico_dev",
) -> DataFrame:
    """Ingest `typed_candidates` into Bronze as strings with audit columns, and return the stored rows."""
    lake = Lake(spark, base)
    years = steps.load_bronze(
        lake, read_table(spark, data_dir, "typed_candidates"), source
    )
    return conform_to_schema(
        lake.bronze.read(years), {"row_id": "bigint"} | BRONZE_TYPES
    )


def silver_transform(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Clean `candidates` into Silver, print row retention per year, and return the stored rows."""
    lake = Lake(spark, base)
    row_counts = steps.store_silver(
        lake, read_table(spark, data_dir, "candidates"), read_states(spark, data_dir)
    )
    show(
        "Rows before and after cleaning",
        build_yearly_entries(
            {year: RetentionCounts(*counts) for year, counts in row_counts.items()}, {}
        ),
    )
    return conform_to_schema(lake.silver.read(row_counts), FULL_SILVER_TYPES)


def union_years(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Load the archived CSV files into Silver, keeping each year's schema, and return the union of all years."""
    lake = Lake(spark, base)
    delivery = read_archive(
        read_table(spark, data_dir, "csv_files"),
        read_table(spark, data_dir, "csv_lines"),
    )
    years = steps.load_csv_bronze(lake, delivery)
    steps.build_silver(lake, years, LabelEnricher(read_states(spark, data_dir)))
    return conform_to_schema(
        lake.silver.read(years), SILVER_TYPES | text_types(*CSV_EXTRA_COLUMNS)
    )


def gold_income_scores(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish participant counts and mean scores per family income band."""
    return Lake(spark, base).gold.replace(
        gold.INCOME_TABLE, gold.income_scores(cleaned_candidates(spark, data_dir))
    )


def gold_school_gap(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the score gap between private and public schools in each state."""
    silver_df = cleaned_candidates(spark, data_dir, use_states_table=True)
    return Lake(spark, base).gold.replace(gold.STATE_TABLE, gold.state_gaps(silver_df))


def gold_yearly_gaps(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the maths score gaps by school type and by income for each exam year."""
    return Lake(spark, base).gold.replace(
        gold.YEARLY_TABLE, gold.yearly_gaps(cleaned_candidates(spark, data_dir))
    )


def regional_indicators(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish participant counts and mean scores per region."""
    silver_df = cleaned_candidates(spark, data_dir, use_states_table=True)
    return Lake(spark, base).gold.replace(
        gold.REGIONAL_TABLE, gold.regional_scores(silver_df)
    )
