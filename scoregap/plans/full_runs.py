"""End-to-end jobs that process the candidates in an input directory through Bronze, Silver and Gold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import LEGACY_SCHOOL_TYPES
from scoregap.layers.gold import INCOME_TABLE, STATE_TABLE
from scoregap.plans.run_reports import read_runs
from scoregap.plans.runs import RunConfig, load_years, run_layers
from scoregap.quality.reconciliation import count_stored_rows, unpivot_gold_tables
from scoregap.sources.lake import Lake
from scoregap.sources.tables import read_states, read_table

SOURCE = "candidates"
SCREENED_SOURCE = "screened_candidates"


def end_to_end_run(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Process all input years and return the three stored Gold tables, unpivoted to one row per metric value."""
    config = RunConfig(read_states(spark, data_dir))
    return unpivot_gold_tables(
        run_layers(
            Lake(spark, base), read_table(spark, data_dir, SOURCE), SOURCE, rules=config
        ).gold
    )


def gated_run(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    max_failed_percent: float = 1,
) -> DataFrame:
    """Load all years of `screened_candidates`, but publish Gold only from those that pass the quality gate."""
    raw_df = read_table(spark, data_dir, SCREENED_SOURCE)
    config = RunConfig(
        read_states(spark, data_dir), max_failed_percent=max_failed_percent
    )
    return unpivot_gold_tables(
        run_layers(Lake(spark, base), raw_df, SCREENED_SOURCE, rules=config).gold
    )


def run_report(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Run the pipeline without and then with the quality gate on the same lake, and return all its run reports."""
    lake = Lake(spark, base)
    end_to_end_run(spark, data_dir, lake.base)
    gated_run(spark, data_dir, lake.base)
    return read_runs(lake)


def layer_summary(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Process all input years, then count the rows actually stored in each layer."""
    lake = Lake(spark, base)
    run_layers(
        lake,
        read_table(spark, data_dir, SOURCE),
        SOURCE,
        rules=RunConfig(read_states(spark, data_dir)),
    )
    return count_stored_rows(lake)


def selected_years_run(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    years: Sequence[int] = (2021, 2022, 2023),
) -> DataFrame:
    """Load all input years, reprocess the requested ones, and return the income table for those years only."""
    lake = Lake(spark, base)
    raw_df = read_table(spark, data_dir, SOURCE)
    states = read_states(spark, data_dir)
    load_years(lake, raw_df, SOURCE, states)
    return run_layers(lake, raw_df, SOURCE, years, RunConfig(states)).gold[INCOME_TABLE]


def single_year_legacy_run(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    year: int = 2023,
    school_types: Mapping[int, str] = LEGACY_SCHOOL_TYPES,
) -> DataFrame:
    """Reproduce the legacy single-year state comparison, which treats school codes 1 and 2 as public."""
    config = RunConfig(
        read_states(spark, data_dir),
        school_types,
        gold_tables=(INCOME_TABLE, STATE_TABLE),
    )
    result = run_layers(
        Lake(spark, base), read_table(spark, data_dir, SOURCE), SOURCE, [year], config
    )
    return result.gold[STATE_TABLE].drop("nota_media_nao_informado")
