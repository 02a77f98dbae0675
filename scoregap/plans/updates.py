"""Jobs that run an initial load and then apply corrections: reissued years and late results."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.layers.gold import STATE_TABLE
from scoregap.layers.late_results import with_merge_action
from scoregap.operators.frames import conform_to_schema, project
from scoregap.operators.staging import stage
from scoregap.plans import steps
from scoregap.plans.runs import RunConfig, load_years, rebuild, run_layers
from scoregap.quality.reconciliation import reconcile_gold
from scoregap.schema import SILVER_TYPES, text_types
from scoregap.sources.lake import Lake
from scoregap.sources.tables import read_states, read_table

_SILVER_LINEAGE_TYPES = (
    {"batch_year": "bigint", "row_id": "bigint"} | SILVER_TYPES | text_types("_source")
)


def _load_table(lake: Lake, data_dir: str, table: str) -> None:
    load_years(
        lake,
        read_table(lake.spark, data_dir, table),
        table,
        read_states(lake.spark, data_dir),
    )


def year_reload(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Overwrite only the year partitions present in `candidate_reissues`, and return the full Silver table."""
    lake = Lake(spark, base)
    _load_table(lake, data_dir, "candidates")
    _load_table(lake, data_dir, "candidate_reissues")
    return conform_to_schema(lake.silver.read(), _SILVER_LINEAGE_TYPES)


def gold_refresh_after_reload(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Refresh Gold after a reissue, reading only the reissued years. Return each state's new and previous gap."""
    lake = Lake(spark, base)
    _load_table(lake, data_dir, "candidates")
    # Snapshot the current gaps first, because the next refresh overwrites the stored table.
    previous_df = stage(
        project(
            steps.refresh_gold(lake)[STATE_TABLE],
            "uf",
            previous_gap="gap_privada_publica",
        )
    ).frame
    _load_table(lake, data_dir, "candidate_reissues")
    return steps.refresh_gold(lake)[STATE_TABLE].join(previous_df, "uf", "left")


def late_results_upsert(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert `late_results` into Silver, and return the table with each row's `merge_action`."""
    lake = Lake(spark, base)
    states = read_states(spark, data_dir)
    steps.store_silver(lake, read_table(spark, data_dir, "candidates"), states)
    steps.merge_late_results(lake, read_table(spark, data_dir, "late_results"), states)
    return conform_to_schema(
        with_merge_action(lake.silver.read()), SILVER_TYPES | text_types("merge_action")
    )


def rebuild_from_bronze(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Apply a reissue and late results, rebuild Silver and Gold from Bronze and the corrections, and return Silver."""
    lake = Lake(spark, base)
    config = RunConfig(read_states(spark, data_dir))
    run_layers(
        lake, read_table(spark, data_dir, "candidates"), "candidates", rules=config
    )
    _load_table(lake, data_dir, "candidate_reissues")
    steps.merge_late_results(
        lake, read_table(spark, data_dir, "late_results"), config.states
    )
    return conform_to_schema(rebuild(lake, config).silver, _SILVER_LINEAGE_TYPES)


def gold_reconciliation(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish Gold, upsert `late_results` into Silver only, and reconcile the published metrics against Silver."""
    lake = Lake(spark, base)
    config = RunConfig(read_states(spark, data_dir))
    run_layers(
        lake, read_table(spark, data_dir, "candidates"), "candidates", rules=config
    )
    steps.merge_late_results(
        lake, read_table(spark, data_dir, "late_results"), config.states
    )
    return reconcile_gold(lake).report
