"""Run ad hoc SQL queries against the stored layers and export the results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import NOT_STATED
from scoregap.functions.text import literal, quoted
from scoregap.layers.gold import INCOME_TABLE, STATE_TABLE
from scoregap.layers.silver import MEAN_SCORE, with_mean_score
from scoregap.operators.frames import with_columns
from scoregap.plans.runs import RunConfig, run_layers
from scoregap.plans.steps import read_complete_silver
from scoregap.schema import FULL_SILVER_TYPES
from scoregap.sources.lake import Lake
from scoregap.sources.stored import UnfinishedYearsError
from scoregap.sources.tables import read_states, read_table

log = logging.getLogger(__name__)

CANDIDATES_WITH_GOLD_QUERY = f"""
    SELECT row_id, batch_year, numero_inscricao, silver.uf, silver.faixa_renda, nota_media,
           nota_media_geral AS band_mean, nota_media - nota_media_geral AS band_difference,
           gap_privada_publica AS state_gap
    FROM silver
    LEFT JOIN {INCOME_TABLE} AS bands ON silver.faixa_renda = coalesce(bands.faixa_renda, {literal(NOT_STATED)})
    LEFT JOIN {STATE_TABLE} AS states ON silver.uf = states.uf"""


def _add_standard_columns(silver_df: DataFrame) -> DataFrame:
    """Add missing Silver columns as nulls and compute the mean score if absent, so a query works on any lake."""
    missing_columns = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in FULL_SILVER_TYPES.items()
        if name not in silver_df.columns
    }
    return with_columns(
        silver_df if MEAN_SCORE in silver_df.columns else with_mean_score(silver_df),
        **missing_columns,
    )


def query_lake(lake: Lake, statement: str) -> DataFrame:
    """Run a SQL query that can reference `silver`, the Gold tables and the stored reports by name.

    The names are bound as CTEs scoped to this statement. A statement that would modify a table is a syntax error.
    """
    stores_by_table = {
        name: store for store in (lake.reports, lake.gold) for name in store.names()
    }
    tables = {
        name: store.read(name)
        for name, store in stores_by_table.items()
        if name.lower() in statement.lower()
    }
    try:
        tables["silver"] = _add_standard_columns(read_complete_silver(lake))
    except UnfinishedYearsError as exc:
        log.warning("only Gold and the reports can be queried: %s", exc)
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{table_{name}}})" for name in tables
    )
    escaped_statement = (
        statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    )
    table_bindings = {f"table_{name}": table for name, table in tables.items()}
    return lake.spark.sql(
        f"{'WITH' if ctes else ''} {ctes} ({escaped_statement}\n)", **table_bindings
    )


def export_query(lake: Lake, statement: str, name: str) -> DataFrame:
    """Overwrite the report `name` with the full query result and return the stored report."""
    return lake.reports.replace(name, query_lake(lake, statement))


def sql_result_export(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    statement: str = CANDIDATES_WITH_GOLD_QUERY,
    name: str = "candidates_beside_gold",
) -> DataFrame:
    """Build the layers with candidate mean scores and export a query result (by default, Silver joined to Gold)."""
    lake = Lake(spark, base)
    run_config = RunConfig(read_states(spark, data_dir), mean_score=True)
    run_layers(
        lake, read_table(spark, data_dir, "candidates"), "candidates", rules=run_config
    )
    return export_query(lake, statement, name)
