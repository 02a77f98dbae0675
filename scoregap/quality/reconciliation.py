"""Reconciliation reports over the stored lake data, for comparing layers and pipeline runs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from scoregap.functions.exact import exact_avg
from scoregap.functions.text import literal
from scoregap.layers.gold import INCOME_TABLE, MAIN_TABLES, STATE_TABLE, YEARLY_TABLE
from scoregap.layers.totals import roll_up
from scoregap.operators.frames import (
    aggregate,
    with_columns,
    create_local_table,
    project,
)
from scoregap.operators.staging import stage
from scoregap.schema import ESSAY_SCORE
from scoregap.sources.lake import Lake

log = logging.getLogger(__name__)

VALIDATION_REPORT = "gold_reconciliation"

_ROW_KEYS = {INCOME_TABLE: "faixa_renda", STATE_TABLE: "uf", YEARLY_TABLE: "ano"}


def unpivot_gold_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the main Gold tables into one long-format table with a row per numeric cell, including nulls."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        key = _ROW_KEYS[name]
        measures = {
            column: f"double({column})"
            for column, dtype in table.dtypes
            if dtype != "string" and column != key
        }
        wide_df = project(
            table, gold_table=literal(name), row_key=f"string({key})", **measures
        )
        return wide_df.unpivot(
            ["gold_table", "row_key"], None, "measure_name", "measure_value"
        )

    return reduce(
        DataFrame.unionByName,
        (unpivot_table(name, table) for name, table in tables.items()),
    )


@dataclass(frozen=True)
class ReconciliationResult:
    """The stored reconciliation report and the names of the Gold tables that need a refresh."""

    report: DataFrame
    outdated_tables: list[str]


def reconcile_gold(lake: Lake) -> ReconciliationResult:
    """Compare published Gold values with values recomputed from Silver and write the report. No layer is modified.

    Each cell is 'current', 'stale', 'missing' (absent from Gold) or 'left_over' (only in Gold). Expected values come
    from one full scan of Silver rather than the stored totals, so errors in those totals are also detected.
    """
    staged_totals = stage(roll_up(lake.silver.read()))
    cells_df = with_columns(
        unpivot_gold_tables(
            {name: build(staged_totals.frame) for name, build in MAIN_TABLES.items()}
        ),
        stored="false",
    )
    if published_tables := {
        name: lake.gold.read(name) for name in lake.gold.names() if name in MAIN_TABLES
    }:
        cells_df = cells_df.unionByName(
            with_columns(unpivot_gold_tables(published_tables), stored="true")
        )
    stored_expr = "max(if(stored, measure_value, NULL))"
    expected_expr = "max(if(stored, NULL, measure_value))"
    comparison_df = aggregate(
        cells_df,
        ["gold_table", "row_key", "measure_name"],
        stored_value=stored_expr,
        expected_value=expected_expr,
        cell_state=f"""
            CASE WHEN every(stored) THEN 'left_over' WHEN NOT any(stored) THEN 'missing'
                 WHEN {stored_expr} <=> {expected_expr} THEN 'current' ELSE 'stale' END""",
    )
    report_df = lake.reports.replace(VALIDATION_REPORT, comparison_df)
    staged_totals.release()
    outdated_tables = (
        aggregate(
            report_df.filter("cell_state <> 'current'"),
            [],
            names="collect_set(gold_table)",
        )
        .first()
        .names
    )
    if outdated_tables:
        log.warning(
            "these Gold tables need a refresh: %s", ", ".join(sorted(outdated_tables))
        )
    return ReconciliationResult(report_df, sorted(outdated_tables))


def count_stored_rows(lake: Lake) -> DataFrame:
    """Return row counts per layer and batch year, with layer totals and the exam years present in Silver.

    Counts come from the data files, not the receipts. An empty stored year or table has a count of 0.
    """
    gold_names = lake.gold.names()
    null_year_columns = dict.fromkeys(["batch_year", "ano"], "bigint(NULL)")
    layer_dfs = [
        project(
            lake.bronze.read(), "batch_year", layer_name="'bronze'", ano="bigint(NULL)"
        ),
        project(lake.silver.read(), "batch_year", "ano", layer_name="'silver'"),
        *(
            project(lake.gold.read(name), layer_name=literal(name), **null_year_columns)
            for name in gold_names
        ),
    ]
    counts_df = aggregate(
        reduce(DataFrame.unionByName, layer_dfs),
        ["layer_name", "batch_year", "ano"],
        rows="count(*)",
    )

    years_by_layer = {
        "bronze": lake.bronze.receipts(),
        "silver": lake.silver.receipts(),
        **dict.fromkeys(gold_names, ()),
    }
    zero_count_rows = [
        (layer, year, None, 0)
        for layer, years in years_by_layer.items()
        for year in (*years, None)
    ]
    zero_filled_df = counts_df.unionByName(
        create_local_table(lake.spark, zero_count_rows, dict(counts_df.dtypes))
    )
    with_totals_df = with_columns(
        zero_filled_df, batch_year="explode(array_distinct(array(batch_year, NULL)))"
    )
    return aggregate(
        with_totals_df,
        ["layer_name", "batch_year"],
        row_count="sum(rows)",
        exam_years="nullif(array_join(sort_array(collect_set(ano)), ','), '')",
    )


def control_totals(lake: Lake) -> DataFrame:
    """Return Bronze and Silver row counts and the Silver mean essay score per batch year, for comparing runs."""
    bronze_df = project(
        lake.bronze.read(), "batch_year", in_silver="false", essay="double(NULL)"
    )
    silver_df = project(
        lake.silver.read(), "batch_year", in_silver="true", essay=ESSAY_SCORE
    )
    return aggregate(
        bronze_df.union(silver_df),
        ["batch_year"],
        bronze_rows="count_if(NOT in_silver)",
        silver_rows="count_if(in_silver)",
        nota_media_redacao=exact_avg("essay"),
    )
