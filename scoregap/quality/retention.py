"""Retention rates and rejection reasons for Silver cleaning. Uneven retention across groups biases the score gaps."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoregap.functions.exact import round_half_even
from scoregap.layers import silver
from scoregap.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    project,
)
from scoregap.operators.lookup import Lookup, join_lookups, filter_possible_matches
from scoregap.operators.staging import StagedTable, stage
from scoregap.schema import text_types
from scoregap.sources.lake import Lake
from scoregap.sources.tables import read_states, read_table

REJECTED_ROWS = "rejected_rows"

_DIMENSIONS = ["faixa_renda", "tipo_escola", "regiao"]
_ROW_KEYS = ["row_id", "batch_year"]


def _count_before_and_after_cleaning(
    raw_df: DataFrame, states: DataFrame | None, group_keys: list[str]
) -> DataFrame:
    """Count rows per group before and after cleaning. The raw count reads only the group keys' source columns."""
    labelled_df = project(
        silver.label(silver.parse(raw_df), states), *group_keys, kept="false"
    )
    cleaned_df = project(silver.clean(raw_df, states), *group_keys, kept="true")
    combined_df = labelled_df.unionByName(cleaned_df)
    return aggregate(
        combined_df,
        group_keys,
        linhas_antes="count_if(NOT kept)",
        linhas_depois="count_if(kept)",
    )


def yearly_retention(raw_df: DataFrame) -> DataFrame:
    """Return row counts before and after cleaning per batch year, with the retention percentage to one decimal."""
    counts_df = _count_before_and_after_cleaning(raw_df, None, ["batch_year"])
    return with_columns(
        counts_df,
        pct_retido=round_half_even("100 * linhas_depois", divisor="linhas_antes"),
    )


def group_retention(raw_df: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Return before/after row counts and retention percentage per batch year and income band, school type or region."""
    group_counts_df = _count_before_and_after_cleaning(
        raw_df, states, ["batch_year", *_DIMENSIONS]
    )
    counts_df = aggregate(
        group_counts_df.unpivot(
            ["batch_year", "linhas_antes", "linhas_depois"],
            _DIMENSIONS,
            "dimension_name",
            "group_label",
        ),
        ["batch_year", "dimension_name", "group_label"],
        linhas_antes="sum(linhas_antes)",
        linhas_depois="sum(linhas_depois)",
    )
    return with_columns(counts_df, pct_retido="100D * linhas_depois / linhas_antes")


def _find_dropped_duplicates(raw_df: DataFrame) -> tuple[StagedTable, list[int]]:
    """Return the keys and `kept_row_id` of valid rows dropped by deduplication, and all batch years, in one scan."""
    # concat_ws skips nulls, so a null registration id still produces a non-null join key.
    dedup_key_expr = (
        f"if({silver.IS_VALID}, concat_ws(':', batch_year, nu_inscricao), NULL)"
    )
    staged_keys = stage(
        project(raw_df, "row_id", "batch_year", id=dedup_key_expr),
        years="to_json(collect_set(batch_year))",
    )
    valid_df = staged_keys.frame.filter("id IS NOT NULL")
    duplicate_keys_df = aggregate(
        valid_df, ["id"], kept_row_id="min(row_id)", copies="count(*)"
    ).filter("copies > 1")
    matched_df = join_lookups(
        valid_df, Lookup(duplicate_keys_df, ["id"], count_column="copies")
    )
    dropped_duplicates = stage(
        matched_df.filter("row_id <> kept_row_id").select(*_ROW_KEYS, "kept_row_id")
    )
    staged_keys.release()
    return dropped_duplicates, sorted(json.loads(staged_keys.measures["years"]))


def _add_rejection_reasons(
    raw_df: DataFrame, dropped_duplicates: StagedTable
) -> DataFrame:
    """Return the rejected rows with their `reject_reason`.

    Broadcast `dropped_duplicates` if it is small enough. Otherwise, prefilter the valid rows with a broadcast
    bitmap so that only possible matches are shuffled.
    """
    if dropped_duplicates.fits_broadcast():
        flagged_df = raw_df.join(
            F.broadcast(dropped_duplicates.frame), _ROW_KEYS, "left"
        )
    else:
        duplicates_df = filter_possible_matches(
            raw_df.filter(silver.IS_VALID), dropped_duplicates.frame, "row_id"
        ).join(dropped_duplicates.frame, _ROW_KEYS)
        flagged_df = raw_df.filter(f"{silver.IS_VALID} IS NOT TRUE").unionByName(
            duplicates_df, allowMissingColumns=True
        )
    reason_expr = f"if(kept_row_id IS NULL, {silver.REJECT_REASON_EXPR}, 'duplicate')"
    return with_columns(flagged_df, reject_reason=reason_expr).filter(
        "reject_reason IS NOT NULL"
    )


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from Silver, with `reject_reason` and, for duplicates, `kept_row_id`."""
    return _add_rejection_reasons(raw_df, _find_dropped_duplicates(raw_df)[0])


def retention_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row retention after cleaning for each yearly batch of `candidates`."""
    return yearly_retention(read_table(spark, data_dir, "candidates"))


def retention_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row retention after cleaning for `candidates` by income band, school type and region."""
    return group_retention(
        read_table(spark, data_dir, "candidates"), read_states(spark, data_dir)
    )


def silver_rejects(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Quarantine the rejected `candidates` rows with all columns, and return their ids and rejection reasons."""
    raw_df = read_table(spark, data_dir, "candidates")
    quarantine = Lake(spark, base).quarantine(REJECTED_ROWS)
    dropped_duplicates, years = _find_dropped_duplicates(raw_df)
    quarantine.replace(_add_rejection_reasons(raw_df, dropped_duplicates), years)
    dropped_duplicates.release()
    output_types = {"row_id": "bigint", "batch_year": "bigint"} | text_types(
        "nu_inscricao", "reject_reason"
    )
    return conform_to_schema(
        quarantine.read(years), output_types | {"kept_row_id": "bigint"}
    )
