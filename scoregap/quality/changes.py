"""Change detection between two deliveries, at batch and registration level."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.functions.text import is_in
from scoregap.layers import bronze, silver
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import run_concurrently
from scoregap.schema import PARSED_TYPES, REGISTRATION_KEY
from scoregap.sources.lake import Lake, count_rows_by_year
from scoregap.sources.tables import read_table

_COMPARED_COLUMNS = sorted(set(PARSED_TYPES) - set(REGISTRATION_KEY))


def store_fingerprints(lake: Lake, raw_df: DataFrame, source: str) -> DataFrame:
    """Write batch fingerprints to the `fingerprints_<source>` report to avoid rescanning the raw rows."""
    return lake.reports.replace(
        f"fingerprints_{source}",
        bronze.compute_batch_fingerprints(bronze.cast_columns_to_string(raw_df)),
    )


def compare_fingerprints(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each batch year in either delivery as 'unchanged', 'changed', 'not_resent' or 'new'."""
    return project(
        old_df.alias("old").join(new_df.alias("new"), "batch_year", "full"),
        "batch_year",
        old_rows="coalesce(old.row_count, 0)",
        new_rows="coalesce(new.row_count, 0)",
        old_hash="old.content_hash",
        new_hash="new.content_hash",
        batch_state="""
            CASE WHEN old.content_hash IS NULL THEN 'new'
                 WHEN new.content_hash IS NULL THEN 'not_resent'
                 WHEN old.content_hash = new.content_hash THEN 'unchanged'
                 ELSE 'changed' END""",
    )


def changed_registrations(old_raw_df: DataFrame, new_raw_df: DataFrame) -> DataFrame:
    """Return the Silver registrations that reloading the years in `new_raw_df` would add, remove or change.

    Both deliveries are deduplicated and matched in a single aggregation, which costs one shuffle instead of three.
    """
    replaced_df = old_raw_df.filter(is_in("batch_year", count_rows_by_year(new_raw_df)))
    old_df, new_df = (
        project(
            silver.parse_valid_rows(raw_df),
            *REGISTRATION_KEY,
            "row_id",
            *_COMPARED_COLUMNS,
            is_new=is_new_expr,
        )
        for raw_df, is_new_expr in ((replaced_df, "false"), (new_raw_df, "true"))
    )
    # Use the hash as the first grouping key to speed up the aggregation's sort, as in `operators.dedup`.
    combined_df = with_columns(
        old_df.unionByName(new_df), _hash=f"hash({', '.join(REGISTRATION_KEY)})"
    )
    first_row_expr = f"min_by(struct(row_id, {', '.join(_COMPARED_COLUMNS)}), row_id)"
    pairs_df = aggregate(
        combined_df,
        ["_hash", *REGISTRATION_KEY],
        old=f"{first_row_expr} FILTER (WHERE NOT is_new)",
        new=f"{first_row_expr} FILTER (WHERE is_new)",
    )
    unchanged_expr = " AND ".join(
        f"old.{name} <=> new.{name}" for name in _COMPARED_COLUMNS
    )
    changed_name_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in _COMPARED_COLUMNS
    )
    return project(
        pairs_df.filter(f"NOT ({unchanged_expr})"),
        *REGISTRATION_KEY,
        change_type="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END",
        changed_columns=f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_name_exprs}))",
        old_row_id="old.row_id",
        new_row_id="new.row_id",
    )


def batch_change_detection(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Detect which yearly batches differ between `candidates` and `candidate_reissues`."""
    lake = Lake(spark, base)
    old_df, new_df = run_concurrently(
        spark,
        lambda table: store_fingerprints(
            lake, read_table(spark, data_dir, table), table
        ),
        ["candidates", "candidate_reissues"],
    )
    return compare_fingerprints(old_df, new_df)


def reissue_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registrations that `candidate_reissues` adds, removes or changes."""
    old_df, new_df = (
        read_table(spark, data_dir, table)
        for table in ("candidates", "candidate_reissues")
    )
    return changed_registrations(old_df, new_df)
