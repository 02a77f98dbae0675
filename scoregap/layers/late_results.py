"""Upsert late-arriving results (regraded exams and late registrations) into Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoregap.layers import silver
from scoregap.operators.dedup import partition_by_clause
from scoregap.operators.frames import with_columns, project
from scoregap.operators.staging import StagedTable
from scoregap.schema import REGISTRATION_KEY

# Precedence per registration: late results override the initial load. Initial rows are ranked by lowest `row_id`,
# and late results by latest release, then highest message number. Arrival order has no effect.
NEWEST_FIRST = ("released_at DESC NULLS LAST", "row_id DESC")
MERGE_PRECEDENCE = (
    "merge_action = 'kept'",
    "if(merge_action = 'kept', row_id, NULL)",
    *NEWEST_FIRST,
)

REGISTRATION_WINDOW = partition_by_clause(REGISTRATION_KEY)

# The retained row's `merge_action`, derived from all rows with the same registration key.
MERGE_ACTION_EXPR = f"""
    CASE WHEN every(merge_action = 'kept') OVER ({REGISTRATION_WINDOW}) THEN 'kept'
         WHEN every(merge_action = 'inserted') OVER ({REGISTRATION_WINDOW}) THEN 'inserted'
         ELSE 'updated' END"""


def get_rejected_results(late_raw_df: DataFrame) -> DataFrame:
    """Return the late rows that fail validation, with their `reject_reason`."""
    reason = f"coalesce({silver.REJECT_REASON_EXPR}, if(nu_inscricao IS NULL, 'missing_id', NULL))"
    return with_columns(late_raw_df, reject_reason=reason).filter(
        "reject_reason IS NOT NULL"
    )


def latest_results(
    late_raw_df: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid result per registration as a Silver row, marked 'inserted' until matched in a merge."""
    latest_df = silver.clean(
        late_raw_df.filter("nu_inscricao IS NOT NULL"), states, order=NEWEST_FIRST
    )
    return with_columns(latest_df, merge_action="'inserted'")


def with_merge_action(silver_df: DataFrame) -> DataFrame:
    """Default `merge_action` to 'kept' for Silver rows unaffected by late results."""
    existing_action = "merge_action" if "merge_action" in silver_df.columns else "NULL"
    return with_columns(silver_df, merge_action=f"coalesce({existing_action}, 'kept')")


def filter_by_registration(df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a null-safe `left_semi` or `left_anti` join to `other_df` on the registration key."""
    keys_df = project(other_df, **{f"other_{name}": name for name in REGISTRATION_KEY})
    return df.join(
        keys_df,
        F.expr(" AND ".join(f"{name} <=> other_{name}" for name in REGISTRATION_KEY)),
        how,
    )


def _resolve_merge_conflicts(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per registration. Both inputs are unique by key, so groups have at most two rows."""
    row_number = f"row_number() OVER ({REGISTRATION_WINDOW} ORDER BY {', '.join(MERGE_PRECEDENCE)})"
    combined_df = target_df.unionByName(updates_df, allowMissingColumns=True)
    return (
        with_columns(combined_df, _place=row_number, merge_action=MERGE_ACTION_EXPR)
        .filter("_place = 1")
        .drop("_place")
    )


def merge(target_df: DataFrame, staged_updates: StagedTable) -> DataFrame:
    """Upsert staged `latest_results` into Silver. `merge_action` records each row's change since the initial load.

    Small update sets are broadcast, so unmatched Silver rows are not shuffled. Larger sets are merged in a single
    shuffle. The merge is idempotent: applying the same or older results again has no effect.
    """
    target_df, updates_df = with_merge_action(target_df), silver.align_to_stored_schema(
        staged_updates.frame, target_df
    )
    if not staged_updates.fits_broadcast():
        return _resolve_merge_conflicts(target_df, updates_df)
    broadcast_df = F.broadcast(staged_updates.frame)
    merged_df = _resolve_merge_conflicts(
        filter_by_registration(target_df, broadcast_df, "left_semi"), updates_df
    )
    return filter_by_registration(target_df, broadcast_df, "left_anti").unionByName(
        merged_df, allowMissingColumns=True
    )
