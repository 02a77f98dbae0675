"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoregap.operators.frames import with_columns


def partition_by_clause(keys: Sequence[str]) -> str:
    """Build the PARTITION BY clause for a window with many small groups.

    A hash of the keys comes first because Spark's sort is fast only when the eight-byte prefix of the first sort
    column differs between rows. Years and registration ids share their prefixes.
    """
    keys_sql = ", ".join(keys)
    return f"PARTITION BY hash({keys_sql}), {keys_sql}"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    position_col: str = "sort_position",
) -> DataFrame:
    """Return the first `n` rows per key by `order_by` (SQL sort terms), numbered from 1. Null keys compare equal.

    Spark applies the limit in each task before the shuffle, so even a heavily skewed key shuffles only `n` rows
    per task. This applies up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 rows).
    """
    window = f"{partition_by_clause(keys)} ORDER BY {', '.join(order_by)}"
    top_n_df = with_columns(
        df, **{position_col: f"row_number() OVER ({window})"}
    ).filter(f"{position_col} <= {n}")
    return with_columns(top_n_df, **{position_col: f"bigint({position_col})"})


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by` regardless of physical row order."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
