"""As-of join: match each row to the version of a record that was in effect at the time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoregap.operators.dedup import keep_first
from scoregap.operators.frames import with_columns
from scoregap.operators.lookup import Lookup, join_lookups


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    row_period: str,
    version_period: str,
    prefer: Sequence[str],
) -> DataFrame:
    """Left join each row to the latest version of its key at or before the row's period.

    Periods are coarse, such as years. Versions within a period are deduplicated, keeping the first by `prefer`. A
    null key or period on either side never matches. Versions are converted to non-overlapping intervals, so the
    join returns exactly one row per input row and needs no deduplication afterwards.
    """
    valid_df = versions_df.filter(f"{key} IS NOT NULL AND {version_period} IS NOT NULL")
    deduped_df = keep_first(valid_df, [key, version_period], prefer)
    intervals_df = with_columns(
        deduped_df,
        _until=f"lead({version_period}) OVER (PARTITION BY {key} ORDER BY {version_period})",
    )
    range_condition = f"{version_period} <= {row_period} AND (_until IS NULL OR {row_period} < _until)"
    return join_lookups(df, Lookup(intervals_df, [key], range_condition)).drop("_until")
