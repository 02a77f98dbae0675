"""Window expressions for aggregated tables.

Each window partition runs in a single task, so use these only for small partitions of bands, states or years. To
rank or number candidates, schools or municipalities, use `scoregap.operators.ordering`.
"""

from collections.abc import Sequence


def _over(partition_by: Sequence[str], order_by: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''})"


def rank_descending(value: str, partition_by: Sequence[str] = ()) -> str:
    """Rank in descending order, starting at 1. Ties share a rank and leave a gap; nulls sort last."""
    return f"bigint(rank() {_over(partition_by, f'{value} DESC NULLS LAST')})"


def baseline(value: str, order_by: str, partition_by: Sequence[str] = ()) -> str:
    """Return the first value in the window, even if it is null. Rows with a null `order_by` sort last."""
    return f"first_value({value}) {_over(partition_by, f'{order_by} NULLS LAST')}"


def change_from_baseline(
    value: str, order_by: str, partition_by: Sequence[str] = ()
) -> str:
    """Return the value minus its `baseline`."""
    return f"({value} - {baseline(value, order_by, partition_by)})"


def change_from_previous(
    value: str, order_by: str, partition_by: Sequence[str] = ()
) -> str:
    """Return the change from the previous available row, or null for the first row."""
    return f"({value} - lag({value}) {_over(partition_by, f'{order_by} NULLS LAST')})"


def group_sum(value: str, partition_by: Sequence[str] = ()) -> str:
    """Sum the values in the window partition."""
    return f"sum({value}) {_over(partition_by)}"


def group_count(value: str, partition_by: Sequence[str] = ()) -> str:
    """Count the non-null values in the window partition."""
    return f"count({value}) {_over(partition_by)}"


def percent_of_group(value: str, partition_by: Sequence[str] = ()) -> str:
    """Return the value as an unrounded percentage of its partition's sum, or null if the sum is zero."""
    return f"try_divide(100D * {value}, {group_sum(value, partition_by)})"
