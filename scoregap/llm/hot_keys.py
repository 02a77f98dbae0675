"""Aggregations that are joined back to their source rows on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoregap.operators.frames import aggregate, project


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate by `keys`, keeping the result eligible for skew join optimization. The first key must be numeric.

    Adaptive query execution splits skewed join partitions only if both sides come directly from a shuffle. A join
    would reuse the aggregate's partitioning, so the first key is re-emitted as a measure to force a new shuffle.
    """
    first_key, *other_keys = keys
    aggregated = aggregate(df, keys, _key=f"max({first_key})", **measures)
    return project(aggregated, *other_keys, *measures, **{first_key: "_key"})
