"""Assign global row numbers ordered by any columns, without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoregap.operators.frames import aggregate, with_columns, create_local_table
from scoregap.operators.staging import stage


def with_global_row_number(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a 0-based row `number`. The input must be range-partitioned and sorted without ties.

    Each partition is numbered locally and offset by the row count of the preceding partitions. Only one row per
    partition is collected to the driver.
    """
    indexed = stage(
        with_columns(
            df, _part="spark_partition_id()", _place="monotonically_increasing_id()"
        )
    ).frame
    partition_stats = sorted(
        aggregate(indexed, ["_part"], first="min(_place)", size="count(*)").collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    ]
    lookup = F.broadcast(
        create_local_table(df.sparkSession, offsets, {"_part": "int", "_shift": "long"})
    )
    return with_columns(indexed.join(lookup, "_part"), number="_place + _shift").drop(
        "_part", "_place", "_shift"
    )
