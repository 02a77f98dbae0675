"""Common DataFrame helpers that take SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoregap import limits
from scoregap.functions.text import to_ddl, quoted


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Fail fast if any required columns are missing. The check is case-insensitive, as in Spark."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_cols)}")


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` columns, followed by the derived `columns`."""
    return df.selectExpr(
        *kept,
        *(f"{expression} AS {quoted(name)}" for name, expression in columns.items()),
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    agg_exprs = (
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in measures.items()
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the given columns, filling missing ones with nulls of the given type."""
    existing_cols = {name.lower() for name in df.columns}
    columns = {
        name: (
            quoted(name)
            if name.lower() in existing_cols
            else f"CAST(NULL AS {column_types[name]})"
        )
        for name in column_types
    }
    return project(df, **columns)


def select_prefixed(df: DataFrame, prefix: str, *kept: str) -> DataFrame:
    """Select the `kept` columns and all other columns whose names start with `prefix`."""
    prefixed_cols = (
        name for name in df.columns if name.startswith(prefix) and name not in kept
    )
    return df.selectExpr(*map(quoted, (*kept, *prefixed_cols)))


def sort_report(report_df: DataFrame, *order_by: str) -> DataFrame:
    """Sort a small report (one row per band, state or year) into a single partition, ascending with nulls last."""
    return report_df.coalesce(1).sortWithinPartitions(
        *(F.expr(key).asc_nulls_last() for key in order_by)
    )


def _to_arrow(
    rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> tuple[pa.Table, StructType]:
    schema = StructType.fromDDL(to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema)), schema


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from Python rows, with a size known to the optimizer."""
    return spark.createDataFrame(*_to_arrow(rows, column_types))


def create_local_lookup(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a lookup DataFrame from Python rows, with a broadcast hint if it is within the broadcast limits."""
    arrow_table, schema = _to_arrow(rows, column_types)
    lookup_df = spark.createDataFrame(arrow_table, schema)
    can_broadcast = len(arrow_table) <= limits.MAX_BROADCAST_ROWS.get(
        spark
    ) and arrow_table.nbytes <= limits.MAX_BROADCAST_BYTES.get(spark)
    return F.broadcast(lookup_df) if can_broadcast else lookup_df
