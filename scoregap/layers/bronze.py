"""Bronze layer: all raw rows as strings, with their source, ingestion time and batch fingerprint."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from scoregap.functions.hashing import fingerprint
from scoregap.functions.parsing import cast_to_string
from scoregap.functions.text import literal, map_values, quoted
from scoregap.operators.frames import aggregate, with_columns, project, require_columns
from scoregap.schema import DELIVERY_TYPES, EXAM_COLUMNS


def cast_columns_to_string(raw_df: DataFrame) -> DataFrame:
    """Lowercase the column names and cast all columns except delivery metadata to string."""
    require_columns(raw_df, ("batch_year", *EXAM_COLUMNS))
    columns = {
        name.lower(): (
            quoted(name)
            if name.lower() in DELIVERY_TYPES
            else cast_to_string(quoted(name), dtype)
        )
        for name, dtype in raw_df.dtypes
    }
    return project(raw_df, **columns)


def compute_batch_fingerprints(df: DataFrame) -> DataFrame:
    """Compute `row_count` and an order-independent `content_hash` of the exam columns per batch year."""
    return aggregate(
        df, ["batch_year"], row_count="count(*)", content_hash=fingerprint(EXAM_COLUMNS)
    )


def format_ingestion_time(timestamp: datetime | None = None) -> str:
    """Format a timestamp (default: now) as ISO-8601 without an offset. Timezone-aware values are converted to UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp.isoformat(timespec="microseconds")


def with_audit_columns(
    df: DataFrame,
    source: str,
    hashes_by_year: Mapping[int, str],
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Add audit columns for the source, the ingestion time and the batch year's fingerprint."""
    return with_columns(
        df,
        _source=literal(source),
        _ingested_at=literal(format_ingestion_time(ingested_at)),
        _file_hash=f"string({map_values('batch_year', hashes_by_year)})",
    )


def filter_accepted_rows(bronze_df: DataFrame) -> DataFrame:
    """Drop Bronze rows from CSV files that were rejected for missing exam columns."""
    return (
        bronze_df.filter("_refused IS NOT TRUE").drop("_refused")
        if "_refused" in bronze_df.columns
        else bronze_df
    )
