"""Structured Streaming jobs. Each returns a writer; optionally set a trigger, then call `start()`.

Each job stores its checkpoint and state in `<lake>/streams/<name>`.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from scoregap.functions.text import count_true, to_ddl, literal
from scoregap.layers import late_results, silver
from scoregap.operators.frames import aggregate, with_columns, sort_report, project
from scoregap.plans.steps import compact_silver, refresh_gold
from scoregap.schema import RAW_TYPES, text_types
from scoregap.session import use_rocksdb_state_store
from scoregap.sources.files import FileStore
from scoregap.sources.lake import Lake
from scoregap.sources.stored import TableStore
from scoregap.streaming.increments import apply_increment, add_previous_versions

BRONZE_STREAM = "bronze"
CANDIDATES_STREAM = "candidates"
LATE_RESULTS_STREAM = "late_results"
DAILY_INTAKE = "daily_intake"

# Trade-off: compaction rewrites each year with pending increments, but each pending increment adds files to read.
COMPACTION_THRESHOLD = 50


def read_inbox(
    spark: SparkSession, input_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream raw Parquet files from `input_dir` recursively, reading about `max_bytes` per micro-batch."""
    reader = spark.readStream.schema(to_ddl(RAW_TYPES)).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(input_dir)


def _checkpoint_path(lake: Lake, name: str) -> str:
    return f"{lake.base}/streams/{name}/checkpoint"


def _create_writer(stream: DataFrame, lake: Lake, name: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", _checkpoint_path(lake, name))


def _bronze_path(lake: Lake) -> str:
    return f"{lake.base}/streams/{BRONZE_STREAM}/rows"


def append_bronze(raw_stream: DataFrame, lake: Lake, source: str) -> DataStreamWriter:
    """Append each incoming row to Bronze exactly once, with its source and micro-batch timestamp."""
    ingested_at_expr = """date_format(convert_timezone('UTC', localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""
    audited_stream = with_columns(
        raw_stream, _source=literal(source), _ingested_at=ingested_at_expr
    )
    writer = (
        _create_writer(audited_stream, lake, BRONZE_STREAM)
        .format("parquet")
        .partitionBy("batch_year")
    )
    return writer.option("path", _bronze_path(lake))


def read_streamed_bronze(lake: Lake) -> DataFrame:
    """Read the rows committed by `append_bronze`."""
    column_types = RAW_TYPES | text_types("_source", "_ingested_at")
    return (
        lake.spark.read.schema(to_ddl(column_types))
        .parquet(_bronze_path(lake))
        .select(*column_types)
    )


def _build_upsert_writer(
    stream: DataFrame,
    lake: Lake,
    name: str,
    to_silver: Callable[[DataFrame], DataFrame],
    gold_tables: Sequence[str],
    fold_after: int,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into Silver and refreshes Gold.

    Silver is compacted once `fold_after` increments are pending. Every step is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A job restarted with a new checkpoint counts as a different stream, because its state has no previous rows.
        query_id = json.loads(
            FileStore(lake.spark, _checkpoint_path(lake, name)).read_note("metadata")
        )["id"]
        apply_increment(lake, f"{name} {query_id}", batch_id, to_silver(batch_df))
        if len(lake.silver.backlog().pending) >= fold_after:
            compact_silver(lake)
        if gold_tables:
            refresh_gold(lake, tables=gold_tables)

    return (
        _create_writer(stream, lake, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def stream_candidates(
    raw_stream: DataFrame,
    lake: Lake,
    states: DataFrame | None = None,
    gold_tables: Sequence[str] = (),
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Upsert incoming candidates into Silver and refresh the given Gold tables.

    Each registration is deduplicated to its valid row with the lowest `row_id`, regardless of arrival order. Late
    results keep precedence. If the session has no state store configured, it is set to RocksDB, which also affects
    streams started later in that session.
    """
    use_rocksdb_state_store(raw_stream.sparkSession)
    to_silver = partial(silver.label, states=states)
    versioned_stream = add_previous_versions(silver.parse_valid_rows(raw_stream))
    return _build_upsert_writer(
        versioned_stream, lake, CANDIDATES_STREAM, to_silver, gold_tables, fold_after
    )


def stream_late_results(
    late_stream: DataFrame,
    lake: Lake,
    states: DataFrame | None = None,
    gold_tables: Sequence[str] = (),
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Upsert incoming late results into Silver and refresh the given Gold tables.

    Duplicate messages and older versions that arrive out of order are ignored.
    """
    to_silver = partial(late_results.latest_results, states=states)
    return _build_upsert_writer(
        late_stream, lake, LATE_RESULTS_STREAM, to_silver, gold_tables, fold_after
    )


def daily_intake(raw_df: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Count total and valid rows per batch year and release day, adding the counts of an `earlier` report if given."""
    counts_df = project(
        raw_df,
        "batch_year",
        release_day="date(released_at)",
        row_count="1L",
        valid_rows=count_true([silver.IS_VALID]),
    )
    if earlier is not None:
        counts_df = counts_df.unionByName(earlier.drop("pct_valid"))
    daily_df = aggregate(
        counts_df,
        ["batch_year", "release_day"],
        row_count="sum(row_count)",
        valid_rows="sum(valid_rows)",
    )
    return with_columns(daily_df, pct_valid="100D * valid_rows / row_count")


def monitor_intake(raw_stream: DataFrame, lake: Lake) -> DataStreamWriter:
    """Update the `daily_intake` report incrementally. The state is one row per day, so no watermark is needed.

    State alternates between two small tables, so a replayed micro-batch can still read the previous totals.
    """
    totals_store = TableStore(lake.spark, f"{lake.base}/streams/{DAILY_INTAKE}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = (
            totals_store.read(f"turn_{(batch_id - 1) % 2}") if batch_id else None
        )
        totals_df = totals_store.replace(
            f"turn_{batch_id % 2}", daily_intake(batch_df, previous_df)
        )
        lake.reports.replace(
            DAILY_INTAKE, sort_report(totals_df, "batch_year", "release_day")
        )

    return _create_writer(raw_stream, lake, DAILY_INTAKE).foreachBatch(process_batch)
