"""Incremental upserts into Silver: determine which incoming rows take precedence and which rows they supersede."""

import json
import sys
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from scoregap.functions.text import is_in
from scoregap.layers.late_results import (
    MERGE_ACTION_EXPR,
    MERGE_PRECEDENCE,
    REGISTRATION_WINDOW,
    with_merge_action,
)
from scoregap.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    project,
)
from scoregap.operators.lookup import filter_possible_matches
from scoregap.operators.staging import stage
from scoregap.plans.steps import find_stale_years, require_current_silver
from scoregap.schema import (
    FULL_SILVER_TYPES,
    LABEL_COLUMNS,
    REGISTRATION_KEY,
    SCORES,
    TOTALS_GROUP_KEYS,
)
from scoregap.sources.lake import Lake

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns of an existing row that are needed to resolve merge precedence and update Gold.
_EXISTING_ROW_COLUMNS = (
    *TOTALS_GROUP_KEYS,
    *SCORES,
    "numero_inscricao",
    "row_id",
    "released_at",
    "merge_action",
)

# The Silver schema without label columns. `row_id` comes first, so version structs are ordered by it.
_VERSION_TYPES = {
    name: dtype
    for name, dtype in FULL_SILVER_TYPES.items()
    if name not in LABEL_COLUMNS
}

# Bytes of input that a task buffers at a time for deduplication.
_CHUNK_BYTES = 32 * 2**20


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _earliest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the lowest `row_id` per registration in each chunk. Streaming DataFrames don't support ranking windows."""
    for chunk in _chunk_batches(batches):
        sort_indices = pc.sort_indices(chunk["row_id"])
        indexed_keys = (
            chunk.select(REGISTRATION_KEY)
            .take(sort_indices)
            .append_column("place", sort_indices)
        )
        first_indices = indexed_keys.group_by(
            REGISTRATION_KEY, use_threads=False
        ).aggregate([("place", "first")])
        yield from chunk.take(first_indices["place_first"]).to_batches(10_000)


def add_previous_versions(valid_stream: DataFrame) -> DataFrame:
    """Return the row with the lowest `row_id` per registration in a micro-batch, along with its previous version.

    The previous version, flagged `earlier`, is the row with the lowest `row_id` across all prior micro-batches.
    `sign` is 1 for a row that becomes current, -1 for the row it supersedes, and null otherwise. Versions are kept in
    keyed state, so this costs one shuffle of the micro-batch. Rows are deduplicated before the shuffle, so a hot key
    adds only one version per chunk of a task's input.
    """
    rows = conform_to_schema(valid_stream, _VERSION_TYPES)
    # `collect_list` sorts by the grouping keys, which is fast only if the leading key has high cardinality.
    key_hash = f"xxhash64({', '.join(REGISTRATION_KEY)})"
    incoming_df = with_columns(
        rows.mapInArrow(_earliest_rows, rows.schema),
        key_hash=key_hash,
        arrived="current_timestamp()",
    )
    version_columns = ", ".join(
        name for name in rows.columns if name not in REGISTRATION_KEY
    )
    history_df = aggregate(
        incoming_df,
        ["key_hash", *REGISTRATION_KEY],
        versions=f"collect_list(struct({version_columns}, arrived))",
    )

    min_version_template = (
        "array_min(filter(versions, version -> version.arrived {} current_timestamp()))"
    )
    version_pairs_df = with_columns(
        history_df,
        offered=f"if(size(versions) = 1, versions[0], {min_version_template.format('=')})",
        standing=f"if(size(versions) = 1, NULL, {min_version_template.format('!=')})",
    )
    resolved_df = with_columns(
        version_pairs_df, wins="standing IS NULL OR offered.row_id < standing.row_id"
    )
    exploded_df = resolved_df.selectExpr(
        *REGISTRATION_KEY,
        "wins",
        "posexplode(array(offered, standing)) AS (side, version)",
    )
    sign_expr = "if(wins, if(side = 0, 1, -1), NULL)"
    return project(
        exploded_df.filter("version IS NOT NULL"),
        *REGISTRATION_KEY,
        "version.*",
        earlier="side = 1",
        sign=sign_expr,
    )


def _stored_versions(lake: Lake, years: Collection[int]) -> DataFrame:
    """Return the current Silver rows for the given years, plus those superseded since the last compaction."""
    versions_df, backlog = (
        with_merge_action(lake.silver.folded(years)),
        lake.silver.backlog(),
    )
    if pending_years := backlog.years(years):
        versions_df = versions_df.unionByName(
            lake.silver.added(backlog, pending_years), allowMissingColumns=True
        )
    return with_columns(
        versions_df.select(
            [name for name in _EXISTING_ROW_COLUMNS if name in versions_df.columns]
        ),
        earlier="true",
    )


def _is_only_source(lake: Lake, stream: str) -> bool:
    """Return whether all Silver rows came from this stream and no Bronze data is awaiting processing."""
    source_streams = lake.silver.sole_streams(
        {*lake.silver.receipts(), *lake.silver.backlog().years()}
    )
    return set(source_streams.values()) <= {stream} and not find_stale_years(
        lake.bronze, lake.silver
    )


def apply_increment(lake: Lake, stream: str, batch_id: int, rows: DataFrame) -> None:
    """Upsert a micro-batch of rows, one per registration, into Silver.

    An incoming row replaces the stored row if it has higher precedence; ties keep the stored row. Replaying a stream's
    latest batch is idempotent. A subset of Silver's columns is scanned for matches, and only likely ones are shuffled.
    If the input includes `earlier` versions, that scan is needed only for years that also have rows from other sources.
    If there are no such years, the signs from `add_previous_versions` are final and the rows are appended directly.
    """
    has_previous_versions = "earlier" in rows.columns
    last_batch_id = lake.silver.backlog().batches.get(stream, -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"Silver ends with batch {last_batch_id} of the stream {stream}, but the checkpoint is at {batch_id}"
        )
    if (
        has_previous_versions
        and batch_id > last_batch_id
        and _is_only_source(lake, stream)
    ):
        lake.silver.append(
            with_merge_action(rows).filter("sign IS NOT NULL"), stream, batch_id
        )
        return
    # A replayed batch must be materialized too, because that is what commits the stream's state.
    staged = stage(
        rows if has_previous_versions else with_columns(rows, earlier="false"),
        years="to_json(collect_set(batch_year))",
    )
    if batch_id > last_batch_id:
        years = json.loads(staged.measures["years"])
        require_current_silver(lake, years)
        years_to_scan = [
            year
            for year, sole_stream in lake.silver.sole_streams(years).items()
            if sole_stream != stream or not has_previous_versions
        ]
        versions_df = with_merge_action(staged.frame).filter(
            f"NOT (earlier AND {is_in('batch_year', years_to_scan)})"
        )
        if years_to_scan:
            existing_df = filter_possible_matches(
                _stored_versions(lake, years_to_scan), staged.frame, *REGISTRATION_KEY
            )
            versions_df = versions_df.unionByName(existing_df, allowMissingColumns=True)
        over_clause = f"OVER ({REGISTRATION_WINDOW} ORDER BY {', '.join(MERGE_PRECEDENCE)}, NOT earlier)"
        sign_expr = f"if(first_value(earlier) {over_clause}, NULL, CASE row_number() {over_clause} WHEN 1 THEN 1 WHEN 2 THEN -1 END)"
        lake.silver.append(
            with_columns(
                versions_df, sign=sign_expr, merge_action=MERGE_ACTION_EXPR
            ).filter("sign IS NOT NULL"),
            stream,
            batch_id,
        )
    staged.release()
