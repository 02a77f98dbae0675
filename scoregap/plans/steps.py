"""Idempotent steps that write a layer by atomically overwriting whole year partitions.

Each partition's manifest records the upstream version it was built from, so later steps can detect stale data.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from scoregap.functions.hashing import fingerprint
from scoregap.functions.text import literal, is_in, quoted
from scoregap.layers import bronze, gold, late_results, silver, totals
from scoregap.layers.silver import LabelEnricher
from scoregap.operators.dedup import keep_first
from scoregap.operators.frames import aggregate, with_columns, require_columns
from scoregap.operators.staging import run_concurrently, stage
from scoregap.schema import AUDIT_COLUMNS, LABEL_COLUMNS, REGISTRATION_KEY
from scoregap.sources.delimited import LINE_ORDER, CsvDelivery, merge_layout_columns
from scoregap.sources.lake import Lake, collect_years, count_rows_by_year
from scoregap.sources.stored import Manifest, UnfinishedYearsError, YearPartitionedTable

log = logging.getLogger(__name__)

MALFORMED_LINES = "malformed_lines"
REJECTED_LATE_RESULTS = "late_results"

# Placeholder upstream version for a year that has only late-arriving or streamed rows.
NO_DELIVERY_VERSION = "none"


def load_bronze(
    lake: Lake,
    raw_df: DataFrame,
    source: str,
    years: Iterable[int] | None = None,
    ingested_at: datetime | None = None,
    resume: bool = False,
) -> list[int]:
    """Write the requested years of `raw_df` (default: all) to Bronze and return those years.

    The input is scanned twice, to compute fingerprints and to write, and its rows are never shuffled. With `resume`,
    a year is skipped if it was already loaded from the same source with identical rows, including `row_id`.
    """
    require_columns(raw_df, ["row_id"])
    df = bronze.cast_columns_to_string(raw_df)
    if years is not None:
        years = sorted(set(years))
        df = df.filter(is_in("batch_year", years))
    hashes = {
        batch.batch_year: batch.content_hash
        for batch in collect_years(bronze.compute_batch_fingerprints(df))
    }
    years = sorted(hashes) if years is None else years

    ingestion_time = ingested_at or datetime.now(UTC)
    audit_values = {
        "_source": source,
        "_ingested_at": bronze.format_ingestion_time(ingestion_time),
    }
    metadata = {
        year: {
            "content": [source, digest, *df.columns],
            "order": ["row_id"],
            "audit": audit_values | {"_file_hash": digest},
        }
        for year, digest in ((year, hashes.get(year)) for year in years)
    }
    unchanged_years = (
        _find_years_with_same_rows(
            lake, df, _find_years_with_same_fingerprint(lake, metadata)
        )
        if resume
        else []
    )
    pending_years = [year for year in years if year not in unchanged_years]
    lake.bronze.replace(
        bronze.with_audit_columns(df, source, hashes, ingestion_time),
        pending_years,
        metadata,
    )
    return years


def _find_years_with_same_fingerprint(
    lake: Lake, metadata: dict[int, dict]
) -> list[int]:
    manifests = lake.bronze.receipts(metadata)
    return [
        year
        for year, manifest in manifests.items()
        if manifest.facts["content"] == metadata[year]["content"]
    ]


def _find_years_with_same_rows(
    lake: Lake, incoming_df: DataFrame, years: list[int]
) -> list[int]:
    if not years:
        return []
    digest_expr = fingerprint([quoted(name) for name in incoming_df.columns])
    dfs = incoming_df.filter(is_in("batch_year", years)), lake.bronze.read(years)
    incoming_digests, stored_digests = (
        dict(aggregate(df, ["batch_year"], digest=digest_expr).collect()) for df in dfs
    )
    return [
        year for year in years if incoming_digests.get(year) == stored_digests.get(year)
    ]


def load_csv_bronze(
    lake: Lake,
    delivery: CsvDelivery,
    ingested_at: datetime | None = None,
    resume: bool = False,
) -> list[int]:
    """Write CSV records to Bronze, quarantine malformed lines, and return the batch years.

    Files with missing exam columns are still stored, but are logged and flagged `_refused` to exclude them from Silver.
    With `resume`, a year is skipped if it was already loaded from the same files with the same line order.
    """
    for file_name, missing_columns in delivery.incomplete_files.items():
        log.warning(
            "%s is kept out of Silver: it lacks %s",
            file_name,
            ", ".join(missing_columns),
        )
    metadata = {}
    for year, digest in collect_years(delivery.yearly_digests()):
        layouts = dict.fromkeys(
            file.layout for file in delivery.files if file.batch_year == year
        )
        data_columns = merge_layout_columns(
            layout for layout in layouts if not layout.missing_columns
        )
        columns = ["batch_year", *LINE_ORDER, *data_columns, *AUDIT_COLUMNS]
        metadata[year] = {
            "content": digest,
            "columns": columns,
            "order": list(LINE_ORDER),
            "audit": {},
        }
    unchanged_years = (
        _find_years_with_same_fingerprint(lake, metadata) if resume else []
    )
    pending_years = [year for year in metadata if year not in unchanged_years]
    lake.quarantine(MALFORMED_LINES).replace(delivery.malformed_lines(), pending_years)
    records_df = with_columns(
        delivery.records(),
        _ingested_at=literal(bronze.format_ingestion_time(ingested_at)),
    )
    lake.bronze.replace(records_df, pending_years, metadata)
    return list(metadata)


def find_stale_years(
    upstream: YearPartitionedTable,
    downstream: YearPartitionedTable,
    years: Iterable[int] | None = None,
) -> dict[int, Manifest]:
    """Return the upstream manifests of years that are missing from `downstream` or built from an older version."""
    upstream_manifests = upstream.finished(years)
    built_from = {
        year: manifest.facts.get("built_from")
        for year, manifest in downstream.receipts(upstream_manifests).items()
    }
    return {
        year: manifest
        for year, manifest in upstream_manifests.items()
        if built_from.get(year) != manifest.version
    }


def build_silver(
    lake: Lake,
    years: Collection[int],
    enricher: LabelEnricher = LabelEnricher(),
    resume: bool = False,
) -> None:
    """Clean the given Bronze years into Silver and apply the corrections recorded for those Bronze versions.

    Each year runs as a separate Spark job that reads only its partition and keeps only its own columns. The jobs run
    concurrently, and a failed year doesn't roll back the others. With `resume`, a year is skipped if it was already
    built from the same Bronze version with the same label configuration.
    """
    bronze_manifests = lake.bronze.finished(years)
    label_digest = enricher.digest()
    silver_manifests = lake.silver.receipts(years) if resume else {}
    store_streamed_corrections(lake, years)

    def build_year(year: int) -> None:
        manifest = bronze_manifests.get(year)
        metadata = {
            "built_from": manifest.version if manifest else NO_DELIVERY_VERSION,
            "labelling": label_digest,
        }
        if (
            year in silver_manifests
            and metadata.items() <= silver_manifests[year].facts.items()
        ):
            return
        df = (
            _clean_bronze_year(lake, year, manifest)
            if manifest
            else silver.parse_valid_rows(lake.bronze.read([]))
        )
        if year in lake.corrections.years(metadata["built_from"]):
            corrections_df = lake.corrections.read(metadata["built_from"], year).drop(
                *LABEL_COLUMNS, silver.MEAN_SCORE
            )
            df = late_results.merge(
                df,
                stage(
                    keep_first(
                        corrections_df, REGISTRATION_KEY, late_results.MERGE_PRECEDENCE
                    )
                ),
            )
        lake.silver.replace(enricher.apply(df), [year], {year: metadata})

    run_concurrently(lake.spark, build_year, years)


def _clean_bronze_year(lake: Lake, year: int, manifest: Manifest) -> DataFrame:
    df = bronze.filter_accepted_rows(lake.bronze.read([year]))
    if "columns" in manifest.facts:
        df = df.selectExpr(*map(quoted, manifest.facts["columns"]))
    # Set audit values that are constant for the year as literals, to avoid reading and shuffling them.
    audit_exprs = {
        name: f"string({literal(value)})"
        for name, value in manifest.facts["audit"].items()
    }
    return with_columns(
        keep_first(
            silver.parse_valid_rows(df), REGISTRATION_KEY, manifest.facts["order"]
        ),
        **audit_exprs,
    )


def store_silver(
    lake: Lake, raw_df: DataFrame, states: DataFrame | None = None
) -> dict[int, tuple[int, int]]:
    """Clean raw rows into Silver, bypassing Bronze. Return each year's row counts before and after cleaning."""
    cleaned_df = silver.clean(raw_df, states)
    raw_counts = count_rows_by_year(raw_df)
    manifests = lake.silver.replace(
        cleaned_df,
        raw_counts,
        dict.fromkeys(raw_counts, {"built_from": uuid.uuid4().hex}),
    )
    return {
        year: (raw_counts[year], manifest.rows) for year, manifest in manifests.items()
    }


def _store_corrections(lake: Lake, df: DataFrame, years: Collection[int]) -> None:
    built_from = {
        year: manifest.facts.get("built_from")
        for year, manifest in lake.silver.receipts(years).items()
    }
    lake.corrections.add(
        df, {year: built_from.get(year) or NO_DELIVERY_VERSION for year in years}
    )


def store_streamed_corrections(lake: Lake, years: Collection[int] | None) -> list[int]:
    """Save uncompacted rows as corrections before their increments are retired. Return the affected years."""
    backlog = lake.silver.backlog()
    if pending_years := backlog.years(years):
        _store_corrections(
            lake,
            lake.silver.added(backlog, pending_years).drop("increment"),
            pending_years,
        )
    return pending_years


def _rewrite_silver(lake: Lake, df: DataFrame, streams: dict[int, str | None]) -> None:
    existing_metadata = {
        year: manifest.facts for year, manifest in lake.silver.receipts(streams).items()
    }
    lake.silver.replace(
        df,
        streams,
        {
            year: existing_metadata.get(year, {}) | {"stream": streams[year]}
            for year in streams
        },
    )


def compact_silver(lake: Lake) -> list[int]:
    """Compact all increments into their year partitions, retire them and return the years. Reads are unaffected."""
    if years := store_streamed_corrections(lake, None):
        _rewrite_silver(lake, lake.silver.read(years), lake.silver.sole_streams(years))
    return years


def merge_late_results(
    lake: Lake,
    late_df: DataFrame,
    states: DataFrame | None = None,
    source: str = "late_results",
) -> list[int]:
    """Upsert late results into Silver, rewriting only the affected year partitions, and return those years.

    Accepted results are first saved as corrections, so a rebuild reapplies them. Rejected rows are added to the
    quarantine and deduplicated together with those from earlier deliveries.
    """
    quarantine = lake.quarantine(REJECTED_LATE_RESULTS)
    row_counts = count_rows_by_year(late_df)
    rejected_df = late_results.get_rejected_results(late_df).unionByName(
        quarantine.read(row_counts), allowMissingColumns=True
    )
    quarantine.replace(
        keep_first(rejected_df, ["batch_year", "row_id"], ["released_at"]), row_counts
    )

    staged_updates = stage(
        with_columns(
            late_results.latest_results(late_df, states), _source=literal(source)
        )
    )
    if years := list(count_rows_by_year(staged_updates.frame)):
        require_current_silver(lake, years)
        _store_corrections(lake, staged_updates.frame, years)
        store_streamed_corrections(lake, years)
        _rewrite_silver(
            lake,
            late_results.merge(lake.silver.read(years), staged_updates),
            dict.fromkeys(years),
        )
    staged_updates.release()
    return years


def refresh_totals(lake: Lake, years: Collection[int] | None = None) -> DataFrame:
    """Refresh and return totals for the given Silver years (default: all), rescanning only changed partitions."""
    require_current_silver(lake, years)
    committed_years = list(lake.silver.finished(years))
    if stale_years := find_stale_years(lake.silver, lake.totals, committed_years):
        metadata = {
            year: {"built_from": manifest.version}
            for year, manifest in stale_years.items()
        }
        lake.totals.replace(
            totals.roll_up(lake.silver.folded(stale_years)), stale_years, metadata
        )
    totals_df = lake.totals.read(committed_years)
    backlog = lake.silver.backlog()
    if pending_years := backlog.years(years):
        totals_df = totals_df.unionByName(
            lake.silver.pending_totals(backlog, pending_years)
        )
    return totals_df


def refresh_gold(
    lake: Lake,
    years: Collection[int] | None = None,
    tables: Sequence[str] = tuple(gold.MAIN_TABLES),
) -> dict[str, DataFrame]:
    """Atomically refresh the named Gold tables from the given Silver batch years (default: all)."""
    totals_df = refresh_totals(lake, years)
    return lake.gold.replace_all(
        {name: partial(gold.MAIN_TABLES[name], totals_df) for name in tables}
    )


def read_complete_silver(lake: Lake) -> DataFrame:
    """Read all of Silver, including streamed rows. Raise if an interrupted run left it stale relative to Bronze."""
    require_current_silver(lake, None)
    return lake.silver.read()


def require_current_silver(lake: Lake, years: Collection[int] | None) -> None:
    """Raise if Silver is missing or stale relative to Bronze for any of the given years (all years if None)."""
    if stale_years := list(find_stale_years(lake.bronze, lake.silver, years)):
        raise UnfinishedYearsError(
            f"Silver has not been built from the stored Bronze of {stale_years}"
        )
