"""Pipeline runs from raw data to Gold. On the first error, a run stops, keeps completed work and publishes no Gold."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from scoregap.layers.gold import MAIN_TABLES
from scoregap.layers.silver import LabelEnricher
from scoregap.plans import steps
from scoregap.plans.run_reports import (
    CONSOLIDATED_LAYER,
    ReportEntry,
    RetentionCounts,
    write_run_report,
    build_yearly_entries,
)
from scoregap.quality.gate import check_silver
from scoregap.sources.delimited import CsvFile, read_files
from scoregap.sources.lake import Lake


@dataclass(frozen=True)
class RunConfig(LabelEnricher):
    """Configuration for Silver label enrichment and the Gold tables to publish.

    If `max_failed_percent` is set, years that fail the quality gate at that threshold are excluded from Gold.
    """

    gold_tables: Sequence[str] = tuple(MAIN_TABLES)
    max_failed_percent: float | None = None


@dataclass(frozen=True)
class RunResult:
    """Outputs of a run, plus blocked years with their failed rules and rejected files with their missing columns."""

    number: int
    retention: dict[int, RetentionCounts]
    silver: DataFrame
    gold: dict[str, DataFrame]
    blocked_years: Mapping[int, Sequence[str]]
    refused_files: dict[str, list[str]] = field(default_factory=dict)


def run_layers(
    lake: Lake,
    raw_df: DataFrame,
    source: str,
    years: Iterable[int] | None = None,
    rules: RunConfig = RunConfig(),
    resume: bool = False,
) -> RunResult:
    """Process the requested batch years of `raw_df` (default: all) through Bronze, Silver and Gold.

    Gold covers only those years; other stored years are unchanged. `resume` continues an interrupted run,
    building only partitions that are incomplete or whose input rows or configuration have changed.
    """
    years = steps.load_bronze(lake, raw_df, source, years, resume=resume)
    return _run_from_bronze(lake, years, rules, resume)


def run_csv_files(
    lake: Lake,
    files: Sequence[CsvFile],
    rules: RunConfig = RunConfig(),
    resume: bool = False,
) -> RunResult:
    """Like `run_layers`, but for CSV files in delivery order. Each year is overwritten with the union of its files."""
    delivery = read_files(lake.spark, files)
    years = steps.load_csv_bronze(lake, delivery, resume=resume)
    return replace(
        _run_from_bronze(lake, years, rules, resume),
        refused_files=delivery.incomplete_files,
    )


def rebuild(lake: Lake, rules: RunConfig = RunConfig()) -> RunResult:
    """Rebuild Silver and Gold from Bronze and stored corrections, without needing source data or previous output."""
    steps.store_streamed_corrections(lake, None)
    years = {
        *lake.bronze.finished(),
        *lake.corrections.years(steps.NO_DELIVERY_VERSION),
    }
    return _run_from_bronze(lake, sorted(years), rules, resume=False)


def load_years(
    lake: Lake, raw_df: DataFrame, source: str, states: DataFrame | None = None
) -> list[int]:
    """Overwrite Bronze and Silver for every batch year in `raw_df`. Use `steps.refresh_gold` to update Gold."""
    years = steps.load_bronze(lake, raw_df, source)
    steps.build_silver(lake, years, LabelEnricher(states))
    return years


def _run_from_bronze(
    lake: Lake, years: list[int], rules: RunConfig, resume: bool
) -> RunResult:
    steps.build_silver(lake, years, rules, resume)
    if resume:
        steps.compact_silver(lake)
    raw_counts = {
        year: manifest.rows for year, manifest in lake.bronze.receipts(years).items()
    }
    silver_manifests = lake.silver.receipts(years)
    retention = {
        year: RetentionCounts(raw_counts.get(year, 0), silver_manifests[year].rows)
        for year in years
    }

    silver_df, failed_rules = lake.silver.read(years), {}
    if rules.max_failed_percent is not None:
        failed_rules = check_silver(
            lake, silver_df, rules.max_failed_percent
        ).failed_rules
    passed_years = [year for year in years if not failed_rules.get(year)]
    gold_tables = steps.refresh_gold(lake, passed_years, rules.gold_tables)

    consolidated_entry = ReportEntry(
        CONSOLIDATED_LAYER,
        None,
        sum(retention[year].silver_rows for year in passed_years),
    )
    gold_entries = [
        ReportEntry(name, None, manifest.rows)
        for name, manifest in lake.gold.receipts().items()
        if name in gold_tables
    ]
    run_number = write_run_report(
        lake,
        [
            *build_yearly_entries(retention, failed_rules),
            consolidated_entry,
            *gold_entries,
        ],
    )
    return RunResult(
        run_number,
        retention,
        silver_df,
        gold_tables,
        {year: failures for year, failures in failed_rules.items() if failures},
    )
