"""Run reports with row counts and quality gate results, stored in the lake as one small immutable file per run."""

import json
import sys
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from scoregap.functions.text import to_ddl
from scoregap.sources.files import FileStore
from scoregap.sources.lake import Lake

CONSOLIDATED_LAYER = "silver_consolidado"

_REPORT_TYPES = {
    "run_number": "bigint",
    "layer_name": "string",
    "batch_year": "bigint",
    "row_count": "bigint",
    "pct_retido": "double",
    "gate_passed": "boolean",
    "failed_rules": "string",
}


@dataclass(frozen=True)
class RetentionCounts:
    """Row counts for one year before and after cleaning."""

    raw_rows: int
    silver_rows: int

    @property
    def percent(self) -> float:
        """Percentage of rows retained, rounded to one decimal place; 0 for an empty year."""
        return float(round(Fraction(100 * self.silver_rows, self.raw_rows or 1), 1))


@dataclass(frozen=True)
class ReportEntry:
    """Row count for a layer or one of its years. Yearly Silver entries also include retention and the gate result."""

    layer_name: str
    batch_year: int | None
    row_count: int
    pct_retido: float | None = None
    gate_passed: bool | None = None
    failed_rules: str | None = None

    def __str__(self) -> str:
        retention = "" if self.pct_retido is None else f"  {self.pct_retido}% kept"
        status = (
            f", held back by {self.failed_rules}"
            if self.failed_rules
            else ", passed" if self.gate_passed else ""
        )
        return f"{self.layer_name:<28}{self.batch_year or '':<6}{self.row_count:>14,} rows{retention}{status}"


def build_yearly_entries(
    retention: Mapping[int, RetentionCounts], failed_rules: Mapping[int, Sequence[str]]
) -> list[ReportEntry]:
    """Build the Bronze and Silver report entries for each year. Only years in `failed_rules` have a gate result."""
    entries = []
    for year, counts in retention.items():
        gate_result = (
            (not failed_rules[year], ",".join(failed_rules[year]))
            if year in failed_rules
            else ()
        )
        entries += [
            ReportEntry("bronze", year, counts.raw_rows),
            ReportEntry(
                "silver", year, counts.silver_rows, counts.percent, *gate_result
            ),
        ]
    return entries


def show(title: str, entries: Sequence[ReportEntry]) -> None:
    """Print a report to stderr, since stdout is reserved for job results."""
    print(title, *entries, sep="\n  ", file=sys.stderr)


def _list_report_files(store: FileStore) -> list[str]:
    return [name for name in store.names() if name.endswith(".json")]


def write_run_report(lake: Lake, entries: Sequence[ReportEntry]) -> int:
    """Write and print the report for a completed run, and return the run number."""
    store = FileStore(lake.spark, f"{lake.base}/runs")
    run_number = (
        max(
            (int(name.removesuffix(".json")) for name in _list_report_files(store)),
            default=0,
        )
        + 1
    )
    store.write_note(
        f"{run_number}.json",
        "\n".join(
            json.dumps({"run_number": run_number, **asdict(entry)}) for entry in entries
        ),
    )
    show(f"Run {run_number} in {lake.base}", entries)
    return run_number


def read_runs(lake: Lake) -> DataFrame:
    """Read the entries of all stored reports, each with its `run_number`."""
    store = FileStore(lake.spark, f"{lake.base}/runs")
    return lake.spark.read.schema(to_ddl(_REPORT_TYPES)).json(
        [f"{store.root}/{name}" for name in _list_report_files(store)]
    )
