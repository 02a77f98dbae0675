"""The quality gate between Silver and Gold."""

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from scoregap import codes
from scoregap.functions.parsing import is_digits
from scoregap.functions.scores import on_scale
from scoregap.functions.text import is_in
from scoregap.layers.silver import cleaned_candidates
from scoregap.operators.frames import aggregate, project
from scoregap.schema import SCORES
from scoregap.sources.lake import Lake, collect_years

log = logging.getLogger(__name__)

REPORT_TABLE = "silver_quality"

# Predicates that a valid Silver row must satisfy. A null result counts as a failure.
RULES = {
    "id_format": is_digits("numero_inscricao", codes.REGISTRATION_DIGITS),
    "year_matches_batch": "ano = batch_year",
    "known_state": "regiao IS NOT NULL",
    "known_school_type": is_in("tipo_escola_codigo", codes.SCHOOL_TYPES),
    "known_income": is_in("renda_codigo", codes.INCOME_LETTERS),
    "score_range": " AND ".join(map(on_scale, SCORES)),
}


@dataclass(frozen=True)
class GateResult:
    """The stored report and the failed rules per checked year. A year with any failed rule must not reach Gold."""

    report: DataFrame
    failed_rules: dict[int, list[str]]


def rule_report(silver: DataFrame, max_failed_percent: float = 1) -> DataFrame:
    """Count checked and failed rows per batch year and rule, and check the failure rate against the threshold."""
    failure_exprs = {
        name: f"count_if(({rule}) IS NOT TRUE)" for name, rule in RULES.items()
    }
    counts_df = aggregate(
        silver, ["batch_year"], checked_rows="count(*)", **failure_exprs
    )
    # Compare using integer arithmetic, so that a failure rate exactly at the threshold passes.
    threshold = Fraction(str(max_failed_percent)) / 100
    return project(
        counts_df.unpivot(
            ["batch_year", "checked_rows"], None, "rule_name", "failed_rows"
        ),
        "batch_year",
        "rule_name",
        "checked_rows",
        "failed_rows",
        passed=f"failed_rows * {threshold.denominator}BD <= checked_rows * {threshold.numerator}BD",
    )


def check_silver(
    lake: Lake, silver: DataFrame, max_failed_percent: float = 1
) -> GateResult:
    """Write the `rule_report` for the Silver rows and return it with each year's failed rules."""
    report_df = lake.reports.replace(
        REPORT_TABLE, rule_report(silver, max_failed_percent)
    )
    failures_df = aggregate(
        report_df,
        ["batch_year"],
        failed="sort_array(collect_list(rule_name) FILTER (WHERE NOT passed))",
    )
    failed_rules = dict(collect_years(failures_df))
    for year, failures in failed_rules.items():
        if failures:
            log.warning(
                "batch year %s must not go on to Gold: it fails %s",
                year,
                ", ".join(failures),
            )
    return GateResult(report_df, failed_rules)


def silver_quality_gate(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    max_failed_percent: float = 1,
) -> DataFrame:
    """Run the quality gate on the cleaned `candidates` table, log failing years, and return the stored report."""
    silver = cleaned_candidates(spark, data_dir, use_states_table=True)
    return check_silver(Lake(spark, base), silver, max_failed_percent).report
