"""Registry of the reports that can be built from a stored lake alone, keyed by output table name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from scoregap.analyses import (
    distributions,
    estimates,
    gaps,
    places,
    standings,
    uncertainty,
)
from scoregap.layers import bronze, gold
from scoregap.models import (
    adjustment,
    classifiers,
    clusters,
    components,
    matching,
    value_added,
)
from scoregap.plans.run_reports import read_runs
from scoregap.plans.steps import read_complete_silver
from scoregap.quality import drift, gate, profiles, reconciliation, retention
from scoregap.reports import charts, rankings
from scoregap.schema import SCORES
from scoregap.sources.lake import Lake
from scoregap.sources.tables import built_in_states

Transform = Callable[[DataFrame], DataFrame]
Report = Callable[[Lake], DataFrame]


def _make_bronze_report(transform: Transform) -> Report:
    return lambda lake: transform(bronze.filter_accepted_rows(lake.bronze.read()))


def _bind_states(transform: Callable[[DataFrame, DataFrame], DataFrame]) -> Transform:
    return lambda df: transform(df, built_in_states(df.sparkSession))


def _make_silver_report(transform: Transform) -> Report:
    return lambda lake: transform(read_complete_silver(lake))


def _make_gold_report(table_name: str, transform: Transform) -> Report:
    return lambda lake: transform(lake.gold.read(table_name))


REPORTS: dict[str, Report] = {
    "income_ranking": _make_gold_report(gold.INCOME_TABLE, rankings.rank_income_bands),
    "income_gap_by_subject": _make_gold_report(
        gold.INCOME_TABLE, rankings.subject_income_gaps
    ),
    "state_gap_ranking": _make_gold_report(gold.STATE_TABLE, rankings.rank_states),
    "yearly_gap_trend": _make_gold_report(gold.YEARLY_TABLE, rankings.gap_trend),
    "chart_income_series": _make_gold_report(gold.INCOME_TABLE, charts.income_series),
    "chart_top_states": _make_gold_report(gold.STATE_TABLE, charts.top_states),
    "chart_gap_series": _make_gold_report(gold.YEARLY_TABLE, charts.gap_series),
    "income_headline_gap": _make_gold_report(gold.INCOME_TABLE, charts.headline_gap),
    "run_report": read_runs,
    "layer_summary": reconciliation.count_stored_rows,
    "control_totals": reconciliation.control_totals,
    "retention_stats": _make_bronze_report(retention.yearly_retention),
    "retention_by_group": _make_bronze_report(retention.group_retention),
    "silver_rejects": _make_bronze_report(retention.rejected_rows),
    "duplicate_registrations": _make_bronze_report(profiles.repeated_ids),
    "code_drift": _make_bronze_report(_bind_states(profiles.code_frequencies)),
    "approx_distinct_counts": _make_bronze_report(
        _bind_states(estimates.sketched_distinct_counts)
    ),
    "raw_column_profile": _make_bronze_report(profiles.text_column_profile),
    gate.REPORT_TABLE: _make_silver_report(gate.rule_report),
    "score_drift": _make_silver_report(drift.drift_between_batches),
    "regional_indicators": _make_silver_report(gold.regional_scores),
    "means_by_state_school": _make_silver_report(gold.state_school_scores),
    "state_yearly_gap_trend": _make_silver_report(places.state_trends),
    "municipal_gap_ranking": _make_silver_report(places.rank_municipalities),
    "school_ranking": _make_silver_report(places.rank_schools),
    "yearly_gaps_by_subject": _make_silver_report(gaps.subject_gaps),
    "income_code_gradient": _make_silver_report(gaps.income_gradient),
    "school_gap_within_income": _make_silver_report(gaps.gaps_at_equal_income),
    "school_gap_decomposition": _make_silver_report(gaps.decompose_school_gap),
    "percentile_gaps": _make_silver_report(gaps.gaps_by_percentile),
    "gap_confidence_intervals": _make_silver_report(uncertainty.state_intervals),
    "bootstrap_gap_intervals": _make_silver_report(uncertainty.bootstrap_intervals),
    "candidate_ranks": _make_silver_report(standings.rank_candidates),
    "top_candidates_per_state": _make_silver_report(standings.best_candidates),
    "candidate_deviation": _make_silver_report(standings.deviations),
    "decile_composition": _make_silver_report(standings.income_mix_of_deciles),
    "score_histogram": _make_silver_report(distributions.histogram),
    "score_cube": _make_silver_report(distributions.cube),
    "score_correlations": _make_silver_report(distributions.subject_correlations),
    "variance_decomposition": _make_silver_report(
        distributions.variance_between_groups
    ),
    "score_gini": _make_silver_report(distributions.gini_by_state),
    "approx_score_quantiles": _make_silver_report(estimates.sketched_quantiles),
    "stratified_sample": _make_silver_report(
        lambda silver_df: estimates.draw_sample(silver_df, *SCORES)
    ),
    "adjusted_gap_regression": _make_silver_report(adjustment.regress_on_labels),
    "reweighted_yearly_gaps": _make_silver_report(adjustment.reweight_years),
    "matched_school_gap": _make_silver_report(matching.matched_gaps),
    "matched_candidate_pairs": _make_silver_report(matching.matched_pairs),
    "school_value_added": _make_silver_report(value_added.school_effects),
    "score_principal_components": _make_silver_report(components.principal_components),
    "score_profile_clusters": _make_silver_report(clusters.cluster_profiles),
    "school_type_imputation": _make_silver_report(classifiers.impute_school_type),
    "absence_model": _make_bronze_report(classifiers.predict_absence),
}


def publish_report(lake: Lake, name: str) -> DataFrame:
    """Build a report from the stored layers, write it to `reports/<name>` and return it."""
    return lake.reports.replace(name, REPORTS[name](lake))
