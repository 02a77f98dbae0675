"""Test the physical plan properties that keep jobs fast and avoid skew on large datasets."""

import re

import pytest

from scoregap.analyses import estimates, gaps, places, standings, uncertainty
from scoregap.layers import gold
from scoregap.layers.silver import cleaned_candidates
from scoregap.plans import steps
from scoregap.quality import changes, retention
from scoregap.reports import charts, extracts
from tests.samples import make_candidate, frame


@pytest.fixture
def final_plan(configure):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) physical plan."""
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def get_final_plan(df) -> str:
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )

    return get_final_plan


@pytest.mark.parametrize(
    "job",
    [
        charts.chart_top_states,
        charts.chart_gap_series,
        places.state_yearly_gap_trend,
        gaps.yearly_gaps_by_subject,
        gaps.school_gap_decomposition,
        gaps.percentile_gaps,
        uncertainty.gap_confidence_intervals,
        standings.top_candidates_per_state,
        estimates.approx_distinct_counts,
    ],
)
def test_jobs_scan_candidates_once_without_python_udfs_or_expensive_joins(
    spark, folders, final_plan, job
):
    plan = final_plan(job(spark, folders["awkward"]))
    assert len(re.findall(r"FileScan .*candidates\.parquet", plan)) == 1
    assert not re.search(
        "tx_observacao|Python|Pandas|Cartesian|NestedLoop|SortMergeJoin", plan
    )


def test_partial_deduplication_runs_before_shuffle(spark, folders, final_plan):
    plan = final_plan(gold.income_scores(cleaned_candidates(spark, folders["awkward"])))
    execution_order = re.findall(r"Exchange|row_number\(\), 1, \w+|FileScan", plan)[
        ::-1
    ]
    assert execution_order == [
        "FileScan",
        "row_number(), 1, Partial",
        "Exchange",
        "row_number(), 1, Final",
        "Exchange",
    ]
    assert not re.search("sg_uf_prova|nu_ano|co_escola|released_at", plan)
    assert "IsNotNull(nu_nota_cn)" in plan


def test_top_candidates_use_partial_window_group_limit(spark, folders, final_plan):
    assert "row_number(), 10, Partial" in final_plan(
        standings.top_candidates_per_state(spark, folders["awkward"])
    )


def test_ranking_does_not_sort_or_shuffle_candidates(spark, folders, final_plan):
    plan = final_plan(standings.candidate_ranks(spark, folders["awkward"]))
    assert not re.search(r"\bSort\b|Window|\bExchange", plan)


def test_row_extracts_do_not_shuffle(spark, folders, final_plan):
    assert "Exchange" not in final_plan(
        extracts.parse_raw_fields(spark, folders["awkward"])
    )


def test_reissue_diff_shuffles_once_and_pushes_down_year_filter(
    spark, folders, final_plan
):
    plan = final_plan(changes.reissue_row_diff(spark, folders["awkward"]))
    assert plan.count("Exchange") == 1
    assert "In(batch_year, [2019,2021,2024])" in plan


def test_rejected_rows_use_single_scan_without_shuffle(spark, folders, final_plan):
    plan = final_plan(
        retention.rejected_rows(
            spark.read.parquet(f"{folders['awkward']}/candidates.parquet")
        )
    )
    assert len(
        re.findall(r"FileScan .*candidates\.parquet", plan)
    ) == 1 and not re.search(r"\bExchange", plan)


def test_bronze_read_prunes_year_partitions(spark, lake, final_plan):
    steps.load_bronze(
        lake, frame(spark, [make_candidate(1, 2021), make_candidate(2, 2022)]), "first"
    )
    assert all(
        "batch_year=2022" in file for file in lake.bronze.read([2022]).inputFiles()
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2022",
        final_plan(lake.bronze.read().where("batch_year = 2022")),
    )
