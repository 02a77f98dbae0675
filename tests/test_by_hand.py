"""Tests for the analyses against hand-computed values on small inputs, including nulls, ties and empty cohorts."""

from math import sqrt

import pytest

from scoregap.analyses import census, gaps, places, standings, uncertainty
from scoregap.layers import gold
from scoregap.quality import changes, drift, profiles
from scoregap.reports import rankings
from scoregap.schema import RAW_SCORES
from scoregap.sources.tables import built_in_states
from tests.comparing import collect_sorted_rows
from tests.samples import make_candidate, frame, make_silver_df

LOW, HIGH = "Baixa renda", "Alta renda"


def public_school_candidate(score, year=2021, **overrides) -> tuple:
    return year, score, overrides


def private_school_candidate(score, year=2021, **overrides) -> tuple:
    return year, score, overrides | {"tp_escola": "3"}


def make_candidate_rows(candidates) -> list[dict]:
    return [
        make_candidate(row_id, year, score, **overrides)
        for row_id, (year, score, overrides) in enumerate(candidates)
    ]


@pytest.fixture
def silver(spark):
    return lambda *candidates: make_silver_df(spark, make_candidate_rows(candidates))


def assert_rows(result_df, *expected: tuple) -> None:
    assert collect_sorted_rows(result_df) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_trend_skips_missing_years_but_not_null_baseline(silver):
    later_candidates = (
        public_school_candidate(500, 2019),
        private_school_candidate(560, 2019, q006="Q"),
        public_school_candidate(500, 2022),
        private_school_candidate(540, 2022),
        public_school_candidate(1, nu_ano=""),
    )

    def compute_trend(*candidates):
        trend_df = rankings.gap_trend(gold.yearly_gaps(silver(*candidates)))
        return trend_df.select("ano", *trend_df.columns[-4:])

    assert_rows(
        compute_trend(*later_candidates),
        (2019, None, None, 60, 0),
        (2022, -20, None, 60, -20),
    )
    nulls = None, None, None
    assert_rows(
        compute_trend(public_school_candidate(500, 2018), *later_candidates),
        (2018, None, *nulls),
        (2019, None, *nulls),
        (2022, -20, *nulls),
    )


def test_ties_share_a_decile(silver):
    result_df = standings.income_mix_of_deciles(
        silver(
            public_school_candidate(1),
            public_school_candidate(2),
            public_school_candidate(2, q006="Q"),
            public_school_candidate(3, q006="Q"),
        )
    )
    expected = (
        (1, LOW, 1, 100, 50),
        (3, HIGH, 1, 50, 50),
        (3, LOW, 1, 50, 50),
        (8, HIGH, 1, 100, 50),
    )
    assert_rows(result_df.drop("ano"), *expected)


def test_gap_decomposition_uses_income_brackets_common_to_both_school_types(silver):
    low_income = (
        public_school_candidate(400),
        public_school_candidate(400),
        public_school_candidate(400),
        private_school_candidate(420),
    )
    high_income = public_school_candidate(600, q006="Q"), private_school_candidate(
        640, q006="Q"
    )
    result_df = gaps.decompose_school_gap(
        silver(
            *low_income,
            *high_income,
            private_school_candidate(999, q006="H"),
            public_school_candidate(1, 2022),
        )
    )
    assert_rows(result_df, (2021, 4, 2, 530 - 450, (20 + 40) / 2, 50))


def test_confidence_interval_requires_two_candidates_per_school_type(silver):
    undersized_sample = (
        public_school_candidate(1, sg_uf_prova="BA"),
        public_school_candidate(2, sg_uf_prova="BA"),
        private_school_candidate(3, sg_uf_prova="BA"),
    )
    result_df = uncertainty.state_intervals(
        silver(
            public_school_candidate(400),
            public_school_candidate(460, 2022),
            private_school_candidate(500),
            private_school_candidate(580),
            *undersized_sample,
        )
    )
    assert_rows(result_df, ("SP", 2, 2, 110, 50, 12, 208))


def test_network_gaps_use_census_instead_of_reported_school_type(spark, silver):
    school_attributes = {
        "00000001": (4, 1),
        "00000002": (4, 2),
        "00000003": (None, None),
    }
    census_rows = [
        {"census_id": int(school_code), "co_escola": school_code, "nu_ano_censo": 2020}
        | {"tp_dependencia": network, "tp_localizacao": location_type}
        for school_code, (network, location_type) in school_attributes.items()
    ]
    candidates = [
        public_school_candidate(score, co_escola=f"0000000{last_digit}")
        for last_digit, score in ((1, 600), (1, 700), (2, 500), (3, 450))
    ]
    silver_df = silver(
        *candidates,
        public_school_candidate(1),
        private_school_candidate(300, 2022, co_escola="00000003"),
    )
    assert_rows(
        census.compute_network_gaps(
            silver_df, frame(spark, census_rows, "school_census")
        ),
        (2021, 4, 1, 2, 1, 650, -50),
        (2021, 4, 2, 1, 1, 500, 100),
        (2021, None, None, 1, 1, 450, 150),
        (2022, None, None, 1, 1, 300, None),
    )


def test_code_is_flagged_as_new_only_in_its_first_batch(spark):
    raw_df = frame(
        spark,
        make_candidate_rows(
            [
                public_school_candidate("nan"),
                *(
                    public_school_candidate(1, 2022, tp_escola=code)
                    for code in ("2.0", "2", "4", "x")
                ),
            ]
        ),
    )
    result_df = profiles.code_frequencies(raw_df, built_in_states(spark)).filter(
        "column_name = 'tp_escola'"
    )
    assert_rows(
        result_df.drop("column_name"),
        (2021, "2", 1, 100, True, True),
        (2022, "2", 2, 50, True, False),
        (2022, "4", 1, 25, False, True),
        (2022, None, 1, 25, False, True),
    )


def test_reissue_diff_compares_parsed_values_and_matches_null_ids(spark):
    original = [
        public_school_candidate(1, nu_inscricao=registration_id)
        for registration_id in ("same", "gone", None)
    ] + [public_school_candidate(1, 2019)]
    reissued = public_school_candidate(
        "1.0", nu_inscricao="same", tp_escola="02"
    ), public_school_candidate(1, nu_inscricao="new")
    reissued += (
        public_school_candidate(1, nu_inscricao=None, sg_uf_prova=None, nu_ano="2020"),
    )
    assert_rows(
        changes.changed_registrations(
            frame(spark, make_candidate_rows(original)),
            frame(spark, make_candidate_rows(reissued)),
        ),
        (2021, "gone", "removed", None, 1, None),
        (2021, "new", "added", None, None, 1),
        (2021, None, "changed", "ano,uf", 2, 2),
    )


def test_municipal_gaps_are_rounded_before_ranking_and_ties_skip_ranks(silver):
    municipalities = [
        ("SP", "0000001", 500.05, 510),
        ("SP", "0000002", 400, 410),
        ("SP", "0000003", 5, 9),
        ("SP", "3", 1, 99),
    ]
    candidates = [public_school_candidate(1, co_municipio_prova="0000004")]
    for uf, municipality_code, public_score, private_score in [
        *municipalities,
        ("BA", "0000001", 500, 507),
    ]:
        location = {"sg_uf_prova": uf, "co_municipio_prova": municipality_code}
        candidates += [
            public_school_candidate(public_score, **location),
            private_school_candidate(private_score, **location),
        ]
    result_df = places.rank_municipalities(silver(*candidates))
    expected = (
        ("BA", 7, 3, 1, 7),
        ("SP", 4, 4, 3, 8),
        ("SP", 10, 1, 1, 8),
        ("SP", 10, 1, 1, 8),
    )
    assert_rows(result_df.select("uf", *result_df.columns[-4:]), *expected)


def test_school_score_change_is_relative_to_last_ranked_year(silver):
    cohorts = [
        (2019, 1, 500, 2),
        (2020, 1, 900, 1),
        (2021, 1, 520, 2),
        (2021, 2, 520.04, 2),
        (2021, 3, 510, 2),
    ]
    candidates = [
        public_school_candidate(score, year, co_escola=f"{school_code:08}")
        for year, school_code, score, size in cohorts
        for _ in range(size)
    ]
    assert_rows(
        places.rank_schools(silver(*candidates), min_rows=2),
        (2019, "00000001", 2, 500, 1, None),
        (2021, "00000001", 2, 520, 1, 20),
        (2021, "00000002", 2, 520, 1, None),
        (2021, "00000003", 2, 510, 3, None),
    )


def test_school_mean_rounds_half_to_even_despite_floating_point_error(silver):
    # Both sum to 2500.25 (mean 500.05), but in floating point one is slightly above and the other slightly below.
    score_sets = (491.2, 454.5, 547.7, 564.2, 442.65), (
        458.1,
        520.3,
        599.3,
        580.7,
        341.85,
    )
    score_fields = [dict(zip(RAW_SCORES, map(str, scores))) for scores in score_sets]
    candidates = [
        public_school_candidate(0, co_escola=f"{school_code:08}", **scores)
        for school_code, scores in enumerate(score_fields)
    ]
    assert_rows(
        places.rank_schools(silver(*candidates), min_rows=1).select("mean_score"),
        (500,),
        (500,),
    )


def test_deviation_is_null_for_null_group_key_or_zero_variance(silver):
    silver_df = silver(
        public_school_candidate(400, co_municipio_prova="x"),
        public_school_candidate(600, sg_uf_prova=None),
        *[public_school_candidate(700.7, 2022)] * 3,
    )
    zero_variance_rows = [
        (row_id, 2022, 700.7, None, 0, 0, None) for row_id in (2, 3, 4)
    ]
    assert_rows(
        standings.deviations(silver_df),
        (0, 2021, 400, 0, 0, -100, -1),
        (1, 2021, 600, None, None, 100, 1),
        *zero_variance_rows,
    )


def test_drift_is_measured_against_nearest_earlier_batch(silver):
    scores_by_year = {
        2018: [0, 2, 2, 4],
        2019: ["nan"],
        2021: [2, 5000],
        2022: [5000, 2, 2.0, 5000],
    }
    result_df = drift.drift_between_batches(
        silver(
            *(
                public_school_candidate(score, year)
                for year in scores_by_year
                for score in scores_by_year[year]
            )
        )
    )
    expected = (
        (2018, 4, None, None, None),
        (2021, 2, 2018, 2499, 0.5),
        (2022, 4, 2021, 0, 0),
    )
    assert_rows(result_df.filter("subject = 'nota_redacao'").drop("subject"), *expected)
