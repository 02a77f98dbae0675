"""Test approximate aggregates, sampling and bootstrapping against exact reference values."""

import math

import numpy as np
import pandas as pd
import pytest

from scoregap.analyses import estimates, uncertainty
from scoregap.analyses.resampling import draw_poisson_samples
from scoregap.codes import STATES
from tests.comparing import collect_rows, collect_sorted_rows, to_pandas
from tests.samples import make_edge_case_rows, make_silver_df

all_deliveries = pytest.mark.parametrize("delivery", ["typical", "awkward", "empty"])


@all_deliveries
def test_approx_quantiles_are_within_rank_tolerance(spark, folders, cleaned, delivery):
    groups = dict(list(cleaned[delivery].groupby(["ano", "faixa_renda"])))
    actual = collect_rows(estimates.approx_score_quantiles(spark, folders[delivery]))
    assert len(actual) == 5 * len(groups)
    for year, band, subject, count, *quantiles in actual:
        scores = groups[year, band][subject].to_numpy()
        assert count == len(scores) and quantiles == sorted(quantiles)
        for level, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in scores
            assert (scores < value).sum() <= (level + 0.005) * count + 1
            assert (scores <= value).sum() >= (level - 0.005) * count - 1


@all_deliveries
def test_approx_distinct_counts_are_within_tolerance(spark, folders, delivery):
    raw_pdf = pd.read_parquet(f"{folders[delivery]}/candidates.parquet")
    valid_pdf = raw_pdf[raw_pdf.sg_uf_prova.isin(STATES)]
    groups = dict(list(valid_pdf.groupby(["sg_uf_prova", "batch_year"])))
    groups |= {
        (state, None): group_pdf
        for state, group_pdf in valid_pdf.groupby("sg_uf_prova")
    }
    actual = collect_rows(estimates.approx_distinct_counts(spark, folders[delivery]))
    assert len(actual) == len(groups)
    for state, year, count, *approx_counts in actual:
        group_pdf = groups[state, year]
        assert count == len(group_pdf)
        exact_counts = group_pdf[
            ["nu_inscricao", "co_municipio_prova", "co_escola"]
        ].nunique()
        assert approx_counts == pytest.approx(list(exact_counts), rel=0.03)


@all_deliveries
def test_stratified_sample_takes_ten_percent_of_each_stratum(
    spark, folders, cleaned, delivery
):
    def group_by_stratum(pdf: pd.DataFrame) -> dict:
        return dict(
            list(pdf.fillna({"tipo_escola": "none"}).groupby(list(estimates.STRATA)))
        )

    population = group_by_stratum(cleaned[delivery])
    sample = group_by_stratum(
        to_pandas(estimates.stratified_sample(spark, folders[delivery]))
    )
    assert sample.keys() == population.keys()
    for key, sample_pdf in sample.items():
        scores = population[key].set_index("row_id").nota_matematica
        size = math.ceil(len(scores) / 10)
        assert (
            sorted(sample_pdf.draw_number) == list(range(1, size + 1))
            and sample_pdf.row_id.is_unique
        )
        assert list(scores[sample_pdf.row_id]) == list(sample_pdf.nota_matematica)
        assert set(sample_pdf.sample_weight) == {len(scores) / size}
        assert size < 30 or abs(
            sample_pdf.nota_matematica.mean() - scores.mean()
        ) <= 5 * scores.std() / math.sqrt(size)


@all_deliveries
def test_bootstrap_intervals_match_normal_approximation(
    spark, folders, cleaned, delivery
):
    by_year = dict(list(cleaned[delivery].groupby("ano")))
    cohorts = {
        "Gap Escola": ("tipo_escola", "Privada", "Pública"),
        "Gap Renda": ("faixa_renda", "Alta renda", "Baixa renda"),
    }
    actual = collect_rows(uncertainty.bootstrap_gap_intervals(spark, folders[delivery]))
    assert len(actual) == 2 * len(by_year)
    for year, series, gap, ci_low, ci_high in actual:
        column, *labels = cohorts[series]
        upper, lower = (
            by_year[year].nota_matematica[by_year[year][column] == label]
            for label in labels
        )
        assert gap == (
            pytest.approx(upper.mean() - lower.mean(), abs=1e-9)
            if len(upper) and len(lower)
            else None
        )
        if min(len(upper), len(lower)) < 30:
            assert (ci_low, ci_high) == (None, None)
        else:
            std_error = math.sqrt(upper.var() / len(upper) + lower.var() / len(lower))
            assert (ci_low, ci_high) == pytest.approx(
                (gap - 1.96 * std_error, gap + 1.96 * std_error), abs=std_error
            )


@pytest.mark.parametrize(
    "draw", [estimates.draw_sample, uncertainty.bootstrap_intervals]
)
def test_sampling_depends_on_seed_not_row_order(spark, configure, draw):
    rows = make_edge_case_rows(5, 900, [2021])
    baseline = collect_sorted_rows(draw(make_silver_df(spark, rows)))
    assert collect_sorted_rows(draw(make_silver_df(spark, rows), seed=7)) != baseline
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    assert collect_sorted_rows(draw(make_silver_df(spark, rows[::-1]))) == baseline


def test_poisson_samples_have_expected_moments_and_are_deterministic_per_seed():
    means = np.array([1, 7, 10**7, 1])
    seeds = np.array([2**60, 2**61, 2**62, 2**60])
    draws = draw_poisson_samples(means, seeds, 40_000)
    assert draws.mean(axis=1) == pytest.approx(means, rel=0.02) and draws.var(
        axis=1
    ) == pytest.approx(means, rel=0.04)
    assert (draws[0] == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert (draws[0] == draws[3]).all() and (
        draws[1] == draw_poisson_samples(means[1:2], seeds[1:2], 40_000)
    ).all()
