"""Test the models against candidate-level NumPy fits and held-out labels."""

import numpy as np
import pandas as pd
import pytest

from scoregap.models import (
    adjustment,
    classifiers,
    clusters,
    components,
    matching,
    value_added,
)
from scoregap.schema import SCORES
from tests.comparing import collect_rows, collect_sorted_rows, to_pandas
from tests.samples import make_edge_case_rows, make_candidate, frame, make_silver_df

both_deliveries = pytest.mark.parametrize("delivery", ["typical", "awkward"])
FACTORS = ["faixa_renda", "tipo_escola", "regiao"]


def filter_fully_labelled(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.faixa_renda != "Não informado"].dropna(subset=["ano", *FACTORS])


@pytest.mark.parametrize(
    "job",
    [
        adjustment.adjusted_gap_regression,
        adjustment.reweighted_yearly_gaps,
        matching.matched_school_gap,
        value_added.school_value_added,
        components.score_principal_components,
        clusters.score_profile_clusters,
        classifiers.absence_model,
        classifiers.school_type_imputation,
    ],
)
def test_empty_input_returns_no_rows(spark, folders, job):
    assert job(spark, folders["empty"]).collect() == []


@both_deliveries
def test_regression_on_aggregates_matches_row_level_regression(
    spark, folders, cleaned, delivery
):
    expected, row_counts = {}, {}
    for year, year_pdf in (
        filter_fully_labelled(cleaned[delivery])
        .query("tipo_escola_codigo > 1")
        .groupby("ano")
    ):
        dummies = pd.get_dummies(
            year_pdf[FACTORS], prefix="", prefix_sep="", dtype=float
        ).assign(intercept=1.0)
        design = dummies.drop(
            columns=["Baixa renda", "Pública", "Sudeste"], errors="ignore"
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, year_pdf.overall_score)
        if rank == design.shape[1]:
            expected |= {
                (year, term): value
                for term, value in zip(design.columns, coefficients, strict=True)
            }
            row_counts[year] = len(year_pdf)
    actual = collect_rows(adjustment.adjusted_gap_regression(spark, folders[delivery]))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, abs=1e-7)
    assert {row[0]: row[3] for row in actual} == row_counts


def test_regression_skips_rank_deficient_years(spark):
    confounded = [
        make_candidate(1, 2021),
        make_candidate(2, 2021, tp_escola="3", q006="Q"),
    ]
    without_baseline = [make_candidate(3, 2022, sg_uf_prova="BA")]
    result_df = adjustment.regress_on_labels(
        make_silver_df(
            spark, [*confounded, *without_baseline, make_candidate(4, 2023, 321)]
        )
    )
    assert collect_rows(result_df) == [(2023, "intercept", 321, 1)]


@both_deliveries
def test_reweighting_matches_row_level_iterative_proportional_fitting(
    spark, folders, cleaned, delivery
):
    labelled_pdf = filter_fully_labelled(cleaned[delivery])
    targets = {
        factor: labelled_pdf[factor].value_counts(normalize=True) for factor in FACTORS
    }
    actual = {
        row[0]: row[1:]
        for row in collect_rows(
            adjustment.reweighted_yearly_gaps(spark, folders[delivery])
        )
    }
    assert actual.keys() == set(labelled_pdf.ano)
    for year, year_pdf in labelled_pdf.groupby("ano"):
        if any(
            year_pdf[factor].nunique() < len(shares)
            for factor, shares in targets.items()
        ):
            assert actual[year] == (len(year_pdf), None, None, None)
            continue
        weights = pd.Series(1.0, year_pdf.index)
        for factor in FACTORS * 60:
            weights *= year_pdf[factor].map(targets[factor]) / weights.groupby(
                year_pdf[factor]
            ).transform("sum")
        school_type = year_pdf.tipo_escola_codigo
        band = year_pdf.ordem_renda
        masks = (True, school_type == 3, school_type == 2, band == 5, band == 1)
        mean, private, public, high, low = (
            np.average(year_pdf.nota_matematica, weights=weights * mask)
            for mask in masks
        )
        assert actual[year] == pytest.approx(
            (len(year_pdf), mean, private - public, high - low), abs=1e-7
        )


def test_reweighting_can_be_infeasible_with_all_categories_present(spark):
    confounded = [
        make_candidate(1, 2021),
        make_candidate(2, 2021, tp_escola="3", q006="Q"),
    ]
    unconfounded = [
        make_candidate(3, 2022, 400),
        make_candidate(4, 2022, q006="Q"),
        make_candidate(5, 2022, 800, tp_escola="3", q006="Q"),
    ]
    infeasible, feasible = collect_sorted_rows(
        adjustment.reweight_years(make_silver_df(spark, confounded + unconfounded))
    )
    assert infeasible == (2021, 2, None, None, None)
    assert feasible == pytest.approx((2022, 3, 580, 800 - 1300 / 3, 300))


@both_deliveries
def test_school_effects_match_row_level_ridge_regression(
    spark, folders, cleaned, delivery
):
    valid_pdf = cleaned[delivery][
        cleaned[delivery].co_escola.str.fullmatch("[0-9]{8}", na=False)
    ]
    schools, bands = (
        pd.get_dummies(valid_pdf[name], dtype=float)
        for name in ("co_escola", "faixa_renda")
    )
    design = np.hstack([schools, bands])
    penalty = np.diag([10.0] * schools.shape[1] + [0.0] * bands.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ valid_pdf.overall_score
    )[: schools.shape[1]]

    result_pdf = (
        to_pandas(value_added.school_value_added(spark, folders[delivery]))
        .set_index("co_escola")
        .sort_index()
    )
    by_school = valid_pdf.groupby("co_escola").overall_score
    assert dict(result_pdf.row_count) == dict(by_school.size())
    assert list(result_pdf.raw_mean) == pytest.approx(list(by_school.mean()), abs=1e-9)
    assert list(result_pdf.adjusted_mean) == pytest.approx(
        valid_pdf.overall_score.mean() + effects, abs=1e-8
    )


def test_school_effects_do_not_require_all_income_bands(spark):
    rows = [
        make_candidate(1, score=400, co_escola="00000001"),
        make_candidate(2, score=620, co_escola="00000002"),
    ]
    adjusted_means = collect_sorted_rows(
        value_added.school_effects(make_silver_df(spark, rows)), "adjusted_mean"
    )
    assert [mean for (mean,) in adjusted_means] == pytest.approx([500, 520])


@both_deliveries
def test_pca_matches_svd_of_standardised_scores(spark, folders, cleaned, delivery):
    scores = cleaned[delivery][list(SCORES)]
    _, singular_values, vectors = np.linalg.svd(
        (scores - scores.mean()) / scores.std(), full_matrices=False
    )
    expected_loadings = [vector * np.sign(max(vector, key=abs)) for vector in vectors]
    result_pdf = to_pandas(
        components.score_principal_components(spark, folders[delivery])
    )
    loadings = result_pdf.pivot(
        index="component_number", columns="subject", values="loading"
    )[list(SCORES)]
    assert loadings.to_numpy() == pytest.approx(np.array(expected_loadings), abs=1e-8)
    variance_ratios = result_pdf.groupby("component_number").explained_share.first()
    assert list(variance_ratios) == pytest.approx(
        singular_values**2 / (singular_values**2).sum()
    )


def test_pca_returns_no_components_when_a_score_is_constant(spark):
    rows = [
        make_candidate(row_id, score=400 + row_id, nu_nota_mt="0.1")
        for row_id in range(9)
    ]
    assert components.principal_components(make_silver_df(spark, rows)).count() == 0


@both_deliveries
def test_clusters_converge_with_lower_inertia_than_score_quintiles(
    spark, folders, cleaned, delivery
):
    result_pdf = to_pandas(clusters.score_profile_clusters(spark, folders[delivery]))
    joined_pdf = (
        cleaned[delivery]
        .merge(result_pdf, on=["row_id", "faixa_renda"], validate="1:1")
        .sort_values("overall_score")
    )
    points = joined_pdf[list(SCORES)].to_numpy()
    centroids = joined_pdf.groupby("cluster_number")[list(SCORES)].mean()
    assert len(joined_pdf) == len(result_pdf) == len(cleaned[delivery])
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.sum(axis=1).is_monotonic_increasing
    )

    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[
        np.arange(len(joined_pdf)), joined_pdf.cluster_number - 1
    ]
    assert joined_pdf.centre_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-8
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (assigned_distances**2).sum() <= sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )


@pytest.mark.parametrize(
    ("scores", "numbers"),
    [
        ([500.1] * 3, [1, 1, 1]),
        ([500.3, 500.1, 500.2, 500.1], [3, 1, 2, 1]),
        ([500.1] * 300 + [500.2, 500.3, -7, 1e308], [2] * 300 + [3, 4, 1, 5]),
    ],
)
def test_cluster_count_matches_distinct_scores_up_to_k(spark, scores, numbers):
    rows = [make_candidate(row_id, score=score) for row_id, score in enumerate(scores)]
    result_df = clusters.cluster_profiles(make_silver_df(spark, rows))
    assert collect_sorted_rows(result_df, "row_id", "cluster_number") == list(
        enumerate(numbers)
    )


@pytest.mark.parametrize("fit", [clusters.cluster_profiles, matching.matched_pairs])
def test_seeded_results_are_independent_of_row_order(spark, configure, fit):
    rows = make_edge_case_rows(6, 500, [2021])
    baseline = collect_sorted_rows(fit(make_silver_df(spark, rows)))
    configure({"spark.sql.adaptive.enabled": "false"})
    assert collect_sorted_rows(fit(make_silver_df(spark, rows[::-1]))) == baseline


def test_matching_falls_back_from_municipality_to_state_to_region(spark):
    def make_row(row_id, school_type, municipality="0000001", **fields):
        return make_candidate(
            row_id, tp_escola=school_type, co_municipio_prova=municipality, **fields
        )

    rows = [
        make_row(1, "2"),
        make_row(2, "2", "0000002"),
        make_row(3, "2", None, q006="H"),
        make_row(4, "2", q006="Q"),
    ]
    rows += [make_row(11, "3"), make_row(12, "3"), make_row(13, "3", None, q006="H")]
    rows += [make_row(14, "3", q006="O", sg_uf_prova="RJ")]
    rows += [
        make_row(15, "3", sg_uf_prova="BA"),
        make_row(16, "3", nu_ano="2022"),
        make_row(17, "3", q006=None),
    ]
    pairs_df = matching.matched_pairs(make_silver_df(spark, rows))
    assert collect_sorted_rows(
        pairs_df, "private_row_id", "public_row_id", "match_level"
    ) == [
        (11, 1, "municipality"),
        (12, 1, "municipality"),
        (13, 3, "state"),
        (14, 4, "region"),
        (15, None, None),
        (16, None, None),
    ]


@both_deliveries
def test_private_candidates_are_matched_at_most_specific_available_level(
    spark, folders, cleaned, delivery
):
    pdf = filter_fully_labelled(cleaned[delivery]).set_index("row_id")
    municipality = pdf.co_municipio_prova.where(
        pdf.co_municipio_prova.str.fullmatch("[0-9]{7}", na=False)
    )
    state_key = pdf.ano.astype(str) + pdf.uf + pdf.renda_codigo
    region_key = pdf.ano.astype(str) + pdf.regiao + pdf.faixa_renda
    match_keys = {
        "municipality": state_key + municipality,
        "state": state_key,
        "region": region_key,
    }
    control_keys = {
        level: set(keys[pdf.tipo_escola_codigo == 2].dropna())
        for level, keys in match_keys.items()
    }

    pairs = matching.matched_candidate_pairs(spark, folders[delivery]).collect()
    assert sorted(pair.private_row_id for pair in pairs) == sorted(
        pdf.index[pdf.tipo_escola_codigo == 3]
    )
    for _, private_id, public_id, level, _, public_score in pairs:
        assert level == next(
            (
                name
                for name, keys in match_keys.items()
                if keys[private_id] in control_keys[name]
            ),
            None,
        )
        if level:
            assert (
                match_keys[level][public_id] == match_keys[level][private_id]
                and pdf.tipo_escola_codigo[public_id] == 2
            )
            assert public_score == pytest.approx(pdf.overall_score[public_id])


@both_deliveries
def test_matched_gap_equals_mean_paired_difference(spark, folders, delivery):
    pairs_pdf = to_pandas(matching.matched_candidate_pairs(spark, folders[delivery]))
    differences = (pairs_pdf.private_score - pairs_pdf.public_score).groupby(
        pairs_pdf.ano
    )
    yearly_pdf = to_pandas(
        matching.matched_school_gap(spark, folders[delivery])
    ).set_index("ano")
    assert dict(yearly_pdf.private_rows) == dict(differences.size())
    assert dict(yearly_pdf.matched_rows) == dict(differences.count())
    assert dict(yearly_pdf.matched_gap) == pytest.approx(
        dict(differences.mean()), nan_ok=True
    )


def test_matching_recovers_school_effect_confounded_by_income(spark):
    rng, rows = np.random.default_rng(1), []
    for row_id in range(3000):
        is_high_income = rng.random() < 0.5
        is_private = rng.random() < (0.7 if is_high_income else 0.1)
        score = round(
            450 + 150 * is_high_income + 30 * is_private + rng.normal(0, 10), 1
        )
        rows.append(
            make_candidate(
                row_id,
                score=score,
                q006="AQ"[is_high_income],
                tp_escola="23"[is_private],
            )
        )
    (result,) = matching.matched_gaps(make_silver_df(spark, rows)).collect()
    assert result.matched_rows == result.matched_in_state == result.private_rows
    assert result.matched_gap == pytest.approx(30, abs=2) and result.unmatched_gap > 100


def area_under_curve(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = probabilities[labels].to_numpy()[:, None]
    negatives = probabilities[~labels].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_absence_model_predicts_held_out_batch(spark, folders):
    result_pdf = to_pandas(classifiers.absence_model(spark, folders["typical"]))
    raw_pdf = pd.read_parquet(f"{folders['typical']}/candidates.parquet")
    assert sorted(result_pdf.row_id) == sorted(
        raw_pdf.row_id[raw_pdf.batch_year == raw_pdf.batch_year.max()]
    )
    assert area_under_curve(result_pdf.is_absent, result_pdf.absence_probability) >= 0.6
    assert result_pdf.absence_probability.mean() == pytest.approx(
        result_pdf.is_absent.mean(), abs=0.05
    )


def test_held_out_labels_do_not_leak_into_absence_probabilities(spark):
    train_rows = [
        make_candidate(
            row_id, 2021, "" if row_id % 4 == 0 else 500, q006="AQ"[row_id % 2]
        )
        for row_id in range(80)
    ]
    unseen = dict.fromkeys(["q006", "tp_escola"]) | {
        "sg_uf_prova": "??",
        "co_municipio_prova": "new",
    }

    def predict(score):
        test_rows = [
            make_candidate(100 + n, 2022, score, **codes)
            for n, codes in enumerate([{}, {"q006": "Q"}, unseen])
        ]
        return collect_sorted_rows(
            classifiers.predict_absence(frame(spark, train_rows + test_rows))
        )

    present, absent = predict("500"), predict("nan")
    assert [row[1] for row in present + absent] == [False] * 3 + [True] * 3
    assert [row[2] for row in present] == pytest.approx([row[2] for row in absent])
    assert 1 > present[0][2] > present[2][2] > present[1][2] > 0


def test_classifiers_return_default_probability_for_single_batch(spark):
    rows = [make_candidate(1), make_candidate(2, tp_escola="1")]
    assert collect_rows(
        classifiers.predict_absence(frame(spark, rows)), "absence_probability"
    ) == [(0.5,), (0.5,)]
    imputed_df = classifiers.impute_school_type(make_silver_df(spark, rows))
    assert collect_sorted_rows(imputed_df) == [
        (1, "held_out", False, 0.5),
        (2, "imputed", None, 0.5),
    ]


@both_deliveries
def test_school_types_are_imputed_and_validated_on_held_out_batch(
    spark, folders, cleaned, delivery
):
    result_pdf = to_pandas(classifiers.school_type_imputation(spark, folders[delivery]))
    silver_pdf = cleaned[delivery]
    held_out_pdf = result_pdf[result_pdf.row_role == "held_out"]
    labelled_pdf = silver_pdf[
        silver_pdf.tipo_escola_codigo.isin([2, 3])
        & (silver_pdf.batch_year == silver_pdf.batch_year.max())
    ]
    assert sorted(result_pdf.row_id[result_pdf.row_role == "imputed"]) == sorted(
        silver_pdf.row_id[silver_pdf.tipo_escola_codigo == 1]
    )
    assert dict(held_out_pdf.set_index("row_id").is_private) == dict(
        labelled_pdf.set_index("row_id").tipo_escola_codigo == 3
    )
    assert result_pdf.private_probability.between(0, 1).all()
    if delivery == "typical":
        labels = held_out_pdf.is_private.astype(bool)
        assert area_under_curve(labels, held_out_pdf.private_probability) >= 0.78
        assert held_out_pdf.private_probability.mean() == pytest.approx(
            labels.mean(), abs=0.04
        )


def test_years_with_disjoint_categories_cannot_be_reweighted(spark):
    rows = [
        make_candidate(1, 2021, 400),
        make_candidate(2, 2022, 700, sg_uf_prova="RS", q006="Q", tp_escola="3"),
    ]
    assert collect_rows(
        adjustment.reweight_years(make_silver_df(spark, rows)), "weighted_mean"
    ) == [(None,), (None,)]


def test_extreme_scores_are_clustered_without_clipping(spark):
    scores = [400, 500, 1e151, 1e152, 1e308, 1e308, 1e308]
    rows = [make_candidate(row_id, 2021, score) for row_id, score in enumerate(scores)]
    result_df = clusters.cluster_profiles(make_silver_df(spark, rows))
    expected = [(row_id, min(row_id + 1, 5), 0) for row_id in range(7)]
    assert (
        collect_sorted_rows(result_df, "row_id", "cluster_number", "centre_distance")
        == expected
    )
