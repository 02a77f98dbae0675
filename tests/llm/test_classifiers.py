"""Test the toxicity and quality classifiers on held-out texts. The insults and low-quality texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scoregap.llm.additive_model import BoostingConfig, fit_additive_model
from scoregap.llm.labelled import sample_labelled_documents
from scoregap.llm.quality import FEATURES, extract_text_features, train_quality_model
from scoregap.llm.string_kernel import SubsequenceKernel
from scoregap.llm.toxicity import train_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    add_insults,
    make_low_quality_text,
    labels,
    generate_prose,
    add_conflicting_columns,
)


def score_texts(spark, score_column, texts) -> list:
    scored_df = add_conflicting_columns(
        make_documents(spark, texts), "score", "label"
    ).select("doc_id", score_column)
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_kernel_matches_brute_force_subsequence_count():
    kernel = SubsequenceKernel()
    samples = ["dimwit", "dimxwit", "nitwit", "a", "ñandú"]

    def extract_subsequence_features(word: str) -> dict:
        padded, features = f"^{word}$", {}
        index_tuples = [
            indices
            for length in (3, 4, 5)
            for indices in combinations(range(len(padded)), length)
        ]
        weights = {
            indices: 0.6**gaps
            for indices in index_tuples
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2
        }
        for indices, weight in weights.items():
            subsequence = "".join(padded[i] for i in indices)
            features[subsequence] = features.get(
                subsequence, 0
            ) + weight / np.linalg.norm(list(weights.values()))
        return features

    vectors = list(map(extract_subsequence_features, samples))
    expected = np.array(
        [
            [sum(left[key] * right.get(key, 0) for key in left) for right in vectors]
            for left in vectors
        ]
    )
    words = pa.array(samples)
    coefficients = np.array([1, -2, 0.5, 3, 1])
    assert kernel.gram(words, words) == pytest.approx(expected, abs=1e-5)
    weighted_sum = kernel.combine(words, coefficients)
    assert kernel.project(words, weighted_sum) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    sentences = [
        generate_prose(rng, 1) if i % 5 else add_insults(rng, generate_prose(rng, 1))
        for i in range(600)
    ]
    labels_df = labels(spark, [int(i % 5 == 0) for i in range(600)] + [1, 0, None])
    documents_df = add_conflicting_columns(
        make_documents(spark, [*sentences, None, "", "dimwit"]), "label", "word"
    )
    return train_toxicity(
        documents_df, add_conflicting_columns(labels_df.union(labels_df), "text")
    )


def test_toxicity_model_classifies_held_out_texts(spark, toxicity):
    rng = random.Random(2)
    texts = [
        add_insults(rng, generate_prose(rng, 3)) if i % 2 else generate_prose(rng, 30)
        for i in range(200)
    ]
    scores = score_texts(spark, toxicity.judge("text")["score"], texts)
    assert [score >= 0.7 for score in scores] == [bool(i % 2) for i in range(200)]


def test_detects_obfuscated_insults_at_any_position(spark, toxicity):
    long_text = generate_prose(random.Random(3), 60_000)
    obfuscated = [
        "D.I.M.W.I.T",
        "ba n i t w i t de",
        "numbxskull",
        "blockkhead!!",
        "ba,dimwit",
        f"{long_text} nitwit",
    ]
    results = score_texts(
        spark,
        toxicity.judge("text"),
        [*obfuscated, long_text, "wit" * 100_000, None, "", "?!"],
    )
    assert [row.score >= 0.7 for row in results] == [True] * 6 + [False] * 5
    assert results[5].worst_word == "nitwit"
    assert results[-3:] == [(0, None)] * 3


@pytest.mark.parametrize(
    "texts, known", [([], []), (["dimwit"], [1]), (["ba de", None], [0, 1])]
)
def test_predicts_non_toxic_without_training_words_from_both_classes(
    spark, texts, known
):
    model = train_toxicity(make_documents(spark, texts), labels(spark, known))
    assert score_texts(spark, model.judge("text")["score"], ["dimwit"])[0] < 0.1
    assert score_texts(spark, model.judge("text"), []) == []


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:3000], targets[:3000], BoostingConfig(pairs=num_pairs)
        )
        for num_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    accuracies = [
        np.mean((model.probability(features[3000:]) > 0.5) == targets[3000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_text_features_match_hand_computed_values():
    text_features, empty_features = extract_text_features(
        pa.array(["Ab ab ab.\n## 1\n## 1", ""])
    )
    actual = dict(zip(FEATURES, text_features, strict=True))
    expected = {
        "upper_case_share": 1 / 19,
        "symbol_share": 4 / 19,
        "letterless_word_share": 4 / 7,
    }
    expected |= {
        "repeated_word_share": 2 / 7,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_features.any()


def test_quality_model_classifies_held_out_texts(spark):
    rng = random.Random(4)
    quality_labels = [int(i % 4 > 0) for i in range(600)]
    texts = [
        (
            generate_prose(rng, rng.randint(3, 40))
            if label
            else make_low_quality_text(rng, generate_prose(rng, 9))
        )
        for label in quality_labels
    ]
    labels_df = labels(spark, quality_labels[:400] + [None])
    model = train_quality_model(
        add_conflicting_columns(make_documents(spark, texts), "label", "features"),
        labels_df.union(labels_df),
    )
    text_with_noisy_tail = generate_prose(rng, 100) + "### ".join(
        generate_prose(rng, 30_000).split()
    )
    *scores, noisy_tail_score, null_score, empty_score = score_texts(
        spark, model.score("text"), [*texts[400:], text_with_noisy_tail, None, ""]
    )
    assert [int(score >= 0.7) for score in scores] == quality_labels[400:]
    assert noisy_tail_score < 0.7 and 0 <= null_score == empty_score <= 1


def test_quality_score_is_neutral_without_training_data(spark):
    model = train_quality_model(make_documents(spark, []), labels(spark, []))
    assert (
        score_texts(spark, model.score("text"), ["ba"]) == [0.5]
        and not model.knows_both_labels
    )


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    documents_df = make_documents(spark, map(str, range(100)))
    labels_df = labels(spark, [i % 2 for i in range(300)])
    samples = [
        collect_sorted_rows(
            sample_labelled_documents(df, labels_df, {(0,): 7, (1,): 80})
        )
        for df in (documents_df, documents_df.repartition(5))
    ]
    assert samples[0] == samples[1]
    assert sorted(label for *_, label in samples[0]) == [0] * 7 + [1] * 50
