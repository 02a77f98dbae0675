"""Tests for each corpus pipeline stage, using synthetic documents with known defects."""

import random

import pytest

import corpus_pipeline
from scoregap.operators.staging import stage
from tests.comparing import collect_rows
from tests.llm.corpora import (
    add_insults,
    make_low_quality_text,
    generate_prose,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(8, 30)) for _ in range(300)]
    texts += [add_insults(rng, generate_prose(rng, 12)) for _ in range(60)] + [
        make_low_quality_text(rng, generate_prose(rng, 12)) for _ in range(60)
    ]
    texts += [texts[0], texts[1] + " Ba de.", generate_prose(rng, 5000), None, ""]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id < 360), int(300 <= doc_id < 360))
        for doc_id in range(420)
        if doc_id % 3
    ]
    table(spark, [*labels, (0, None, None)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = input_df = add_conflicting_columns(
        table(spark, rows + rows[5:6], DOCUMENTS_SCHEMA),
        "score",
        "size",
        "component_id",
        "token_ids",
    )
    ids_by_stage = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = stage(stage_fn(spark, docs_df, str(tmp_path))).frame
        ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")
        )

    assert set(ids_by_stage["toxicity"]) == set(range(425)) - set(range(300, 360))
    assert set(ids_by_stage["quality"]) - {423, 424} == {*range(300), 420, 421, 422}
    assert set(ids_by_stage["quality"]) - set(ids_by_stage["near_duplicates"]) == {
        420,
        421,
    }
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"]) and len(
        ids_by_stage["mixing"]
    ) > len(set(ids_by_stage["mixing"]))
    assert (
        ids_by_stage["tokens"] == ids_by_stage["mixing"]
        and docs_df.filter("lossless IS NOT TRUE").isEmpty()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "Ba de fi.", None, None)]], ids=["no documents", "no labels"]
)
def test_runs_without_training_data(spark, tmp_path, rows):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
