"""Test the full-table jobs against their SQL definitions or by held-out accuracy."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
import tiktoken

from scoregap.definitions import load_query
from scoregap.llm import jobs
from scoregap.llm.bpe import SPLIT_PATTERN, Vocabulary
from tests.comparing import assert_same_table, to_pandas


@pytest.mark.parametrize(
    "job, name", [(jobs.shingle_duplicates, "documents"), (jobs.url_verdicts, "pages")]
)
def test_job_matches_sql_definition(spark, folders, job, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folders['typical']}/{name}.parquet").create_view(
            name
        )
        expected = connection.sql(load_query(job.__name__)).to_arrow_table()
    assert_same_table(job(spark, folders["typical"]).toArrow(), expected)


@pytest.mark.parametrize(
    "job, label, folds, fold",
    [(jobs.quality_scores, "quality", 4, 2), (jobs.toxicity_scores, "toxic", 3, 1)],
)
def test_held_out_accuracy(spark, folders, job, label, folds, fold):
    scored = to_pandas(job(spark, folders["typical"]))
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{folders['typical']}/labels.parquet")
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() > 0.9


def test_token_digests(spark, folders):
    ranks = Vocabulary.load().ranks
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    documents = pd.read_parquet(f"{folders['typical']}/documents.parquet")
    for row in (
        to_pandas(jobs.token_digests(spark, folders["typical"]))
        .merge(documents, how="right")
        .itertuples()
    ):
        token_ids = np.array(reference.encode_ordinary(row.text), "<u4")
        digests = (
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(row.text.encode()).hexdigest(),
        )
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(token_ids),
            *digests,
        )
