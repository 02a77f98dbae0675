"""Jobs that run each operator on a full table, given a Spark session and a directory of Parquet tables."""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoregap.functions.text import to_ddl
from scoregap.llm.batches import map_texts
from scoregap.llm.bpe import Vocabulary
from scoregap.llm.embedding_dedup import cluster_duplicate_embeddings
from scoregap.llm.jaccard import build_shingle_index
from scoregap.llm.mixing import compute_document_sizes, plan_mix, assign_cyclic_weights
from scoregap.llm.neighbours import build_index
from scoregap.llm.quality import train_quality_model
from scoregap.llm.style_tree import extract_main_text
from scoregap.llm.toxicity import train_toxicity
from scoregap.llm.url_rules import apply_url_rules
from scoregap.operators.frames import create_local_table, project
from scoregap.sources.tables import read_table

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_DIGEST_TYPES = {
    "n_tokens": "bigint",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased to `label`, from the labels table."""
    return project(read_table(spark, data_dir, "labels"), "doc_id", label=label_col)


def _in_fold(n_folds: int, fold: int) -> str:
    return f"crc32(binary(string(doc_id))) % {n_folds} = {fold}"


def _with_prediction(
    scored: DataFrame, holdout_expr: str, *extra_cols: str
) -> DataFrame:
    prediction_expr = f"int(score >= {DECISION_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "score", prediction_expr, *extra_cols
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster, at a cosine similarity threshold of 0.93 within its label."""
    return cluster_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the documents are held out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    holdout_expr = _in_fold(4, 2)
    model = train_quality_model(
        documents, read_labels(spark, data_dir, "quality").filter(f"NOT {holdout_expr}")
    )
    return _with_prediction(
        documents.select("doc_id", model.score("text").alias("score")), holdout_expr
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a Jaccard threshold of 0.75 on five-word shingles."""
    return build_shingle_index(read_table(spark, data_dir, "documents")).classes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic word. A third are held out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    holdout_expr = _in_fold(3, 1)
    model = train_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(f"NOT {holdout_expr}")
    )
    scored = documents.select("doc_id", model.judge("text").alias("judged")).select(
        "doc_id", "judged.*"
    )
    return _with_prediction(scored, holdout_expr, "worst_word")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allows or blocks each page, along with the matching rule."""
    rules = create_local_table(
        spark, URL_RULES, dict.fromkeys(["verdict", "host", "path"], "string")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def _compute_digests(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    ids = vocabulary.encode_texts(texts)
    token_counts = ids.value_lengths().to_numpy().astype(np.int64)
    packed_ids = np.split(
        ids.flatten().to_numpy().astype("<u4"), np.cumsum(token_counts)
    )[:-1]
    outputs = packed_ids, vocabulary.decode_ids(ids).to_pylist()
    digests = (
        pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())
        for rows in outputs
    )
    return pa.StructArray.from_arrays([token_counts, *digests], list(_DIGEST_TYPES))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    digests = map_texts(
        partial(_compute_digests, Vocabulary.load()),
        "text",
        f"struct<{to_ddl(_DIGEST_TYPES)}>",
    )
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document when mixing by `SOURCE_WEIGHTS`, up to three epochs per source."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).report(sizes)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), count=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
