"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the previous stage's output. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from scoregap.llm.bpe import Vocabulary
from scoregap.llm.jaccard import drop_near_duplicates
from scoregap.llm.jobs import DECISION_THRESHOLD, SOURCE_WEIGHTS, read_labels
from scoregap.llm.mixing import compute_document_sizes, plan_mix, assign_cyclic_weights
from scoregap.llm.quality import train_quality_model
from scoregap.llm.toxicity import train_toxicity
from scoregap.operators.staging import stage
from scoregap.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop toxic ones. Null and empty texts are kept."""
    model = train_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return docs.filter(model.judge("text")["score"] < DECISION_THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality ones. Null text is scored as empty.

    The classifier needs labels from both classes; if either is missing, all documents are kept.
    """
    model = train_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return (
        docs.filter(model.score("text") >= DECISION_THRESHOLD)
        if model.knows_both_labels
        else docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are never treated as duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated documents keep their id."""
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).apply(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids`, `n_tokens` and a round-trip flag per row. Null text counts as empty."""
    encoded = docs.select(
        "doc_id", "source", Vocabulary.load().round_trip("text").alias("encoded")
    )
    return encoded.selectExpr(
        "doc_id", "source", "encoded.*", "bigint(size(encoded.token_ids)) AS n_tokens"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, transform in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = stage(transform(spark, docs, sf_dir))
        docs = checkpoint.frame
        if previous_checkpoint:
            previous_checkpoint.release()
    return docs
