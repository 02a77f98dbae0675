"""Size-limited samples of labelled documents for training classifiers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: Mapping[tuple[int, ...], int]
) -> DataFrame:
    """Sample up to `limits[label_values]` documents with a label in `label_values`, as `doc_id`, `text` and `label`.

    `labels` has `doc_id` and `label`. Null labels and labels of unknown documents are ignored, and a document with
    multiple labels gets the highest. Sampling uses a hash of the id, so it is independent of partitioning.
    Only ids are shuffled; the sampled ids, capped by `limits`, are broadcast for the join with the texts.
    """
    matched_labels = labels.select("doc_id", "label").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    max_labels = matched_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    samples = (
        max_labels.filter(F.col("label").isin(*label_values))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for label_values, limit in limits.items()
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(reduce(DataFrame.union, samples)), "doc_id"
    )
