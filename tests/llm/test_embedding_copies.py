"""Test large groups of identical embeddings, whose links are counted without pairwise comparison."""

import pytest

from scoregap import limits
from scoregap.llm.embedding_dedup import cluster_duplicate_embeddings
from tests.comparing import collect_rows


def test_exact_duplicates_count_as_links_and_share_a_cluster(spark, configure):
    configure({limits.MAX_BROADCAST_ROWS.name: 0})
    # Three directions 0.3 radians apart: the middle one matches both outer ones, which don't match each other.
    embedding_expr = "array(cos(id % 3 * 0.3), sin(id % 3 * 0.3)) AS embedding"
    input_df = spark.range(150_002).selectExpr(
        "id AS vec_id", embedding_expr, "int(id > 150000) AS label"
    )
    counts_df = (
        cluster_duplicate_embeddings(input_df)
        .groupBy("component_id", "kept", "n_links")
        .count()
    )
    expected = [
        (0, False, 99_999, 50_000),
        (0, False, 100_000, 50_000),
        (0, False, 150_000, 50_000),
    ]
    assert sorted(collect_rows(counts_df)) == [
        *expected,
        (0, True, 100_000, 1),
        (150_001, True, 0, 1),
    ]


def test_rejects_threshold_outside_cosine_range(spark):
    with pytest.raises(ValueError, match="cosine"):
        cluster_duplicate_embeddings(spark.range(1), threshold=93)
