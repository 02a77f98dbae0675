"""Test the shingle similarity join against an all-pairs comparison of Python sets."""

import random
import re
from itertools import combinations

import pytest

from scoregap import limits
from scoregap.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    build_shingle_index,
)
from tests.comparing import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    find_connected_components,
    table,
    add_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def cluster_by_brute_force(
    texts: list, similarity: SimilarityConfig
) -> tuple[list, dict]:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    overlaps = (
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in combinations(range(len(shingle_sets)), 2)
    )
    sizes = {
        (left, right): (
            intersection,
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection,
        )
        for left, right, intersection in overlaps
        if intersection
    }
    links = {
        pair: (intersection, union)
        for pair, (intersection, union) in sizes.items()
        if 100 * intersection >= similarity.percent * union
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            range(len(shingle_sets)), links
        ).items()
    ], links


def make_edge_case_texts() -> list:
    rng = random.Random(4)
    unique_words = [f"w{i}" for i in range(30_000)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        "a\x0bb ",
        "a\u00a0b",
        "É",
        "é",
        "x " * 50,
        "x " * 9,
    ]
    texts += [" ".join(unique_words[start : start + 64]) for start in range(0, 80, 8)]
    texts += [
        " ".join(unique_words[200:207]),
        " ".join(unique_words[200:208]),
        " ".join(unique_words[201:209]),
    ]
    texts += [
        " ".join(unique_words[300:]),
        " ".join(unique_words[300:-3000]),
        " ".join(unique_words[300:15_000]),
    ]
    shared_prefix = words(rng, 60)
    texts += [
        " ".join(shared_prefix + words(rng, rng.randrange(4, 30))) for _ in range(40)
    ]
    for _ in range(12):
        variants = [words(rng, rng.randrange(20, 120))]
        for _ in range(14):
            edited = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = rng.choice(["one", "two"])
            variants.append(edited)
        texts += map(" ".join, rng.sample(variants, 11))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, broadcast_rows",
    [(SimilarityConfig(), 10**6), (SimilarityConfig(2, 50, 3), 0)],
)
def test_clusters_and_links_match_brute_force(
    spark, configure, similarity, broadcast_rows
):
    configure({limits.MAX_BROADCAST_ROWS.name: broadcast_rows})
    texts = make_edge_case_texts()
    expected_clusters, expected_links = cluster_by_brute_force(texts, similarity)
    documents_df = make_documents(spark, texts)
    index = build_shingle_index(
        add_conflicting_columns(
            documents_df.union(documents_df.limit(30)), "size", "rank", "component_id"
        ),
        similarity,
    )
    assert len(index.pivots) == similarity.fragments - 1
    assert collect_sorted_rows(index.classes()) == expected_clusters
    canonical_ids = {texts.index(text) for text in texts}
    actual_links = sorted(
        (tuple(sorted(row[:2])), row[2:]) for row in collect_rows(index.links())
    )
    assert actual_links == [
        (pair, sizes)
        for pair, sizes in expected_links.items()
        if canonical_ids.issuperset(pair)
    ]


def test_clusters_large_near_duplicate_group_without_comparing_all_pairs(
    spark, monkeypatch
):
    base_words = words(random.Random(5), 150)
    texts = [
        " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]])
        for i in range(1500)
    ]
    index = build_shingle_index(make_documents(spark, texts))
    candidate_counts = []
    original_count_overlaps = type(index)._count_overlaps

    def count_overlaps_spy(self, candidates):
        candidate_counts.append(candidates.count())
        return original_count_overlaps(self, candidates)

    monkeypatch.setattr(type(index), "_count_overlaps", count_overlaps_spy)
    assert collect_rows(index.classes().groupBy("component_id").count()) == [(0, 1500)]
    assert sum(candidate_counts) < 50 * len(texts)


def test_drop_near_duplicates_keeps_lowest_id_once_and_preserves_columns(spark):
    rows = [
        ("a b c d e f", 5),
        ("A B C D E F", 2),
        (None, 3),
        (None, 4),
        ("a b c d e f", None),
    ]
    input_df = add_conflicting_columns(
        table(spark, rows + rows[:3], "text string, doc_id long"),
        "component_id",
        "odd.name",
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (3,), (4,), (None,)]


def test_empty_table(spark):
    assert build_shingle_index(make_documents(spark, [])).classes().count() == 0
