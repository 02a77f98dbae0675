"""Tests for water-filling targets against hand-computed values, and for the sampling that meets them."""

import random
from collections import Counter

import pytest

from scoregap.llm.mixing import (
    MixingConfig,
    compute_document_sizes,
    plan_mix,
    assign_cyclic_weights,
)
from tests.comparing import collect_rows, collect_sorted_rows, to_pandas
from tests.llm.corpora import table, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    word_counts = {"a": 10, "b": 80, "c": 410, None: 500, "empty": 0}
    sizes_df = compute_document_sizes(
        table(
            spark,
            [(size, source, "w " * size) for source, size in word_counts.items()],
            DOCUMENTS_SCHEMA,
        )
    )
    weights_df = assign_cyclic_weights(sizes_df, (5, 2, 1))
    assert dict(collect_rows(weights_df)) == {
        "a": 5,
        "b": 2,
        "c": 1,
        "empty": 5,
        None: 2,
    }
    # "a" and "empty" are capped first, raising "b" from 133 to 388, above its cap. The remaining 730 is split 1:2.
    targets = dict(
        collect_rows(
            plan_mix(sizes_df, weights_df).report(sizes_df), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 240, "c": 730 / 3, None: 1460 / 3, "empty": 0}
    )


def test_cyclic_weights_follow_source_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = [
        *sorted(["", "Z", "é", "\uffff", "🙂", *(f"host{i}" for i in range(2000))]),
        None,
    ]
    sizes_df = table(
        spark, [(source,) for source in sources[::-1] * 2], "source string"
    )
    expected = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    assert dict(collect_rows(assign_cyclic_weights(sizes_df, (5, 2, 1)))) == expected


def test_sampling_meets_source_targets_and_is_deterministic(spark):
    rng = random.Random(1)
    sources = rng.choices(["Z", "a", "é", "hot", None], [1, 8, 12, 30, 10], k=3000)
    rows = [
        (doc_id, source, "w\t" * int(rng.paretovariate(1.5) * 5))
        for doc_id, source in enumerate(sources)
    ]
    input_df = add_conflicting_columns(
        table(spark, [*rows, (3000, "a", None), (3001, "a", "")], DOCUMENTS_SCHEMA),
        "copies",
        "size",
        "a.b",
    )

    def build_plan_and_report(df, seed=0):
        sizes_df = compute_document_sizes(df)
        plan = plan_mix(
            sizes_df,
            assign_cyclic_weights(sizes_df, (5, 2, 1)),
            MixingConfig(seed=seed, bucket_rows=100),
        )
        return plan, to_pandas(plan.report(sizes_df).orderBy("doc_id"))

    plan, report = build_plan_and_report(input_df)
    by_source = report.groupby("source", dropna=False)
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 5
    assert (
        by_source.copies.max() - by_source.copies.min()
    ).max() == 1 and report.copies.max() == 3
    assert report.equals(
        build_plan_and_report(input_df.repartition(7))[1]
    ) and not report.equals(build_plan_and_report(input_df, seed=1)[1])
    mixed_df = plan.apply(input_df)
    assert mixed_df.columns == input_df.columns
    assert Counter(doc_id for (doc_id,) in collect_rows(mixed_df, "doc_id")) == Counter(
        dict(zip(report.doc_id, report.copies))
    )


def test_handles_unweighted_sources_duplicates_and_budget_above_all_caps(spark):
    rows = [
        (1, "a", "x\u00a0y z"),
        (1, "a", "x\u00a0y z"),
        (None, "a", "x"),
        (2, "b", "w " * 200_000),
        (3, "c", "w"),
    ]
    sizes_df = compute_document_sizes(table(spark, rows, DOCUMENTS_SCHEMA))
    report_df = plan_mix(
        sizes_df, table(spark, [("a", 1.0), ("c", None)], WEIGHTS_SCHEMA)
    ).report(sizes_df)
    expected = [(1, 2, 6), (1, 2, 6), (2, 200_000, 0), (3, 1, 0), (None, 1, 3)]
    assert collect_sorted_rows(report_df, "doc_id", "size", "taken") == expected


def test_handles_empty_input(spark):
    sizes_df = compute_document_sizes(table(spark, [], DOCUMENTS_SCHEMA))
    assert (
        plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1]))
        .report(sizes_df)
        .count()
        == 0
    )
