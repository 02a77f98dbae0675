"""Test generic operators against brute-force results on skewed input with nulls, below and above their size limits."""

import random
import threading
from collections import Counter

import numpy as np
import pytest

from scoregap import limits
from scoregap.operators import ordering
from scoregap.operators.asof import join_as_of
from scoregap.operators.dedup import top_n_per_key, keep_first
from scoregap.operators.frames import (
    MissingColumnsError,
    create_local_table,
    require_columns,
    select_prefixed,
)
from scoregap.operators.lookup import (
    Lookup,
    _find_skewed_keys,
    join_lookups,
    filter_possible_matches,
)
from scoregap.operators.staging import run_concurrently, create_temp_path, stage
from scoregap.sources.files import FileStore
from tests.comparing import collect_rows, collect_sorted_rows


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, configure):
    if request.param == "salted":
        configure({limits.MAX_BROADCAST_ROWS.name: 0, limits.ROWS_PER_TASK.name: 2})
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_deduplication_and_top_n_follow_sort_order_across_partitions(spark):
    rows = [("a", 3), (None, 9), ("a", 1), (None, 4), ("b", 7), ("a", 2)]
    df = create_local_table(spark, rows, {"key": "string", "place": "int"}).repartition(
        4
    )
    assert collect_sorted_rows(keep_first(df, ["key"], ["place"])) == [
        ("a", 1),
        ("b", 7),
        (None, 4),
    ]
    top_df = top_n_per_key(df, ["key"], ["place DESC"], 2)
    assert collect_sorted_rows(top_df) == [
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 7, 1),
        (None, 4, 2),
        (None, 9, 1),
    ]


def test_lookup_join_does_not_drop_or_duplicate_rows(spark, either_join):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["hot", "hot", None, "unknown", f"k{n % 40}"]), n % 2)
        for n in range(300)
    ]
    values = {
        (key, subkey): f"{key}/{subkey}"
        for key in ["hot", None, *(f"k{n}" for n in range(60))]
        for subkey in (0, 1)
    }
    lookup_rows = [(*key, value) for key, value in values.items()]
    lookup_df = create_local_table(
        spark, lookup_rows, {"k": "string", "s": "int", "v": "string"}
    )
    joined_df = join_lookups(
        create_local_table(spark, rows, {"id": "int", "k": "string", "s": "int"}),
        Lookup(lookup_df, ["k", "s"]),
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, values.get(row[1:]) if row[1] else None) for row in rows
    ]


@pytest.mark.parametrize(
    "limit", [limits.MAX_BROADCAST_ROWS.name, limits.MAX_BROADCAST_BYTES.name]
)
def test_skewed_and_null_keys_are_balanced_across_partitions_above_broadcast_limit(
    spark, configure, limit
):
    configure(
        {
            limit: 0,
            limits.ROWS_PER_TASK.name: 50,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = join_lookups(
        skewed_df,
        Lookup(spark.range(30_000).selectExpr("id AS key", "-id AS value"), ["key"]),
    )
    rows_per_partition = Counter(
        collect_rows(joined_df.selectExpr("spark_partition_id()"))
    )
    assert sum(rows_per_partition.values()) == 30_000
    assert max(rows_per_partition.values()) < 1.5 * 30_000 / 8


def test_as_of_join_selects_latest_version_at_or_before_year(spark, either_join):
    versions = [
        ("a", 2018, 1),
        ("a", 2021, 2),
        ("a", 2021, 5),
        ("a", None, 9),
        (None, 2018, 3),
        ("b", 2022, 4),
    ]
    expected = {
        ("a", 2017): None,
        ("a", 2018): 1,
        ("a", 2020): 1,
        ("a", 2021): 5,
        ("a", 2030): 5,
        ("a", None): None,
    }
    expected |= {
        ("b", 2021): None,
        ("b", 2022): 4,
        ("c", 2022): None,
        (None, 2022): None,
    }
    joined_df = join_as_of(
        create_local_table(spark, expected, {"school": "string", "year": "int"}),
        create_local_table(
            spark, versions, {"school": "string", "filed": "int", "version": "int"}
        ),
        "school",
        "year",
        "filed",
        prefer=["version DESC"],
    )
    assert collect_sorted_rows(joined_df, "school", "year", "version") == [
        (*key, version) for key, version in expected.items()
    ]


@pytest.fixture(scope="module")
def grouped_values() -> list[tuple]:
    rng = random.Random(3)
    edge_cases = [-1e300, -5.0, -0.0, 0.0, 1e-12, 1e300]
    values = (
        rng.choice(
            [
                500.0,
                round(rng.gauss(500, 2), 2),
                rng.uniform(0, 1e4),
                rng.choice(edge_cases),
            ]
        )
        for _ in range(600)
    )
    return [
        (row_id, rng.choice(["x", "x", "y", None]), value)
        for row_id, value in enumerate(values)
    ]


def test_distribution_counts_lower_values_per_group(spark, grouped_values):
    df = create_local_table(
        spark,
        [*grouped_values, (-1, "x", None)],
        {"id": "int", "g": "string", "v": "double"},
    )
    actual = collect_rows(
        ordering.compute_distribution(df, ["g"], "v"),
        "g",
        "v",
        "row_count",
        "rows_below",
        "group_rows",
    )
    assert len(actual) == len({row[1:] for row in grouped_values})
    for group, value, *counts in actual:
        values = [other for _, key, other in grouped_values if key == group]
        assert counts == [
            values.count(value),
            sum(other < value for other in values),
            len(values),
        ]


def test_tied_values_share_a_rank_and_leave_gaps(spark, grouped_values, either_join):
    df = create_local_table(
        spark, grouped_values, {"id": "int", "g": "string", "v": "double"}
    )
    ranked_df = join_lookups(df, ordering.build_rank_lookup(df, [], "v", "place"))
    expected = [
        (row_id, 1 + sum(row[2] > value for row in grouped_values))
        for row_id, _, value in grouped_values
    ]
    assert collect_sorted_rows(ranked_df, "id", "place") == expected


def test_percentile_interpolation_matches_numpy(spark, grouped_values):
    rows = [*grouped_values, (-1, "single", 3.5), (-2, "pair", 1.0), (-3, "pair", 2.0)]
    df = create_local_table(spark, rows, {"id": "int", "g": "string", "v": "double"})
    actual = collect_rows(
        ordering.compute_percentiles(df, ["g"], "v", [0, 10, 33, 50, 90, 100])
    )
    assert len(actual) == 5 * 6
    for group, percentile, value in actual:
        assert value == pytest.approx(
            np.percentile([row[2] for row in rows if row[1] == group], percentile)
        )


def test_row_numbers_are_consecutive_across_blocks(spark):
    rng = random.Random(4)
    edge_cases = {
        -(2**63),
        2**63 - 1,
        *range(-5, 5),
        *range(2**16 - 5, 2**16 + 5),
        *range(2**40 - 5, 2**40 + 5),
    }
    rows = [
        (rng.choice(["x", None]), value)
        for value in edge_cases | {rng.getrandbits(62) for _ in range(100)}
    ]
    numbered_df = ordering.add_row_numbers(
        create_local_table(spark, rows, {"g": "string", "n": "bigint"}).repartition(3),
        ["g"],
        "n",
    )
    expected = {
        (group, value): sum(g == group and n < value for g, n in rows)
        for group, value in rows
    }
    assert {
        row[:2]: row[2] for row in collect_rows(numbered_df, "g", "n", "rows_below")
    } == expected


def test_random_row_numbers_depend_only_on_seed(spark, configure):
    df = spark.range(500).selectExpr("id", "nullif(id % 3, 0) AS g")

    def collect_numbered_rows(input_df, seed, limit=None):
        return collect_sorted_rows(
            ordering.add_random_row_numbers(input_df, ["g"], "id", seed, 500, limit),
            "g",
            "rows_below",
            "id",
        )

    baseline = collect_numbered_rows(df, 1)
    assert [row[1] for row in baseline] == [*range(167), *range(166), *range(167)]
    assert collect_numbered_rows(df, 2) != baseline
    configure({limits.ROWS_PER_TASK.name: 20})
    assert collect_numbered_rows(df.repartition(7), 1) == baseline
    assert collect_numbered_rows(df, 1, limit="group_rows DIV 4") == [
        row for row in baseline if row[1] < 41
    ]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged = stage(spark.range(10))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged.folder.path.startswith(checkpoint_dir)
    assert staged.rows == staged.frame.count() == 10
    assert create_temp_path(spark, "test") != create_temp_path(spark, "test")


def test_failure_cancels_pending_actions_but_not_running_actions(spark):
    completed, failed = [], threading.Event()

    def run_action(index):
        if index == 1:
            failed.set()
            raise ValueError("on purpose")
        failed.wait()
        completed.append(spark.range(index).count())

    with pytest.raises(ValueError, match="on purpose"):
        run_concurrently(spark, run_action, range(50), at_once=2)
    assert 0 in completed and len(completed) < 5


def test_column_helpers(spark):
    df = create_local_table(
        spark,
        [(1, 2, 3, 4)] * 3,
        dict.fromkeys(["UF", "nota_a", "other", "nota_b"], "int"),
    )
    assert select_prefixed(df, "nota_", "UF").columns == ["UF", "nota_a", "nota_b"]
    with pytest.raises(MissingColumnsError, match="columns: ano$"):
        require_columns(df, ["uf", "ano"])


def test_all_skewed_keys_are_salted_regardless_of_key_count(spark):
    counts_df = spark.range(150_000).selectExpr("id", "250001 AS rows")
    assert (
        _find_skewed_keys(counts_df, "rows", Lookup(counts_df, ["id"]))
        .filter("_salts = 2")
        .count()
        == 150_000
    )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 7) AS id")
    retained_ids = {
        row.id
        for row in filter_possible_matches(
            df, df.filter("id % 100 = 0 OR id IS NULL"), "id"
        ).collect()
    }
    assert retained_ids >= {None, *range(0, 50_000, 100)} and len(retained_ids) < 520


def test_file_store_removes_only_directories_created_by_this_application(
    spark, tmp_path
):
    (tmp_path / "theirs").mkdir()
    store = FileStore(spark, str(tmp_path))
    store.make_folder("ours")
    assert (store.retire("theirs"), store.retire("ours"), store.names()) == (
        False,
        True,
        ["theirs"],
    )
