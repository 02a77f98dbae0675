"""Tests for what batch jobs write, overwrite and preserve, including reruns and crash recovery."""

import re
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from scoregap import limits
from scoregap.codes import LEGACY_SCHOOL_TYPES
from scoregap.layers import gold, silver
from scoregap.operators.frames import MissingColumnsError, with_columns
from scoregap.plans import steps
from scoregap.plans.run_reports import RetentionCounts, read_runs
from scoregap.plans.runs import RunConfig, load_years, rebuild, run_layers
from scoregap.quality import changes, gate, reconciliation, retention
from scoregap.reports import exports, rankings
from scoregap.schema import AUDIT_COLUMNS, EXAM_COLUMNS, RAW_TYPES
from scoregap.sources import files
from scoregap.sources.lake import Lake
from scoregap.sources.stored import UnfinishedYearsError
from tests.comparing import collect_rows, collect_sorted_rows, stored_files
from tests.crashes import crash_at
from tests.samples import make_candidate, frame, make_silver_df, write_tables

DELIVERY = [
    make_candidate(1, 2021, 400),
    make_candidate(2, 2021, 600, tp_escola="3", q006="Q"),
    make_candidate(3, 2021, "nan"),
    make_candidate(4, 2022, 450),
    make_candidate(5, 2022, 700, nu_ano="2021"),
    make_candidate(6, 2023, 480, nu_ano=None),
    make_candidate(7, 2023, 520),
]


def read_gold_rows(lake: Lake) -> dict[str, list]:
    return {name: collect_rows(lake.gold.read(name)) for name in lake.gold.names()}


def build_expected_gold(spark, rows: list[dict]) -> dict[str, list]:
    return {
        name: collect_rows(build(make_silver_df(spark, rows)))
        for name, build in gold.MAIN_TABLES.items()
    }


def test_rerun_does_not_duplicate_rows(spark, lake):
    for _ in range(2):
        result = run_layers(lake, frame(spark, DELIVERY), "first")
    assert result.retention == {
        2021: RetentionCounts(3, 2),
        2022: RetentionCounts(2, 2),
        2023: RetentionCounts(2, 2),
    }
    assert (result.retention[2021].percent, RetentionCounts(0, 0).percent) == (66.7, 0)
    assert lake.bronze.read().count() == 7
    audit_values = [
        set(collect_rows(df, "batch_year", *AUDIT_COLUMNS))
        for df in (lake.bronze.read(), result.silver)
    ]
    assert audit_values[0] == audit_values[1] and len(audit_values[0]) == 3
    assert collect_sorted_rows(result.silver, "batch_year", "ano", "_source")[2:] == [
        (2022, 2021, "first"),
        (2022, 2022, "first"),
        (2023, 2023, "first"),
        (2023, None, "first"),
    ]
    assert read_gold_rows(lake) == build_expected_gold(spark, DELIVERY)


def test_missing_columns_fail_run_before_any_write(spark, lake):
    with pytest.raises(MissingColumnsError, match="nu_nota_mt"):
        run_layers(lake, frame(spark, DELIVERY).drop("nu_nota_mt"), "first")
    assert not Path(lake.base).exists()


@pytest.mark.parametrize("rows", [1_000, 200_000, 300_000])
def test_bronze_writes_one_file_per_input_partition_at_any_size(spark, lake, rows):
    template = make_candidate(0)
    raw_df = spark.range(0, rows, numPartitions=2).selectExpr(
        "id AS row_id", "2021L AS batch_year"
    )
    steps.load_bronze(
        lake,
        with_columns(raw_df, **{name: f"'{template[name]}'" for name in EXAM_COLUMNS}),
        "first",
    )
    assert (
        lake.bronze.receipts()[2021].rows,
        len(lake.bronze.read().inputFiles()),
    ) == (rows, 2)


def test_rejects_null_batch_year_and_invalid_table_name(spark, lake):
    with pytest.raises(ValueError, match="needs a batch_year"):
        steps.load_bronze(
            lake, frame(spark, [*DELIVERY, make_candidate(8, batch_year=None)]), "first"
        )
    with pytest.raises(ValueError, match="table name"):
        lake.gold.replace("..", spark.range(1))


def test_bronze_audit_columns(spark, lake):
    def load_and_collect_audit_rows(rows):
        ingested_at = datetime(2024, 5, 1, 9, tzinfo=timezone(timedelta(hours=-3)))
        steps.load_bronze(
            lake, frame(spark, rows), "it's mine", ingested_at=ingested_at
        )
        return collect_sorted_rows(
            lake.bronze.read()
            .select("batch_year", "_source", "_ingested_at", "_file_hash")
            .distinct()
        )

    first_audit = load_and_collect_audit_rows(DELIVERY)
    assert [row[0] for row in first_audit] == [2021, 2022, 2023]
    assert {row[1:3] for row in first_audit} == {
        ("it's mine", "2024-05-01T12:00:00.000000")
    }
    assert all(re.fullmatch("[0-9a-f]{32}", row[3]) for row in first_audit)

    renumbered = [
        row | {"row_id": 100 - row["row_id"], "co_escola": "1"}
        for row in reversed(DELIVERY)
    ]
    second_audit = load_and_collect_audit_rows(
        [renumbered[0] | {"q006": "B"}, *renumbered[1:]]
    )
    assert [a == b for a, b in zip(first_audit, second_audit, strict=True)] == [
        True,
        True,
        False,
    ]


def test_unselected_years_are_untouched_and_excluded_from_gold(spark, lake):
    load_years(lake, frame(spark, DELIVERY), "first")
    files_before = [
        stored_files(table.year_folder(2021)) for table in (lake.bronze, lake.silver)
    ]

    result = run_layers(
        lake, frame(spark, DELIVERY[:5]), "second", years=[2022, 2023, 2024]
    )
    assert result.retention == {
        2022: RetentionCounts(2, 2),
        2023: RetentionCounts(0, 0),
        2024: RetentionCounts(0, 0),
    }
    assert [
        stored_files(table.year_folder(2021)) for table in (lake.bronze, lake.silver)
    ] == files_before
    assert collect_sorted_rows(lake.silver.read(), "row_id") == [(1,), (2,), (4,), (5,)]
    assert read_gold_rows(lake) == build_expected_gold(spark, DELIVERY[3:5])


def test_gold_refresh_after_reload_does_not_scan_other_years(spark, lake):
    run_layers(lake, frame(spark, DELIVERY), "first")
    for table in (lake.bronze, lake.silver):
        for file in Path(table.year_folder(2021)).glob("*.parquet"):
            file.write_text("made unreadable for the test")

    reissued_rows = [
        make_candidate(1, 2022, 333, tp_escola="3"),
        make_candidate(2, 2023, tp_status_redacao="4"),
    ]
    expected = build_expected_gold(spark, DELIVERY[:3] + reissued_rows)
    for _ in range(2):
        load_years(lake, frame(spark, reissued_rows), "reissue")
        steps.refresh_gold(lake)
        assert read_gold_rows(lake) == expected
    assert collect_rows(lake.silver.read([2022, 2023]), "batch_year", "_source") == [
        (2022, "reissue")
    ]


def test_failed_write_preserves_existing_partitions(spark, lake):
    steps.load_bronze(lake, frame(spark, DELIVERY), "first")
    receipts_before = lake.bronze.receipts()
    failing_df = with_columns(
        lake.bronze.read(), q006="if(row_id = 5, raise_error('on purpose'), 'B')"
    )
    with pytest.raises(Exception, match="on purpose"):
        lake.bronze.replace(failing_df, list(receipts_before))
    assert lake.bronze.receipts() == receipts_before
    assert collect_sorted_rows(lake.bronze.read(), "row_id", "q006") == [
        (row["row_id"], row["q006"]) for row in DELIVERY
    ]


@pytest.mark.parametrize(
    "layer, finished", [("bronze", []), ("silver", [2021, 2022]), ("totals", [])]
)
def test_resume_builds_only_incomplete_partitions(spark, lake, layer, finished):
    with crash_at(f"{layer}/.*2023/_receipt"):
        run_layers(lake, frame(spark, DELIVERY), "first")

    restarted = Lake(spark, lake.base)
    assert restarted.gold.names() == []
    assert list(getattr(restarted, layer).receipts()) == finished
    committed_dirs = [
        table.year_folder(year)
        for table in (restarted.bronze, restarted.silver)
        for year in table.receipts()
    ]
    files_before = list(map(stored_files, committed_dirs))
    run_layers(restarted, frame(spark, DELIVERY), "first", resume=True)
    assert list(map(stored_files, committed_dirs)) == files_before
    assert (restarted.bronze.read().count(), restarted.silver.read().count()) == (7, 6)
    assert read_gold_rows(restarted) == build_expected_gold(spark, DELIVERY)


def test_reading_uncommitted_partition_raises(spark, lake):
    frame(spark, DELIVERY).drop("batch_year").write.parquet(
        lake.bronze.year_folder(2023)
    )
    with pytest.raises(UnfinishedYearsError, match="2023"):
        lake.bronze.read()


@pytest.mark.parametrize(
    "written_earlier", [False, True], ids=["by this application", "by an earlier one"]
)
@pytest.mark.parametrize(
    "point, seen", [("_committed", 1), ("gold/b", 2), ("_in_place", 2)]
)
def test_replace_all_is_atomic_at_every_crash_point(
    spark, lake, monkeypatch, written_earlier, point, seen
):
    def publish(row_count: int):
        Lake(spark, lake.base).gold.replace_all(
            dict.fromkeys("abc", lambda: spark.range(row_count).coalesce(1))
        )

    publish(1)
    if written_earlier:
        monkeypatch.setattr(files, "_MADE", set())
    with crash_at(point):
        publish(2)
    assert [lake.gold.read(name).count() for name in lake.gold.names()] == [seen] * 3
    publish(3)
    assert [lake.gold.read(name).count() for name in "abc"] == [3] * 3
    assert (
        spark.read.parquet(*(f"{lake.gold.folder}/{name}" for name in "abc")).count()
        == 9
    )


def test_single_table_failure_leaves_all_gold_tables_unchanged(spark, lake):
    lake.gold.replace_all(dict.fromkeys("ab", lambda: spark.range(1)))
    files_before = stored_files(lake.gold.folder)
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(2).filter(
            "if(id = 1, raise_error('on purpose'), true)"
        )
        lake.gold.replace_all({"a": lambda: spark.range(2), "b": lambda: failing_df})
    assert stored_files(lake.gold.folder) == files_before


@pytest.mark.parametrize(
    "point", ["quarantine/.*_receipt", "silver/.*_committed", "silver/batch_year"]
)
def test_merge_crash_preserves_earlier_corrections(spark, lake, point):
    load_years(lake, frame(spark, DELIVERY[:2]), "first")
    steps.merge_late_results(lake, frame(spark, [make_candidate(1, 2021, 900)]))
    with crash_at(point):
        steps.merge_late_results(lake, frame(spark, [make_candidate(2, 2021, 800)]))
    steps.build_silver(lake, [2021], resume=True)
    assert collect_sorted_rows(lake.silver.read(), "row_id", "nota_matematica")[0] == (
        1,
        900,
    )
    steps.merge_late_results(lake, frame(spark, [make_candidate(2, 2021, 800)]))
    assert collect_sorted_rows(lake.silver.read(), "row_id", "nota_matematica") == [
        (1, 900),
        (2, 800),
    ]


def test_rebuild_restores_deleted_layers_with_corrections_not_superseded_by_reload(
    spark, lake
):
    late_rows = [
        make_candidate(1, 2021, 900),
        make_candidate(4, 2022, 1),
        make_candidate(9, 2030, 2),
    ]
    reissued_rows = [make_candidate(4, 2022, 333)]
    run_layers(
        lake, frame(spark, DELIVERY[:4]), "first", rules=RunConfig(mean_score=True)
    )
    steps.merge_late_results(lake, frame(spark, late_rows))
    assert collect_sorted_rows(lake.silver.read([2021]), "nota_media") == [
        (600,),
        (900,),
    ]
    load_years(lake, frame(spark, reissued_rows), "reissue")
    for table in (lake.silver, lake.gold):
        shutil.rmtree(table.folder)
    bronze_files = stored_files(lake.bronze.folder)
    rebuilt_rows = collect_sorted_rows(
        rebuild(lake).silver, "row_id", "nota_matematica", "_source"
    )
    assert rebuilt_rows == [
        (1, 900, "late_results"),
        (2, 600, "first"),
        (4, 333, "reissue"),
        (9, 2, "late_results"),
    ]
    assert stored_files(lake.bronze.folder) == bronze_files
    assert read_gold_rows(lake) == build_expected_gold(
        spark, [DELIVERY[1], *late_rows[::2], *reissued_rows]
    )


def test_resume_detects_row_order_and_config_changes(spark, lake):
    def resume_run(scores, **overrides) -> list:
        rows = [
            make_candidate(row_id, 2021, score, nu_inscricao="7", tp_escola="1")
            for row_id, score in enumerate(scores)
        ]
        result = run_layers(
            lake,
            frame(spark, rows),
            "first",
            rules=RunConfig(gold_tables=(), **overrides),
            resume=True,
        )
        return collect_rows(result.silver, "nota_matematica", "tipo_escola")

    assert resume_run([400, 900]) == [(400, "Não informado")]
    assert resume_run([900, 400]) == [(900, "Não informado")]
    assert resume_run([900, 400], school_types=LEGACY_SCHOOL_TYPES) == [
        (900, "Pública")
    ]


def test_run_prints_report_and_reconciliation_and_exports_do_not_modify_layers(
    spark, lake, capsys
):
    run_layers(lake, frame(spark, DELIVERY[:4]), "first")
    assert re.search(r"silver +2021 +2 rows +66.7% kept", capsys.readouterr().err)
    assert collect_rows(
        read_runs(lake).filter(f"layer_name = '{gold.YEARLY_TABLE}'"),
        "run_number",
        "row_count",
    ) == [(1, 2)]
    assert reconciliation.reconcile_gold(lake).outdated_tables == []

    steps.merge_late_results(lake, frame(spark, [DELIVERY[3] | {"nu_ano": "2020"}]))
    files_before = [
        stored_files(table.folder)
        for table in (lake.bronze, lake.silver, lake.totals, lake.gold)
    ]
    result = reconciliation.reconcile_gold(lake)
    cell_states = set(
        collect_rows(
            result.report.filter(f"gold_table = '{gold.YEARLY_TABLE}'"),
            "row_key",
            "cell_state",
        )
    )
    assert cell_states == {
        ("2020", "missing"),
        ("2021", "current"),
        ("2022", "left_over"),
    }
    assert result.outdated_tables == [gold.YEARLY_TABLE]
    statement = "WITH ids AS (SELECT row_id, '{}' AS x FROM silver) SELECT *, explode(sequence(1, 99)) FROM ids;"
    assert exports.export_query(lake, statement, "many").count() == 297
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        exports.query_lake(lake, "INSERT OVERWRITE silver SELECT * FROM silver")
    assert [
        stored_files(table.folder)
        for table in (lake.bronze, lake.silver, lake.totals, lake.gold)
    ] == files_before


def test_stale_silver_partition_is_treated_as_incomplete(spark, lake):
    load_years(lake, frame(spark, DELIVERY), "first")
    updated_rows = [*DELIVERY[:6], make_candidate(7, 2023, 999)]
    steps.load_bronze(lake, frame(spark, updated_rows), "first", resume=True)
    with pytest.raises(UnfinishedYearsError, match=r"\[2023]"):
        steps.refresh_gold(lake)
    run_layers(lake, frame(spark, updated_rows), "first", resume=True)
    assert read_gold_rows(lake) == build_expected_gold(spark, updated_rows)


def test_quality_gate_excludes_failing_years_from_gold(spark, lake):
    rows = [make_candidate(i, 2021, q006="A" if i else "?") for i in range(100)]
    rows += [make_candidate(100 + i, 2022, q006="A" if i else "?") for i in range(99)]
    result = run_layers(
        lake, frame(spark, rows), "first", rules=RunConfig(max_failed_percent=1)
    )
    assert result.blocked_years == {2022: ["known_income"]}
    assert collect_rows(result.gold[gold.YEARLY_TABLE], "ano") == [(2021,)]
    assert collect_rows(lake.reports.read(gate.REPORT_TABLE).filter("NOT passed")) == [
        (2022, "known_income", 99, 1, False)
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [100, 0], ids=["few results", "many results"]
)
def test_late_results_merge_is_idempotent_and_order_independent(
    spark, lake, configure, broadcast_rows
):
    configure({limits.MAX_BROADCAST_ROWS.name: broadcast_rows})

    def make_late_result(row_id, registration_id, score, day, year=2022, **fields):
        released_at = datetime(2020, 1, day) if day else None
        return make_candidate(
            row_id,
            year,
            score,
            nu_inscricao=registration_id,
            released_at=released_at,
            **fields,
        )

    existing_id = DELIVERY[3]["nu_inscricao"]
    newer = [
        make_late_result(1, existing_id, 111, 9),
        make_late_result(3, "new", 333, 5),
        make_late_result(4, "new year", 444, None, 2030),
    ]
    older = [
        make_late_result(9, existing_id, 999, None),
        make_late_result(2, "new", 222, 5),
    ]
    older += [
        make_late_result(7, None, 777, 20),
        make_late_result(8, existing_id, 888, 20, tp_status_redacao="2"),
    ]

    load_years(
        lake,
        frame(spark, [row | {"released_at": datetime(2025, 1, 1)} for row in DELIVERY]),
        "first",
    )
    files_before = stored_files(lake.silver.year_folder(2021))
    for batch in (newer, older + older, newer + newer):
        steps.merge_late_results(lake, frame(spark, batch))
        merged_rows = collect_sorted_rows(
            lake.silver.read([2022, 2030]), "nota_matematica", "merge_action"
        )
        assert merged_rows == [
            (111, "updated"),
            (333, "inserted"),
            (444, "inserted"),
            (700, "kept"),
        ]

    assert stored_files(lake.silver.year_folder(2021)) == files_before
    quarantined_df = lake.quarantine(steps.REJECTED_LATE_RESULTS).read()
    assert collect_sorted_rows(quarantined_df, "row_id", "reject_reason") == [
        (7, "missing_id"),
        (8, "invalid_status"),
    ]
    steps.refresh_gold(lake)
    assert read_gold_rows(lake) == build_expected_gold(
        spark, DELIVERY[:3] + DELIVERY[4:] + newer
    )


@pytest.mark.parametrize(
    "broadcast_rows", [10_000, 3], ids=["few duplicates", "many duplicates"]
)
def test_every_row_is_either_in_silver_or_quarantined(
    spark, folders, lake, configure, broadcast_rows
):
    configure({limits.MAX_BROADCAST_ROWS.name: broadcast_rows})
    retention.silver_rejects(spark, folders["awkward"], lake.base)
    raw_df = spark.read.parquet(f"{folders['awkward']}/candidates.parquet")
    dropped_df = raw_df.join(silver.clean(raw_df), "row_id", "left_anti")
    assert collect_sorted_rows(
        lake.quarantine(retention.REJECTED_ROWS).read(), *RAW_TYPES
    ) == collect_sorted_rows(dropped_df, *RAW_TYPES)


def test_stored_fingerprints_detect_changes_in_next_load(spark, lake):
    changes.store_fingerprints(lake, frame(spark, DELIVERY), "january")
    resent_rows = [*DELIVERY[2::-1], DELIVERY[3], make_candidate(9, 2024)]
    june_fingerprints = changes.store_fingerprints(
        lake, frame(spark, resent_rows), "june"
    )
    comparison_df = changes.compare_fingerprints(
        lake.reports.read("fingerprints_january"), june_fingerprints
    )
    batch_states = dict(collect_rows(comparison_df, "batch_year", "batch_state"))
    assert batch_states == {
        2021: "unchanged",
        2022: "changed",
        2023: "not_resent",
        2024: "new",
    }


def test_rankings_expose_stored_gold_table_to_sql(spark, lake, tmp_path):
    rankings.yearly_gap_trend(
        spark, write_tables(tmp_path, candidates=DELIVERY), lake.base
    )
    result_df = spark.sql(f"SELECT sum(qtd_participantes) FROM {gold.YEARLY_TABLE}")
    assert collect_rows(result_df) == [(5,)]
    assert [lake.gold.folder in file for file in result_df.inputFiles()] == [True]
