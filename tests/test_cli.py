"""End-to-end CLI tests, from initial ingestion to reports."""

import pyarrow.parquet as pq
import pytest

from scoregap.cli import main
from scoregap.layers.gold import YEARLY_TABLE
from scoregap.operators.staging import run_concurrently
from scoregap.plans.steps import load_bronze
from scoregap.reports.catalog import REPORTS, publish_report
from tests.comparing import collect_rows
from tests.samples import to_arrow_table, to_csv_text, make_candidate, frame


@pytest.fixture
def command(spark, lake, capsys):
    def run_cli(*args) -> str:
        main([lake.base, *map(str, args)], spark)
        return capsys.readouterr().out

    return run_cli


def test_report_and_sql_commands_read_run_output(command, lake, tmp_path):
    rows = [
        make_candidate(row_id, 2021 + row_id % 3, q006="ADHLO"[row_id % 5])
        for row_id in range(300)
    ]
    pq.write_table(to_arrow_table(rows), tmp_path / "rows.parquet")
    assert YEARLY_TABLE in command(
        "run", "--table", tmp_path / "rows.parquet", "--mean-score"
    )
    assert "Alta renda" in command("report", "income_ranking")
    output = command(
        "sql",
        f"SELECT (SELECT count(*) FROM income_ranking) * 1000 + count(*) FROM {YEARLY_TABLE}",
    )
    assert "|5003 " in output
    command("sql", "SELECT nota_media FROM silver", "--into", "means")
    assert lake.reports.read("means").count() == 300


def test_corrections_propagate_to_gold(command, lake, tmp_path):
    def write_table(name: str, *rows: dict):
        (tmp_path / name).mkdir()
        pq.write_table(to_arrow_table(list(rows)), tmp_path / name / "rows.parquet")
        return tmp_path / name

    def read_public_means() -> dict:
        return dict(
            collect_rows(lake.gold.read(YEARLY_TABLE), "ano", "nota_media_publica")
        )

    (tmp_path / "a.csv").write_text(to_csv_text([make_candidate(1, 2021, 100)]))
    (tmp_path / "b.csv").write_text(
        to_csv_text([make_candidate(1, 2022, 200)], separator=",")
    )
    command(
        "audit", "--csv", 2021, tmp_path / "a.csv", "--csv", 2022, tmp_path / "b.csv"
    )
    assert dict(
        collect_rows(lake.reports.read("csv_file_audit"), "batch_year", "is_usable")
    ) == {2021: True, 2022: False}
    command(
        "run",
        "--csv",
        2021,
        tmp_path / "a.csv",
        "--csv",
        2022,
        tmp_path / "b.csv",
        ",",
        "UTF-8",
    )
    assert read_public_means() == {2021: 100, 2022: 200}
    command("reload", write_table("reissue", make_candidate(1, 2022, 300)))
    assert read_public_means() == {2021: 100, 2022: 300}
    command("merge-late", write_table("late", make_candidate(1, 2021, 400)))
    assert read_public_means() == {2021: 400, 2022: 300}
    command(
        "follow", "late_results", write_table("inbox", make_candidate(2, 2022, 500))
    )
    assert read_public_means() == {2021: 400, 2022: 400}
    command("merge-late", tmp_path / "late")
    assert read_public_means() == {2021: 400, 2022: 400}
    assert "[2022]" in command("fold")
    assert lake.silver.read().count() == 3
    command(
        "follow",
        "candidates",
        write_table(
            "stragglers",
            make_candidate(2, 2022, 1) | {"row_id": 0},
            make_candidate(3, 2022, 700),
        ),
    )
    assert read_public_means() == {2021: 400, 2022: 500}
    assert "refresh: none" in command("check-gold")
    command("rebuild")
    assert read_public_means() == {2021: 400, 2022: 500}


@pytest.mark.parametrize(
    "values",
    [["2021"], ["a.csv", "2021"], ["2021", "a.csv", ";;"], ["2021", "a.csv", ";", "x"]],
)
def test_malformed_csv_option_exits_with_usage_error(command, values):
    with pytest.raises(SystemExit, match="^2$"):
        command("run", "--csv", *values)


def test_missing_file_error_includes_filename(command, tmp_path):
    with pytest.raises(SystemExit, match="absent.csv does not exist"):
        command("run", "--csv", 2021, tmp_path / "absent.csv")


def test_publishes_every_report_from_persisted_lake(spark, command, lake, folders):
    command("run", "--table", f"{folders['awkward']}/candidates.parquet")
    row_counts = run_concurrently(
        spark, lambda name: publish_report(lake, name).count(), REPORTS, at_once=4
    )
    assert all(row_counts) and lake.reports.names() == sorted(REPORTS)
    assert "gap_to_private" in command(
        "census", f"{folders['awkward']}/school_census.parquet"
    )
