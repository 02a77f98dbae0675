"""Tests for CSV ingestion from disk to Gold. All file contents, including malformed lines, are synthetic."""

import gzip
import random

import pytest

from scoregap.layers.gold import YEARLY_TABLE
from scoregap.plans import steps
from scoregap.plans.runs import run_csv_files
from scoregap.quality.profiles import audit_files
from scoregap.schema import EXAM_COLUMNS
from scoregap.sources.delimited import LINE_ORDER, CsvFile, read_files
from scoregap.sources.files import UnreadableFileError
from tests.comparing import collect_rows, collect_sorted_rows, stored_files
from tests.samples import to_csv_text, make_candidate


@pytest.fixture
def deliver(tmp_path):
    def write_csv(
        name: str,
        text: str,
        year: int = 2021,
        separator: str = ";",
        charset: str = "ISO-8859-1",
    ) -> CsvFile:
        content = text.encode(charset)
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        return CsvFile(str(tmp_path / name), year, separator, charset)

    return write_csv


def read_csv_records(spark, files: list[CsvFile], *columns: str) -> list[tuple]:
    return collect_rows(
        read_files(spark, files).records().orderBy(*LINE_ORDER), *columns
    )


def test_random_fields_round_trip_across_dialects(spark, deliver):
    rng, files, expected = random.Random(1), [], []
    alphabet = ';,|\t"\\ 0ãÿ#'
    dialects = [
        (";", "ISO-8859-1", "abc"),
        (",", "UTF-8", "cab"),
        ("|", "UTF-8", "bca"),
        ("\t", "latin1", "cba"),
    ]
    for i, (separator, charset, columns) in enumerate(dialects):
        rows = [
            {
                name: "".join(rng.choices(alphabet, k=rng.randrange(5)))
                for name in columns
            }
            for _ in range(150)
        ]
        files.append(
            deliver(
                f"{i}.csv",
                to_csv_text(rows, columns, separator),
                2021,
                separator,
                charset,
            )
        )
        expected += [tuple(row[name] or None for name in "abc") for row in rows]
    assert read_csv_records(spark, files, *"abc") == expected


def test_long_quoted_field_is_not_truncated(spark, deliver):
    long_value = 'a;"b" ' * 100_000
    file = deliver("long.csv", to_csv_text([{"a": long_value, "b": "1"}], "ab"))
    assert read_csv_records(spark, [file], "a", "b") == [(long_value, "1")]


def test_every_line_is_parsed_or_reported_as_malformed(spark, deliver):
    malformed_lines = ["", "1", "1;2;3", '1;"open', '"1;2"', " "]
    file = deliver(
        "mixed [1]*.csv", "\n".join(["A;B", '"";', *malformed_lines, "A;B", "#;nan"])
    )
    dataset = read_files(spark, [file])
    assert collect_rows(dataset.records().orderBy(*LINE_ORDER), "a", "b") == [
        (None, None),
        ("A", "B"),
        ("#", "nan"),
    ]
    rejected_rows = collect_rows(
        dataset.malformed_lines().orderBy(*LINE_ORDER), "_source", "line_text"
    )
    assert rejected_rows == [("mixed [1]*.csv", line) for line in malformed_lines]
    assert collect_rows(
        audit_files(dataset), "line_count", "record_count", "bad_line_count"
    ) == [(9, 3, 6)]


def test_preserves_line_order_when_files_are_split_across_partitions(
    spark, deliver, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    numbers = [str(number) for number in range(3000)]
    lines_by_file = {
        "z.csv": numbers[:1700],
        "y.csv": numbers[1700:1710],
        "x.csv": numbers[1710:],
    }
    files = [
        deliver(name, "\n".join(["N", *lines])) for name, lines in lines_by_file.items()
    ]
    records_df = read_files(spark, files).records()
    assert records_df.rdd.getNumPartitions() > 10
    assert [
        number for _, number in collect_sorted_rows(records_df, "row_id", "n")
    ] == numbers


def test_reads_gzip_bom_multipart_and_empty_files(spark, deliver, tmp_path):
    for name, text in {
        "pieces/2": "6;x\n",
        "pieces/1": "A;B\n5;x\n",
        "pieces/_SUCCESS": "no data",
    }.items():
        deliver(name, text)
    files = [
        deliver("packed.csv.gz", "A;B\n1;ç\n"),
        deliver("marked.csv", "\ufeffA,B\r\n2,🙂\r\n", 2021, ",", "UTF-8"),
        deliver("nothing.csv", ""),
        deliver("header.csv", "A;B"),
        CsvFile(str(tmp_path / "pieces"), 2021),
    ]
    assert read_csv_records(spark, files, "a", "b") == [
        ("1", "ç"),
        ("2", "🙂"),
        ("5", "x"),
        ("6", "x"),
    ]


def test_header_name_collisions_preserve_all_fields(spark, deliver):
    records_df = read_files(
        spark, [deliver("clash.csv", 'A;a;;ROW_ID;"x;y"\n1;2;3;4;5')]
    ).records()
    assert collect_rows(
        records_df, "a", "column_2_a", "column_3_", "column_4_row_id", "x;y"
    ) == [tuple("12345")]


def test_file_hash_depends_only_on_content(spark, deliver):
    contents_by_file = {
        "a.csv": "A\n1\n2\n",
        "b.csv": "A\n1\n2\n",
        "c.csv": "A\n1\n3\n",
        "d.csv": "B\n1\n2\n",
    }
    files = [
        deliver(name, text, 2021 + i)
        for i, (name, text) in enumerate(contents_by_file.items())
    ]
    hashes = collect_rows(
        read_files(spark, files).summary.frame.orderBy("_file_number"), "_file_hash"
    )
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_query_plan_does_not_grow_with_file_count(spark, deliver, configure):
    configure(
        {
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": 8,
        }
    )
    files = [deliver(f"{i}.csv", f"A;B\n{i};x\nshort") for i in range(10_001)]
    small_dataset = read_files(spark, files[:2])
    large_dataset = read_files(spark, files)
    plans = [
        dataset.records()._jdf.queryExecution().optimizedPlan().toString()
        for dataset in (small_dataset, large_dataset)
    ]
    assert len(plans[1]) < 1.2 * len(plans[0]) and plans[1].count("] text") == 1
    assert (
        large_dataset.records()
        .filter("_source = a || '.csv'")
        .select("_file_hash")
        .distinct()
        .count()
        == 10_001
    )
    assert large_dataset.malformed_lines().count() == 10_001
    assert not any(
        file.endswith(".csv") for file in large_dataset.malformed_lines().inputFiles()
    )


def test_hidden_file_aborts_run_and_reordered_file_is_reloaded(spark, deliver, lake):
    rows = [make_candidate(1, 2021, 400), make_candidate(1, 2021, 900)]
    run_csv_files(lake, [deliver("a.csv", to_csv_text(rows))])
    files_before = stored_files(lake.base)
    for name in ("_a.csv", ".a.csv"):
        with pytest.raises(UnreadableFileError, match=name):
            run_csv_files(lake, [deliver(name, to_csv_text(rows))])
    assert stored_files(lake.base) == files_before
    resumed_run = run_csv_files(
        lake, [deliver("a.csv", to_csv_text(rows[::-1]))], resume=True
    )
    assert collect_rows(resumed_run.silver, "nota_matematica") == [(900,)]


def test_rejects_unsupported_charset():
    with pytest.raises(ValueError, match="UTF-16"):
        CsvFile("any.csv", 2021, charset="UTF-16")


def test_csv_pipeline_end_to_end(spark, deliver, lake):
    first_file_rows = [
        make_candidate(1, 2021, 400, town="São Luís"),
        make_candidate(1, 2021, 1),
        make_candidate(2, 2021, "nan"),
    ]
    second_file_rows = [
        make_candidate(1, 2021, 2),
        make_candidate(2, 2021, 600, tp_escola="3"),
    ]
    files = [
        deliver(
            "z_first.csv",
            to_csv_text(first_file_rows, [*EXAM_COLUMNS, "town"]) + "too;short\n",
        ),
        deliver(
            "a_second.csv",
            to_csv_text(second_file_rows, EXAM_COLUMNS[::-1], ","),
            2021,
            ",",
            "UTF-8",
        ),
        deliver(
            "incomplete.csv",
            to_csv_text(
                [make_candidate(3)], [*EXAM_COLUMNS[:4], *EXAM_COLUMNS[5:], "desk"]
            ),
        ),
        deliver(
            "next.csv",
            to_csv_text([make_candidate(1, 2022, room="007")], ["room", *EXAM_COLUMNS]),
            2022,
        ),
    ]
    result = run_csv_files(lake, files)

    assert result.refused_files == {"incomplete.csv": ["q006"]}
    assert lake.bronze.read().count() == 7
    quarantined_df = lake.quarantine(steps.MALFORMED_LINES).read()
    assert collect_rows(quarantined_df, "_source", "line_text") == [
        ("z_first.csv", "too;short")
    ]
    partition_dfs = (
        spark.read.parquet(lake.silver.year_folder(year)) for year in (2021, 2022)
    )
    extra_columns = [{"town", "room", "desk"} & set(df.columns) for df in partition_dfs]
    assert extra_columns == [{"town"}, {"room"}]
    merged_rows = collect_sorted_rows(result.silver, "nota_matematica", "town", "room")
    assert merged_rows == [
        (400, "São Luís", None),
        (500, None, "007"),
        (600, None, None),
    ]
    assert collect_rows(
        result.gold[YEARLY_TABLE], "ano", "gap_escola_privada_publica"
    ) == [(2021, 200), (2022, None)]

    files_before_resume = stored_files(lake.silver.year_folder(2021))
    files[3] = deliver(
        "next.csv",
        to_csv_text([make_candidate(1, 2022), make_candidate(2, 2022)]),
        2022,
    )
    assert run_csv_files(lake, files, resume=True).silver.count() == 4
    assert stored_files(lake.silver.year_folder(2021)) == files_before_resume
