"""Test data builders. All candidates, IDs, schools and malformed values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoregap.codes import INCOME_LETTERS, REGIONS
from scoregap.layers import silver
from scoregap.schema import (
    EXAM_COLUMNS,
    PARSED_TYPES,
    RAW_SCORES,
    RAW_TYPES,
    SILVER_NAMES,
    text_types,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

TABLE_SCHEMAS = {
    "candidates": RAW_TYPES,
    "candidate_reissues": RAW_TYPES,
    "late_results": RAW_TYPES,
    "screened_candidates": RAW_TYPES,
    "typed_candidates": {"row_id": "bigint", "batch_year": "bigint"}
    | {
        raw_name: PARSED_TYPES[silver_name]
        for raw_name, silver_name in SILVER_NAMES.items()
    },
    "csv_files": {"file_id": "bigint", "batch_year": "bigint"}
    | text_types("file_name", "field_sep", "charset_name", "header_line"),
    "csv_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "school_census": {
        "census_id": "bigint",
        "co_escola": "string",
        "in_internet": "boolean",
    }
    | dict.fromkeys(
        ["nu_ano_censo", "tp_dependencia", "tp_localizacao", "qt_matriculas"], "bigint"
    ),
    "states": text_types("uf", "regiao"),
}


def make_candidate(
    row_id: int, year: int = 2021, score: str | float = "500.0", **overrides
) -> dict:
    """Build a valid raw row for a low-income, public-school candidate with the same score in every subject."""
    return {
        "row_id": row_id,
        "batch_year": year,
        "nu_inscricao": f"{year}{row_id:012d}",
        "nu_ano": str(year),
        "sg_uf_prova": "SP",
        "tp_escola": "2",
        "q006": "A",
        "tp_status_redacao": "1",
        **dict.fromkeys(RAW_SCORES, str(score)),
        **overrides,
    }


def to_arrow_table(rows: list[dict], table_name: str = "candidates") -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                name: _ARROW_TYPES[dtype]
                for name, dtype in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def frame(spark, rows: list[dict], table_name: str = "candidates"):
    arrow_table = to_arrow_table(rows, table_name)
    return spark.createDataFrame(
        arrow_table,
        ", ".join(
            f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table_name].items()
        ),
    )


def make_silver_df(spark, rows: list[dict]):
    return silver.clean(frame(spark, rows))


def to_csv_text(rows: list[dict], columns=EXAM_COLUMNS, separator: str = ";") -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=separator)
    writer.writerows(
        [
            map(str.upper, columns),
            *([row.get(name) for name in columns] for row in rows),
        ]
    )
    return buffer.getvalue()


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, except `states`, which is built from REGIONS."""
    state_rows = [
        {"uf": state, "regiao": region}
        for region, states in REGIONS.items()
        for state in states
    ]
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, state_rows if name == "states" else [])
        pq.write_table(to_arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


INVALID_SCORES = [
    None,
    "",
    "nan",
    "None",
    "inf",
    "1e999",
    "5,5",
    "5d",
    "1_0",
    "５００",
    "0x1p3",
    "-",
    ".",
    "5e",
]
EDGE_CASE_SCORES = [
    "0",
    "-0.0",
    "1000",
    "1000.1",
    "-3.5",
    ".5",
    "512.",
    "+5.123e2",
    " 512.35 ",
    "\t20\n",
]
EDGE_CASE_SCORES += ["0.125", "979.999"]


def make_edge_case_rows(seed: int, num_rows: int, years: list[int]) -> list[dict]:
    """Generate raw rows with few distinct scores, so ties and rounding midpoints are common. About a third share one ID."""
    rng = random.Random(seed)

    def sample_value(
        common_values: list, rare_values: list, rare_probability: float = 0.1
    ):
        return rng.choice(
            rare_values if rng.random() < rare_probability else common_values
        )

    rows = []
    for row_id in rng.sample(
        [*range(-num_rows, num_rows), *(2**50 * step for step in range(1, 50))],
        num_rows,
    ):
        year = rng.choice(years)
        registration_id = sample_value(
            [f"{year}{rng.randrange(num_rows):012d}"],
            [None, "", "nan", "7", "07", " 7"],
        )
        released_at = datetime(year + 1, 1, 15, 23, 59, 59) + timedelta(
            seconds=rng.choice([0, 1, 86400, 864000])
        )
        rows.append(
            {
                "row_id": row_id,
                "batch_year": year,
                "released_at": sample_value([released_at], [None]),
                "nu_inscricao": sample_value(
                    [registration_id], ["2021000000000001"], 1 / 3
                ),
                "nu_ano": sample_value(
                    [str(year)],
                    [
                        None,
                        "x",
                        f"{year}.0",
                        f"{year}.5",
                        f"0{year}",
                        "2019",
                        "2.022e3",
                    ],
                ),
                "sg_uf_prova": sample_value(
                    "SP SP RJ BA RS AM GO".split(),
                    [None, "sp", " SP", "XX", "AC", "PI"],
                ),
                "tp_escola": sample_value(
                    ["1", "2", "2", "3"], [None, "", "4", "2.0", "03", " 1", "1.5"]
                ),
                "q006": sample_value(INCOME_LETTERS, [None, "", "a", "A ", "R", "AB"]),
                "tp_status_redacao": sample_value(
                    ["1", "1.0"], [None, "2", "01", "1.5", "1e0"]
                ),
                "co_municipio_prova": sample_value(
                    ["0000001", "0000001", "0000002", "0000003"],
                    [None, "1", "0000001\n"],
                ),
                "co_escola": sample_value(
                    [None, None, *(f"0000000{last_digit}" for last_digit in "1123")],
                    ["", "1", "00000009"],
                ),
                "tx_observacao": sample_value(
                    [None], ['line\nbreak, "quoted" 🙂', "e\u0301", "é", "None"]
                ),
            }
            | {
                name: sample_value(
                    [
                        sample_value(
                            ["400.1", "500.2", "500.3", "640.0"], EDGE_CASE_SCORES, 0.06
                        )
                    ],
                    INVALID_SCORES,
                    0.03,
                )
                for name in RAW_SCORES
            }
        )
    return rows


def _make_edge_case_csv() -> dict[str, list[dict]]:
    file_specs = [
        (30, 2021, ";", "ISO-8859-1", [*EXAM_COLUMNS, "tx_observacao"]),
        (10, 2021, ",", "UTF-8", ["co_escola", *reversed(EXAM_COLUMNS)]),
        (20, 2022, ",", "UTF-8", [*EXAM_COLUMNS, "tx_observacao", "zz_new"]),
        (
            40,
            2020,
            ";",
            "ISO-8859-1",
            [name for name in EXAM_COLUMNS if name != "q006"],
        ),
        (50, 2023, ";", "UTF-8", list(EXAM_COLUMNS)),
    ]
    remarks = [
        '"a;b,c"',
        '"say ""olá"""',
        '""',
        '""""',
        "back\\slash",
        '"ends in \\"',
        " São João ",
        "nan",
        "",
    ]
    files = []
    lines = [(99, "of an unlisted file")]
    rng = random.Random(5)
    for file_id, year, separator, charset, columns in file_specs:
        header = separator.join(columns).upper()
        metadata = {
            "field_sep": separator,
            "charset_name": charset,
            "header_line": header,
        }
        files.append(
            {
                "file_id": file_id,
                "file_name": f"it's {file_id}.csv",
                "batch_year": year,
                **metadata,
            }
        )
        if year == 2023:
            continue
        for row in make_edge_case_rows(file_id, 60, [year]):
            fields = [
                rng.choice(remarks) if name == "tx_observacao" else row.get(name) or ""
                for name in columns
            ]
            lines.append(
                (
                    file_id,
                    separator.join(fields).replace("\n", "").replace("５００", "x"),
                )
            )
        valid_line = lines[-1][1]
        lines += [
            (file_id, text)
            for text in (
                "",
                " ",
                header,
                valid_line + separator,
                valid_line + '"open',
                valid_line[:20],
            )
        ]
    line_ids = rng.sample(range(-1000, 1000), len(lines))
    numbered_lines = zip(line_ids, lines, strict=True)
    return {
        "csv_files": files,
        "csv_lines": [
            {"line_id": line_id, "file_id": source_file_id, "line_text": text}
            for line_id, (source_file_id, text) in numbered_lines
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a small edge-case dataset for the source tables, keyed by table name."""
    rng = random.Random(7)
    late_rows = make_edge_case_rows(3, 300, [2019, 2021, 2022, 2030])
    typed_scores = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        -0.04,
        0.05,
        512.25,
        512.35,
        600.0,
        1000.04,
    ]
    return {
        "candidates": [
            *make_edge_case_rows(1, 1200, [2019, 2021, 2021, 2022, 2023]),
            # A batch with no valid rows, a year whose only row is in no cohort, and a year with identical scores.
            make_candidate(5000, 2015, tp_status_redacao="2"),
            make_candidate(
                5001, 2016, "-1", tp_escola="1", q006="H", nu_inscricao=None
            ),
            *(
                make_candidate(
                    5002 + n, 2017, "700.7", tp_escola="23"[n % 2], q006="AQH"[n % 3]
                )
                for n in range(7)
            ),
        ],
        "candidate_reissues": [
            *make_edge_case_rows(2, 500, [2021, 2024]),
            make_candidate(5000, 2019, score="nan"),
        ],
        "late_results": late_rows + late_rows[:40],
        # Four batches: fails many rules, passes at exactly 1%, just exceeds that threshold, and has no valid rows.
        "screened_candidates": [
            *make_edge_case_rows(4, 150, [2019]),
            *(
                make_candidate(
                    5000 + n, 2021 + n // 100, 400 + n, q006="A" if n % 100 else "?"
                )
                for n in range(199)
            ),
            make_candidate(6000, 2024, "nan"),
        ],
        "typed_candidates": [
            {
                "row_id": row_id,
                "batch_year": 2021 + row_id % 2,
                "nu_inscricao": rng.choice([None, " 01", "nan"]),
            }
            | {
                name: rng.choice([None, -1, 2021])
                for name in ("nu_ano", "tp_escola", "tp_status_redacao")
            }
            | {
                name: rng.choice(typed_scores if row_id else typed_scores[:4])
                for name in RAW_SCORES
            }
            for row_id in range(60)
        ],
        "school_census": [
            {
                "census_id": census_id,
                "co_escola": rng.choice(
                    [None, "", "00000001", "00000002", "00000003", "00000004"]
                ),
                "nu_ano_censo": rng.choice([None, 2018, 2021, 2021, 2023, 2024]),
                "tp_dependencia": rng.choice([None, 2, 3, 4, 4]),
                "tp_localizacao": rng.choice([None, 1, 2]),
                "in_internet": rng.choice([None, True, False]),
                "qt_matriculas": rng.choice([None, 10, 900]),
            }
            for census_id in rng.sample(range(100), 36)
        ],
        **_make_edge_case_csv(),
    }
