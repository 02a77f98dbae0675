"""Test the Silver and Gold layers and reports on 15 synthetic rows with hand-calculated expected results."""

import pytest

from scoregap.codes import LEGACY_SCHOOL_TYPES
from scoregap.layers import gold, silver, totals
from scoregap.operators.frames import MissingColumnsError, create_local_table
from scoregap.reports import charts, rankings
from scoregap.schema import EXAM_COLUMNS, SCORES
from tests.comparing import collect_rows, collect_sorted_rows
from tests.samples import frame

ROWS = [
    ("001", "2021", "SP", "2", "A", "400", "410", "420", "500", "524.5", "1"),
    ("002", "2021", "SP", "3", "Q", "600", "610", "620", "700", "800", "1"),
    (
        "002",
        "2021",
        "SP",
        "3",
        "Q",
        "1",
        "1",
        "1",
        "1",
        "1",
        "1",
    ),  # Duplicate of an earlier ID
    (
        "003",
        "2021",
        "BA",
        "2",
        "B",
        "450",
        "450",
        "450",
        "450",
        "450",
        "2",
    ),  # Invalid essay
    ("003", "2021", "BA", "2", "B", "460", "470", "480", "440", "560", "1.0"),
    (
        "004",
        "2021",
        "BA",
        "3",
        "O",
        "nan",
        "600",
        "600",
        "600",
        "600",
        "1",
    ),  # Missing score
    ("005", "2021", "BA", "1", "D", "500", "500", "500", "520", "540", "1"),
    ("006", "2021", "XX", "2", "H", "550", "550", "550", "560", "600", "1"),
    ("007", "2021", "RJ", "4", "Z", "300", "300", "300", "300", "0", "1"),
    (
        "008",
        "2021",
        "RJ",
        "2",
        "L",
        "500",
        "500",
        "500",
        "5,5",
        "500",
        "1",
    ),  # Comma as decimal separator
    (
        "009",
        "2021",
        "RJ",
        "2",
        "L",
        "500",
        "500",
        "500",
        "500",
        "500",
        None,
    ),  # Missing essay status
    ("001", "2022", "RJ", "2", "C", "420", "430", "440", "480", "520", "1"),
    (None, "2022", "RJ", "3", "P", "640", "650", "660", "680", "795.6", "1"),
    (
        None,
        "2022",
        "RJ",
        "3",
        "P",
        "2",
        "2",
        "2",
        "2",
        "2",
        "1",
    ),  # Null IDs count as duplicates of each other
    ("010", "2023", "RS", "2", "M", "580", "580", "580", "590", "610", "1"),
]

EXPECTED = {
    gold.INCOME_TABLE: [
        ("Baixa renda", 3, 426.7, 436.7, 446.7, 473.3, 534.8, 463.6),
        ("Média-baixa renda", 1, 500.0, 500.0, 500.0, 520.0, 540.0, 512.0),
        ("Média renda", 1, 550.0, 550.0, 550.0, 560.0, 600.0, 562.0),
        ("Média-alta renda", 1, 580.0, 580.0, 580.0, 590.0, 610.0, 588.0),
        ("Alta renda", 1, 620.0, 630.0, 640.0, 690.0, 797.8, 675.6),
        (None, 1, 300.0, 300.0, 300.0, 300.0, 0.0, 240.0),
    ],
    gold.STATE_TABLE: [
        ("RJ", "Sudeste", None, 737.8, 500.0, 237.8),
        ("SP", "Sudeste", None, 750.0, 512.2, 237.8),
        ("BA", "Nordeste", 530.0, None, 500.0, None),
        ("RS", "Sul", None, None, 600.0, None),
    ],
    gold.YEARLY_TABLE: [
        (2021, 6, 500.0, 700.0, 200.0, 470.0, 700.0, 230.0),
        (2022, 2, 480.0, 680.0, 200.0, 480.0, 680.0, 200.0),
        (2023, 1, 590.0, None, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    records = [dict(zip(EXAM_COLUMNS, row, strict=True)) for row in ROWS]
    raw_rows = [
        row | {"row_id": row_id, "batch_year": int(row["nu_ano"])}
        for row_id, row in enumerate(records, 1)
    ]
    return frame(spark, raw_rows[::-1])


def test_filters_run_before_deduplication(raw):
    assert [
        row_id for (row_id,) in collect_sorted_rows(silver.clean(raw), "row_id")
    ] == [1, 2, 5, 7, 8, 9, 12, 13, 15]


def test_clean_accepts_uppercase_names_and_extra_columns(raw):
    uppercase_df = raw.toDF(*map(str.upper, raw.columns)).selectExpr(
        "*", "'007' AS `Sala nº.`"
    )
    assert set(
        collect_rows(silver.clean(uppercase_df), "status_redacao_codigo", "`Sala nº.`")
    ) == {(1, "007")}


def test_missing_column_error_includes_column_name(raw):
    with pytest.raises(MissingColumnsError, match="q006"):
        silver.clean(raw.drop("q006"))


def test_legacy_school_mapping_treats_code_one_as_public(raw):
    states_df = gold.state_gaps(silver.clean(raw, school_types=LEGACY_SCHOOL_TYPES))
    assert collect_rows(states_df.filter("uf = 'BA'")) == [
        ("BA", "Nordeste", None, None, 515.0, None)
    ]


@pytest.mark.parametrize("name", gold.MAIN_TABLES)
def test_gold_tables_are_written_in_order_from_rows_or_aggregates(raw, lake, name):
    silver_df = silver.clean(raw)
    for source_df in (silver_df, totals.roll_up(silver_df)):
        assert (
            collect_rows(lake.gold.replace(name, gold.MAIN_TABLES[name](source_df)))
            == EXPECTED[name]
        )


def test_yearly_gaps_can_cover_all_subjects(raw):
    overall_df = gold.yearly_gaps(silver.clean(raw), SCORES)
    assert collect_rows(overall_df.filter("ano = 2022")) == [
        (2022, 2, 458.0, 685.1, 227.1, 458.0, 685.1, 227.1)
    ]


def test_income_ranking_supports_band_and_alphabetical_order(raw):
    income_df = gold.income_scores(silver.clean(raw))
    assert collect_rows(rankings.rank_income_bands(income_df)) == [
        ("Baixa renda", 3, 463.6, 5, None, 0.0, 37.5),
        ("Média-baixa renda", 1, 512.0, 4, 48.4, 48.4, 12.5),
        ("Média renda", 1, 562.0, 3, 50.0, 98.4, 12.5),
        ("Média-alta renda", 1, 588.0, 2, 26.0, 124.4, 12.5),
        ("Alta renda", 1, 675.6, 1, 87.6, 212.0, 12.5),
        (None, 1, 240.0, 6, -435.6, -223.6, 12.5),
    ]
    by_label = collect_rows(
        rankings.rank_income_bands(income_df, alphabetical=True),
        "faixa_renda",
        "gap_vs_faixa_mais_baixa",
    )
    assert by_label[:2] == [("Alta renda", 0.0), ("Baixa renda", -212.0)]
    assert by_label[-1] == (None, -435.6)
    brief_df = rankings.rank_income_bands(income_df, brief=True)
    assert (brief_df.columns[-1], collect_rows(brief_df)[4]) == (
        "gap_vs_baixa_renda",
        ("Alta renda", 675.6, 1, 87.6, 212.0),
    )


@pytest.fixture
def state_table(spark):
    gaps = [
        ("SP", "Sudeste", 10.3),
        ("RJ", "Sudeste", 10.2),
        ("BA", "Nordeste", 10.2),
        ("PI", "Nordeste", 10.3),
    ]
    gaps += [("CE", "Nordeste", None), ("RS", "Sul", None)]
    df = create_local_table(
        spark,
        gaps,
        {"uf": "string", "regiao": "string", "gap_privada_publica": "double"},
    )
    return df.selectExpr("*", "0D AS nota_media_publica", "0D AS nota_media_privada")


def test_state_ranking_ranks_nulls_equally_and_rounds_half_away_from_zero(state_table):
    columns = (
        "uf",
        "ranking_nacional",
        "ranking_regional",
        "gap_medio_regiao",
        "desvio_vs_media_nacional",
    )
    assert collect_rows(rankings.rank_states(state_table), *columns) == [
        ("PI", 1, 1, 10.3, 0.1),
        ("SP", 1, 1, 10.3, 0.1),
        ("BA", 3, 2, 10.3, -0.1),
        ("RJ", 3, 2, 10.3, -0.1),
        ("CE", 5, 3, 10.3, None),
        ("RS", 5, 1, None, None),
    ]
    assert collect_rows(rankings.rank_states(state_table, digits=2), *columns)[0] == (
        "PI",
        1,
        1,
        10.25,
        0.05,
    )
    assert (
        rankings.rank_states(state_table, brief=True).columns[-1] == "gap_medio_regiao"
    )


def test_top_states_breaks_ties_at_cutoff(state_table):
    assert collect_rows(charts.top_states(state_table, 3), "sort_position", "uf") == [
        (1, "PI"),
        (2, "SP"),
        (3, "BA"),
    ]
