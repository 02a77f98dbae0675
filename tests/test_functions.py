"""Test column expressions against plain Python results. The malformed inputs are synthetic."""

import random
from fractions import Fraction

import pytest

from scoregap.functions import exact, labels, parsing, scores
from scoregap.functions.hashing import fingerprint
from scoregap.functions.text import literal, map_values, is_in, quoted
from scoregap.operators.frames import aggregate, create_local_table, project
from tests.comparing import collect_rows

NAN, INF = float("nan"), float("inf")


def evaluate(spark, expression: str, values, data_type: str = "string") -> list:
    df = create_local_table(spark, [(value,) for value in values], {"x": data_type})
    return [row[0] for row in df.selectExpr(expression).collect()]


def assert_evaluates_to(
    spark, expression: str, expected: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(expected, evaluate(spark, expression, expected, data_type), strict=True)
        )
        == expected
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_number_accepts_only_finite_ascii_decimals(spark, either_mode):
    valid = {
        "512.3": 512.3,
        " 512.3\t": 512.3,
        "+5": 5.0,
        "512.": 512.0,
        ".5": 0.5,
        "5.123E2": 512.3,
        "-1": -1.0,
    }
    invalid = [
        None,
        "",
        " ",
        "nan",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "9" * 400,
        "5,5",
        "5d",
        "5f",
        "1_0",
        "0x1p3",
    ]
    invalid += ["５００", ".", "-", "5e", "5 5", "\x005", "\u00a05", "1.2.3"]
    assert_evaluates_to(
        spark, parsing.parse_number("x"), valid | dict.fromkeys(invalid)
    )


def test_parse_integer_accepts_only_64_bit_integers(spark, either_mode):
    valid = dict.fromkeys(["1", "1.0", "01", " +1. ", "1\n"], 1)
    valid |= {"2.022e3": 2022, ".0": 0, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", "x", "1.5", "1e-1", "1e19", "1e999", "nan", "1d", str(2**63)]
    assert_evaluates_to(
        spark, parsing.parse_integer("x"), valid | dict.fromkeys(invalid)
    )


def test_is_digits_requires_exact_number_of_ascii_digits(spark):
    expected = {
        "123": True,
        "12": False,
        "1234": False,
        "123\n": False,
        " 12": False,
        "１２３": False,
        None: None,
    }
    assert_evaluates_to(spark, parsing.is_digits("x", 3), expected)


def test_doubles_are_cast_to_shortest_string_representation(spark):
    rng = random.Random(1)
    values = [
        600.0,
        512.35,
        -0.0,
        0.001,
        0.002,
        NAN,
        INF,
        -INF,
        *(2.0**power for power in range(-9, 23)),
    ]
    values += [round(10 ** rng.uniform(0, 6.9), rng.randrange(17)) for _ in range(5000)]
    assert evaluate(
        spark, parsing.cast_to_string("x", "double"), [*values, None], "double"
    ) == [*map(repr, values), None]


def test_registration_ids_are_padded_but_not_truncated(spark):
    expected = {7: "2023000000000007", 10**12: "20231000000000000"}
    assert_evaluates_to(spark, parsing.registration_id("2023", "x"), expected, "bigint")


def test_literals_and_identifiers_escape_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "R$ 1",
        "\\u0041",
        "line\nbreak",
        '"🙂"',
        "100%_",
    ]
    assert collect_rows(spark.range(1).selectExpr(*map(literal, texts))) == [
        tuple(texts)
    ]
    assert collect_rows(
        create_local_table(spark, [(1,)], {"a.b `c`": "int"}).selectExpr(
            quoted("a.b `c`")
        )
    ) == [(1,)]


def test_is_in_and_map_values_accept_empty_collections(spark):
    assert collect_rows(
        spark.range(1).selectExpr(is_in("id", []), map_values("id", {}, "none"))
    ) == [(False, "none")]


def test_labels_require_exact_code_match(spark):
    unknown = dict.fromkeys(["a", "A ", "AB", "R", "", None], "Não informado")
    assert_evaluates_to(
        spark,
        labels.income_band("x"),
        {"C": "Baixa renda", "D": "Média-baixa renda"} | unknown,
    )
    assert_evaluates_to(
        spark,
        labels.income_range("x"),
        {"G": "De R$ 3.960,01 até R$ 5.280,00", "g": None},
    )
    assert_evaluates_to(
        spark,
        labels.region("x"),
        {"DF": "Centro-Oeste", "TO": "Norte", "sp": None, None: None},
    )
    assert_evaluates_to(
        spark,
        labels.school_type("x"),
        {1: "Não informado", 2: "Pública", 3: "Privada", 4: None},
        "bigint",
    )


def test_half_even_and_half_away_rounding_differ_on_ties(spark):
    assert_evaluates_to(
        spark,
        exact.round_half_even("x"),
        {0.25: 0.2, 0.75: 0.8, -0.25: -0.2, None: None},
        "double",
    )
    assert_evaluates_to(
        spark,
        exact.round_half_away("x"),
        {0.25: 0.3, 0.75: 0.8, -0.25: -0.3, None: None},
        "double",
    )
    assert (
        str(evaluate(spark, exact.round_half_even("x"), [-0.04], "double")) == "[0.0]"
    )


def test_clip_returns_null_for_missing_scores(spark):
    clipped = evaluate(
        spark, scores.clip("x"), [None, NAN, -INF, -1.0, 3.5, 1000.5, INF], "double"
    )
    assert clipped == [None, None, 0, 0, 3.5, 1000, 1000]


def test_overall_score_is_equal_for_equal_decimal_totals(spark):
    df = create_local_table(
        spark, [(0.1, 0.2, 0.3), (0.3, 0.2, 0.1)], dict.fromkeys("abc", "double")
    )
    assert len(set(collect_rows(df.selectExpr(scores.strict_mean("abc"))))) == 2
    assert collect_rows(df.selectExpr(scores.overall_score("abc"))) == [(0.2,), (0.2,)]


def test_means_and_gaps_match_exact_fraction_arithmetic(spark):
    rng = random.Random(2)
    rows = []
    expected = {}
    rounding_ties = 0
    for group_id in range(3000):
        scale = rng.choice([10, 10, 100, 1000])
        cohorts = [
            [
                Fraction(500 * scale + rng.randrange(-60, 60), scale)
                for _ in range(rng.choice([1, 2, 3, 6]))
            ]
            for _ in range(2)
        ]
        rows += [
            (group_id, index == 0, float(score))
            for index, cohort in enumerate(cohorts)
            for score in cohort
        ]
        upper, lower = (sum(cohort) / len(cohort) for cohort in cohorts)
        expected[group_id] = (float(round(upper, 1)), float(round(upper - lower, 1)))
        rounding_ties += (10 * (upper - lower)).denominator == 2
    assert rounding_ties > 200

    df = create_local_table(
        spark, rows, {"part": "int", "upper": "boolean", "x": "double"}
    ).repartition(5)
    total = exact.to_total("x")
    upper, lower = (
        (exact.sum_totals(total, cond), f"count_if({cond})")
        for cond in ("upper", "NOT upper")
    )
    result_df = aggregate(
        df,
        ["part"],
        mean=exact.rounded_mean(*upper),
        gap=exact.rounded_gap(*upper, *lower),
    )
    assert {
        group_id: (mean, gap) for group_id, mean, gap in result_df.collect()
    } == expected


def test_rounding_ties_are_detected_with_very_large_row_counts(spark):
    count = 600_000_000_000
    third = count // 3
    half = count // 2
    scale = exact.TENTHS_SCALE
    cases = [
        (6000 * count + third + half + offset, 5000 * count + third)
        for offset in (0, 10, count)
    ]
    sums_df = create_local_table(
        spark,
        [tuple(map(float, case)) for case in cases],
        {"a": "double", "b": "double"},
    )
    totals_df = project(
        sums_df,
        **{
            name: f"struct({name} * {scale} AS tenths, 0D AS rest, 0D AS dust)"
            for name in "ab"
        },
    )
    gaps_df = totals_df.selectExpr(exact.rounded_gap("a", str(count), "b", str(count)))
    assert collect_rows(gaps_df) == [(100.0,), (100.1,), (100.2,)]


def test_means_preserve_precision_and_do_not_overflow(spark):
    expected = {
        (500.0500000001,): 500.1,
        (500.05000000000007,): 500.1,
        (500.1499999999999,): 500.1,
        (500.0500000001, 500.0499999999): 500.0,
        (500.0500000001, *[500.05] * 9999): 500.1,
        (1e300, 500.0): 5e299,
        (1e308, 1e308, 1e308, 500.0): 7.5e307,
        (-1.7e308, 1.7e308): 0.0,
    }
    rows = [
        (group_id, score) for group_id, group in enumerate(expected) for score in group
    ]
    mean_expr = exact.rounded_mean(exact.sum_totals(exact.to_total("x")), "count(*)")
    result_df = aggregate(
        create_local_table(spark, rows, {"part": "int", "x": "double"}),
        ["part"],
        mean=mean_expr,
    )
    assert [mean for _, mean in sorted(result_df.collect())] == pytest.approx(
        list(expected.values()), rel=1e-14
    )


def test_overall_score_preserves_ties_on_large_totals_and_small_differences(spark):
    rows = [
        (4e6 + 0.1, 0.2, 0.4),
        (4e6 + 0.4, 0.1, 0.2),
        (1.0000000001, 2.0, 3.0),
        (1.0, 2.0, 3.0),
    ]
    actual = collect_rows(
        create_local_table(spark, rows, dict.fromkeys("abc", "double")).selectExpr(
            scores.overall_score("abc")
        )
    )
    assert actual[0] == actual[1] and actual[2] > actual[3]


def test_parse_integer_avoids_floating_point_rounding(spark, either_mode):
    rng = random.Random(3)
    texts = [
        "0.99999999999999999999",
        "1e-400",
        "9.223372036854775808e18",
        "-9.223372036854775808e18",
        "-0e999",
    ]
    texts += [
        "9007199254740993e0",
        "1." + "0" * 60 + "1e0",
        "0" * 50 + "1" + "0" * 50 + "e-50",
        " 2.022E+3\t",
        "1e999",
    ]
    digits = [
        "".join(rng.choices("00019", k=rng.randrange(1, 14))) for _ in range(1000)
    ]
    texts += [
        f"{int_part}.{frac_part}e{rng.randrange(-9, 14)}"
        for int_part, frac_part in zip(digits, digits[::-1])
    ]
    numbers = {text: Fraction(text) for text in texts}
    expected = {
        text: int(n) if n.denominator == 1 and -(2**63) <= n < 2**63 else None
        for text, n in numbers.items()
    }
    assert_evaluates_to(
        spark,
        parsing.parse_integer("x"),
        expected | {"1e-99999999999": None, "1e99999999": None},
    )


def test_fingerprint_detects_content_changes_and_ignores_row_order(spark):
    batches = {
        "original": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "row repeated": [("a", None), ("b", "c"), ("b", "c")],
        "other row repeated": [("a", None), ("a", None), ("b", "c")],
        "empty for null": [("a", ""), ("b", "c")],
        "value moved": [(None, "a"), ("b", "c")],
        "border moved": [("a", None), ("bc", "")],
        "cells swapped between rows": [("a", "c"), ("b", None)],
    }
    rows = [(name, *row) for name, batch_rows in batches.items() for row in batch_rows]
    df = create_local_table(
        spark, rows, dict.fromkeys(["batch", "x", "y"], "string")
    ).repartition(3)
    hashes = dict(aggregate(df, ["batch"], digest=fingerprint(["x", "y"])).collect())
    assert hashes.pop("reordered") == hashes["original"]
    assert len(set(hashes.values())) == len(hashes)
    assert all(len(bytes.fromhex(digest)) == 16 for digest in hashes.values())
