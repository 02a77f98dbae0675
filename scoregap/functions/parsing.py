"""Conversions between raw strings and numbers. Unparseable values become null instead of raising an error."""

from collections.abc import Sequence

from scoregap.functions.text import literal

# A plain ASCII decimal. Spark's cast alone would also accept 'NaN', 'inf', '5d' and hexadecimal.
_NUMBER_PATTERN = (
    r"\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_DECIMAL_PATTERN = literal(rf"\A{_NUMBER_PATTERN}")
_ZERO_PATTERN = literal(rf"\A(?![^eE1-9]*+[1-9]){_NUMBER_PATTERN}")
_BIGINT_PRECISION_PATTERN = literal(
    rf"\A(?=[^1-9]*+(?:\.?+[0-9]){{1,19}}+[0.]*+(?![0-9])){_NUMBER_PATTERN}"
)
_INTEGER_PATTERN = literal(r"\A\s*+[+-]?+[0-9]++(?:\.0*+)?+\s*+\z")


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite. Null input gives null."""
    return f"(abs({number}) < double('inf'))"


def is_number(text: str) -> str:
    """Check that a string is a finite decimal, with optional sign, point, exponent and surrounding whitespace."""
    return f"({text} RLIKE {_DECIMAL_PATTERN} AND {is_finite(f'try_cast({text} AS DOUBLE)')})"


def all_numeric(texts: Sequence[str]) -> str:
    """Check that every string satisfies `is_number`.

    Nearly all rows use one decimal place, so a single regex match on the concatenated strings is the fast path.
    """
    fast_pattern = r"\A" + ";".join([r"[0-9]{1,4}+\.[0-9]"] * len(texts)) + r"\z"
    joined = " || ';' || ".join(texts)
    not_null = " AND ".join(f"{text} IS NOT NULL" for text in texts)
    return f"({not_null} AND ({joined} RLIKE {literal(fast_pattern)} OR {' AND '.join(map(is_number, texts))}))"


def parse_number(text: str) -> str:
    """Parse a string as a double, or return null if it fails `is_number`."""
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS DOUBLE) END"


def parse_integer(text: str) -> str:
    """Parse an integer-valued string as a bigint: '1.0', '01' and '10e-1' give 1, while '1.5' gives null.

    A valid value has at most 19 significant digits and a magnitude of 0 or at least 1, so a decimal holds it exactly.
    """
    in_range = f"abs(try_cast({text} AS DOUBLE)) >= 1"
    number = f"try_cast({text} AS DECIMAL(38, 19))"
    return (
        f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)"
        f" WHEN {text} RLIKE {_ZERO_PATTERN} THEN 0L"
        f" WHEN {text} RLIKE {_BIGINT_PRECISION_PATTERN} AND {in_range} AND {number} % 1 = 0 THEN try_cast({number} AS BIGINT) END"
    )


def equals_integer(text: str, number: int) -> str:
    """Check that `parse_integer(text)` equals `number`. The two common formats are matched without parsing."""
    return f"({text} IN ('{number}', '{number}.0') OR {parse_integer(text)} = {number})"


def is_digits(text: str, length: int) -> str:
    """Check that a string is exactly `length` ASCII digits."""
    pattern = rf"\A[0-9]{{{length}}}\z"
    return f"({text} RLIKE {literal(pattern)})"


def cast_to_string(value: str, dtype: str) -> str:
    """Cast a value of Spark type `dtype` to string. Null stays null; NaN and infinities become 'nan', 'inf', '-inf'."""
    if dtype not in ("double", "float"):
        return f"string({value})"
    return (
        f"CASE WHEN {is_finite(value)} THEN string({value}) WHEN isnan({value}) THEN 'nan'"
        f" WHEN {value} > 0 THEN 'inf' WHEN {value} < 0 THEN '-inf' END"
    )


def registration_id(year: str, position: str) -> str:
    """Build a standard registration id: the year followed by the position, zero-padded to twelve digits."""
    return f"concat({year}, lpad({position}, greatest(12, length({position})), '0'))"
