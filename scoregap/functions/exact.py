"""Order-independent sums and exact rounding of ties.

Means of one-decimal scores often fall exactly on a rounding tie, where the last bit of a floating-point sum would
decide the published value. Scores are therefore summed as a fixed-point *total*: a struct of `tenths`, `rest`
(units of 1e-9) and `dust` (units of 1e-18). This covers every printed digit of a score above 0.1. Each part is an
integer stored in a double, so sums are exact in any order up to 2**53 (about 10**12 scores per group) and much
cheaper than wide decimals. `tenths` is scaled down by a power of two, which loses no precision and prevents
overflow even for the largest doubles.

Spark's `round` and `bround` operate on a double's decimal representation, so these helpers scale first and round
to an integer. Adding `0D` normalises negative zero.
"""

TOTAL_PARTS = ("tenths", "rest", "dust")
TOTAL_TYPE = f"struct<{','.join(f'{part}:double' for part in TOTAL_PARTS)}>"

TENTHS_SCALE = 2.0**-128


class _TotalExpr(str):
    """SQL expression for a total. Stores each part's SQL so that field access doesn't repeat the whole struct."""

    def __new__(cls, *parts: str):
        fields = dict(zip(TOTAL_PARTS, parts, strict=True))
        total = super().__new__(
            cls,
            f"named_struct({', '.join(f'{name!r}, {part}' for name, part in fields.items())})",
        )
        total.parts = fields
        return total


def _part(total: str, name: str) -> str:
    return (
        f"({total.parts[name]})" if isinstance(total, _TotalExpr) else f"{total}.{name}"
    )


def _remainder_expr(total: str) -> str:
    return f"({_part(total, 'rest')} + {_part(total, 'dust')} / 1e9)"


def to_tenths(value: str) -> str:
    """Convert a value to an integer number of tenths, rounding half to even."""
    return f"rint(({value}) * 10)"


def to_total(value: str) -> str:
    """Convert a score to a total. Decimal arithmetic is only needed beyond nine decimal places."""
    is_integer = f"({value}) = rint({value})"
    billionths = f"rint(({value}) * 1e9)"
    residual = f"try_cast({value} AS DECIMAL(36, 18)) - try_cast({billionths} / 1e9 AS DECIMAL(36, 18))"
    return _TotalExpr(
        f"if({is_integer}, ({value}) * {10 * TENTHS_SCALE}, {to_tenths(value)} * {TENTHS_SCALE})",
        f"if({is_integer}, 0D, {billionths} - {to_tenths(value)} * 1e8)",
        f"if({is_integer} OR ({value}) = {billionths} / 1e9, 0D, rint(double({residual}) * 1e18))",
    )


def add_totals(*totals: str) -> str:
    """Add several totals within a row."""
    return _TotalExpr(
        *(" + ".join(_part(total, part) for total in totals) for part in TOTAL_PARTS)
    )


def scale_total(total: str, factor: str) -> str:
    """Multiply a total by an integer factor."""
    return _TotalExpr(*(f"{_part(total, part)} * ({factor})" for part in TOTAL_PARTS))


def sum_totals(total: str, where: str | None = None) -> str:
    """Build an aggregate that sums a group's totals, optionally filtered by `where`."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return _TotalExpr(
        *(f"sum({_part(total, part)}){filter_clause}" for part in TOTAL_PARTS)
    )


def mean(total: str, count: str) -> str:
    """Return the unrounded mean of `count` scores, or null if `count` is zero."""
    billionths = (
        f"{_part(total, 'tenths')} * 1e8 + {_remainder_expr(total)} * {TENTHS_SCALE}"
    )
    return f"try_divide({billionths}, ({count}) * {1e9 * TENTHS_SCALE})"


def exact_avg(value: str) -> str:
    """Build an aggregate like `avg` whose result is bit-identical regardless of partitioning."""
    return mean(sum_totals(to_total(value)), f"count({value})")


def _divide_with_remainder(total: str, count: str) -> tuple[str, str]:
    """Return the mean as an even number of tenths and the total's remainder in billionths. Overflow gives NaN."""
    total_tenths = f"({_part(total, 'tenths')} * {1 / TENTHS_SCALE})"
    quotient = f"(2 * rint(try_divide({total_tenths}, 2 * ({count}))))"
    return (
        quotient,
        f"(({total_tenths} - {quotient} * ({count})) * 1e8 + {_remainder_expr(total)})",
    )


def rounded_mean(total: str, count: str) -> str:
    """Return the mean of `count` scores rounded half to even to one decimal, or null if `count` is zero."""
    quotient, remainder = _divide_with_remainder(total, count)
    return f"nanvl(({quotient} + rint(try_divide({remainder}, 1e8 * ({count})))) / 10 + 0D, {mean(total, count)})"


def rounded_gap(upper: str, upper_count: str, lower: str, lower_count: str) -> str:
    """Subtract two unrounded means and round half to even to one decimal. Null if either count is zero.

    Each mean is split into integer tenths and a remainder. The remainders are subtracted over a common
    denominator, so that (1/3 + 0.05) - 1/3 is detected as an exact tie.
    """
    upper_quotient, upper_remainder = _divide_with_remainder(upper, upper_count)
    lower_quotient, lower_remainder = _divide_with_remainder(lower, lower_count)
    fraction = (
        f"try_divide({upper_remainder} * ({lower_count}) - {lower_remainder} * ({upper_count}),"
        f" 1e8 * ({upper_count}) * ({lower_count}))"
    )
    overflow_fallback = f"{mean(upper, upper_count)} - {mean(lower, lower_count)}"
    return f"nanvl(({upper_quotient} - {lower_quotient} + rint({fraction})) / 10 + 0D, {overflow_fallback})"


def _round_with(function: str, value: str, digits: int, divisor: str) -> str:
    rounded = (
        f"{function}(try_divide(({value}) * 1e{digits}, {divisor})) / 1e{digits} + 0D"
    )
    return f"if(abs({value}) < 1e300, {rounded}, try_divide({value}, {divisor}))"


def round_half_even(value: str, digits: int = 1, divisor: str = "1") -> str:
    """Round `value / divisor` half to even, scaling first. Exact when both operands are integers."""
    return _round_with("rint", value, digits, divisor)


def round_half_away(value: str, digits: int = 1, divisor: str = "1") -> str:
    """Like `round_half_even`, but round ties away from zero, as SQL reports do."""
    return _round_with("round", value, digits, divisor)
