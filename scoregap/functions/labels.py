"""Labels for exam codes and cohort definitions for the gap metrics."""

from collections.abc import Mapping

from scoregap import codes
from scoregap.functions.text import literal, map_values

# Predicates on Silver label columns. A candidate can be in one school cohort and one income cohort.
COHORT_FILTERS = {
    "public": f"tipo_escola = {literal(codes.PUBLIC)}",
    "private": f"tipo_escola = {literal(codes.PRIVATE)}",
    "low_income": f"faixa_renda = {literal(codes.LOW_INCOME)}",
    "high_income": f"faixa_renda = {literal(codes.HIGH_INCOME)}",
}
PUBLIC_OR_PRIVATE = f"({COHORT_FILTERS['public']} OR {COHORT_FILTERS['private']})"
INCOME_STATED = f"faixa_renda <> {literal(codes.NOT_STATED)}"


def income_band(income_code: str) -> str:
    """Map an income code to its band. Unknown and null codes map to `codes.NOT_STATED`."""
    bands = {
        code: band
        for band, band_codes in codes.INCOME_BANDS.items()
        for code in band_codes
    }
    return map_values(income_code, bands, default=codes.NOT_STATED)


def income_range(income_code: str) -> str:
    """Map an income code to its currency range, or null if unknown."""
    return map_values(income_code, codes.INCOME_RANGES)


def income_level(income_code: str) -> str:
    """Map income codes A to Q to levels 1 to 17, or null if unknown."""
    return map_values(
        income_code, {code: level for level, code in enumerate(codes.INCOME_LETTERS, 1)}
    )


def band_order(band: str) -> str:
    """Map an income band to its sort order, from 1 (lowest) to 5 (highest), or null if unknown."""
    return f"bigint({map_values(band, {name: rank for rank, name in enumerate(codes.INCOME_BANDS, 1)})})"


def school_type(code: str, school_types: Mapping[int, str] = codes.SCHOOL_TYPES) -> str:
    """Map a parsed school code to its label, or null if unknown."""
    return map_values(code, school_types)


def region(state: str) -> str:
    """Map a state to its region using the built-in mapping, or null if unknown."""
    return map_values(
        state, {code: name for name, states in codes.REGIONS.items() for code in states}
    )


def cohort_names() -> str:
    """Return an array of the row's school cohort and income cohort, each null if there is no match."""
    pairs = (("public", "private"), ("low_income", "high_income"))
    when_clauses = (
        " ".join(f"WHEN {COHORT_FILTERS[name]} THEN '{name}'" for name in pair)
        for pair in pairs
    )
    return "array(" + ", ".join(f"CASE {clause} END" for clause in when_clauses) + ")"
