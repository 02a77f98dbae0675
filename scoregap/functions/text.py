"""Helpers for safely rendering literals and identifiers in Spark SQL."""

from collections.abc import Iterable, Mapping

Scalar = str | int | float | bool | None

# The dollar sign is escaped because Spark substitutes ${...} in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an IN predicate. It is null for a null `value`, and always false if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def map_values(
    key: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> str:
    """Build a CASE expression that looks up `key` in a small mapping."""
    keys_by_result: dict[Scalar, list[Scalar]] = {}
    for code, result in mapping.items():
        keys_by_result.setdefault(result, []).append(code)
    branches = " ".join(
        f"WHEN {is_in(key, codes)} THEN {literal(result)}"
        for result, codes in keys_by_result.items()
    )
    return (
        f"CASE {branches} ELSE {literal(default)} END" if branches else literal(default)
    )


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    return (
        "(" + " + ".join(f"if({condition}, 1L, 0L)" for condition in conditions) + ")"
    )
