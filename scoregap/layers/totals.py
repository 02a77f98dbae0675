"""Pre-aggregated Silver counts and exact score sums, from which every Gold table is derived.

Totals are additive, so Gold can be refreshed incrementally from the stored totals of unchanged years without
rescanning their candidates, and a stream can retract a replaced row by adding it with the opposite sign. A group
whose rows have all been retracted has a row count of zero and is excluded from Gold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoregap.functions.exact import sum_totals, to_total
from scoregap.operators.frames import aggregate, with_columns
from scoregap.schema import SCORES, TOTALS_GROUP_KEYS


def to_totals(df: DataFrame, sign: str = "1") -> DataFrame:
    """Convert each Silver row to a single-row total multiplied by `sign`. Existing totals are returned unchanged."""
    if "id_count" in df.columns:
        return df
    return with_columns(
        df,
        # No Gold table distinguishes unknown states, so map them to null to limit group cardinality.
        uf="if(regiao IS NULL, NULL, uf)",
        row_count=f"bigint({sign})",
        id_count=f"if(numero_inscricao IS NULL, 0L, {sign})",
        **{score: to_total(f"{sign} * {score}") for score in SCORES},
    )


def roll_up(df: DataFrame, group_keys: Sequence[str] = TOTALS_GROUP_KEYS) -> DataFrame:
    """Aggregate Silver rows or totals to one row per group."""
    sums = {score: sum_totals(score) for score in SCORES}
    return aggregate(
        to_totals(df),
        group_keys,
        row_count="sum(row_count)",
        id_count="sum(id_count)",
        **sums,
    )
