"""Left joins from a large DataFrame to lookup tables that grow with the data, such as one row per school."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoregap import limits
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import StagedTable, run_concurrently, stage


@dataclass(frozen=True)
class Lookup:
    """A lookup table, its join keys and an additional SQL join condition.

    If the table was aggregated from the left side of the join, `count_column` names its per-key row count. This
    avoids recounting the rows to detect skewed keys.
    """

    table: DataFrame
    keys: Sequence[str]
    condition: str = "true"
    count_column: str | None = None


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join `df` to each lookup table and drop the lookup's `count_column`. Null keys never match.

    Each table is staged and its size measured. Small tables are broadcast to avoid shuffling `df`. Large tables
    use a shuffle join with skewed keys salted. The salt is a hash of the whole row, so rows should differ in
    at least one column, such as a row id.
    """
    staged_tables = run_concurrently(
        df.sparkSession, stage, [lookup.table for lookup in lookups]
    )
    for lookup, staged in zip(lookups, staged_tables, strict=True):
        if staged.fits_broadcast():
            df = _left_join(
                df, F.broadcast(staged.frame), lookup.keys, lookup.condition
            )
        else:
            df = _salted_join(df, staged.frame, lookup)
        if lookup.count_column:
            df = df.drop(lookup.count_column)
    return df


def join_aggregate_lookups(staged: StagedTable, *lookups: Lookup) -> DataFrame:
    """Like `join_lookups`, for aggregates of `staged`. Skips staging them if `staged` is small enough to broadcast."""
    if not staged.fits_broadcast():
        return join_lookups(staged.frame, *lookups)
    joined_df = staged.frame
    for lookup in lookups:
        lookup_df = (
            lookup.table.drop(lookup.count_column)
            if lookup.count_column
            else lookup.table
        )
        joined_df = _left_join(
            joined_df, F.broadcast(lookup_df), lookup.keys, lookup.condition
        )
    return joined_df


def filter_possible_matches(
    df: DataFrame, other_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows whose keys may be in `other_df`, without shuffling `df`. Null keys compare equal.

    The keys of `other_df` are hashed into a fixed-size bitmap (a single-hash Bloom filter) within the broadcast
    limits. The false positive rate grows with the number of keys, so an exact join must follow.
    """
    return _bitmap_join(df, other_df, keys, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, other_df: DataFrame, *keys: str
) -> DataFrame:
    """Return exactly the rows that `filter_possible_matches` drops. None of their keys are in `other_df`."""
    return _bitmap_join(df, other_df, keys, "left_anti")


def _bitmap_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    spark = df.sparkSession
    num_words = max(
        min(
            limits.MAX_BROADCAST_ROWS.get(spark),
            limits.MAX_BROADCAST_BYTES.get(spark) // 16,
        ),
        1,
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {num_words})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap_df = aggregate(
        with_columns(other_df, _word=word_index), ["_word"], _bits=f"bit_or({bit_mask})"
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"_word = {word_index} AND _bits & {bit_mask} != 0"),
        how,
    )


def _left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({condition})"]
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), "left"
    ).drop(*key_aliases.values())


def _non_null_key_condition(lookup: Lookup) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in lookup.keys)


def _find_skewed_keys(
    counts_df: DataFrame, count_col: str, lookup: Lookup
) -> DataFrame:
    """Return the keys with too many rows for one task, with the number of salt buckets each needs as `_salts`."""
    salt_counts_df = project(
        counts_df,
        *lookup.keys,
        _salts=f"ceil({count_col} / {limits.ROWS_PER_TASK.get(counts_df.sparkSession)})",
    )
    return stage(
        salt_counts_df.filter(f"_salts > 1 AND {_non_null_key_condition(lookup)}")
    ).for_join()


def _salted_join(df: DataFrame, lookup_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join with skewed keys salted, replicating their lookup rows once per salt bucket."""
    if lookup.count_column:
        skewed_keys_df = _find_skewed_keys(lookup_df, lookup.count_column, lookup)
    else:
        df = stage(df).frame
        skewed_keys_df = _find_skewed_keys(
            aggregate(df, lookup.keys, _rows="count(*)"), "_rows", lookup
        )
    hashed_df = _left_join(
        with_columns(df, _salt="xxhash64(*)"), skewed_keys_df, lookup.keys
    )
    # Null keys never match but would all land in one partition, so salt them with the full row hash.
    salted_df = with_columns(
        hashed_df,
        _salt=f"if({_non_null_key_condition(lookup)}, pmod(_salt, coalesce(_salts, 1)), _salt)",
    ).drop("_salts")
    salt_expr = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    replicated_df = with_columns(
        _left_join(lookup_df, skewed_keys_df, lookup.keys), _salt=salt_expr
    ).drop("_salts")
    return _left_join(
        salted_df, replicated_df, [*lookup.keys, "_salt"], lookup.condition
    ).drop("_salt")
