"""Exact ranks, row numbers and percentiles within groups of any size.

A plain window would sort a whole year in one task. Instead, values are range-partitioned into blocks. Each
block is sorted independently, and its running count is offset by the total of the preceding blocks. Equal values
are aggregated before sorting, so even a score shared by a third of the candidates becomes a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoregap import limits
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.lookup import Lookup
from scoregap.operators.staging import stage


def _add_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight: str,
    block_cols: Sequence[str],
    limit: str | None = None,
) -> DataFrame:
    """Add `rows_below`, the cumulative weight of preceding rows in the group, and `group_rows`, its total weight.

    `block_cols` must be non-decreasing in `order_col` and listed from finest to coarsest. If `limit` is set, only
    rows with `rows_below < limit` are kept, and blocks that start beyond the limit are pruned before sorting.
    """
    # A struct key makes the join null-safe and lets the window reuse the join's partitioning.
    partition_key = f"struct({', '.join([*keys, *block_cols[:1]]) or '0'})"
    preceding_weight = f"sum({weight}) OVER (PARTITION BY _part ORDER BY {order_col} ROWS UNBOUNDED PRECEDING) - {weight}"
    keyed_df = with_columns(df, _part=partition_key)
    if block_cols:
        block_sizes_df = aggregate(
            df, [*keys, *block_cols], _block_rows=f"sum({weight})"
        )
        cumulative_sizes_df = _add_cumulative_counts(
            block_sizes_df, keys, block_cols[0], "_block_rows", block_cols[1:], limit
        )
        offsets_df = project(
            cumulative_sizes_df, "group_rows", _part=partition_key, _start="rows_below"
        )
        result_df = with_columns(
            keyed_df.join(offsets_df, "_part"),
            rows_below=f"_start + {preceding_weight}",
        )
    else:
        result_df = with_columns(
            keyed_df,
            rows_below=preceding_weight,
            group_rows=f"sum({weight}) OVER (PARTITION BY _part)",
        )
    return (result_df.filter(f"rows_below < {limit}") if limit else result_df).drop(
        "_part", "_start"
    )


def add_cumulative_weights(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Add `rows_below` and `group_rows` as sums of `weight`. Expects one row per group and numeric `value_col`."""
    # Log-scale blocks have a relative width of about 1e-8, and their parent blocks 1e-3. This works at any scale and
    # also splits tightly clustered high-precision scores.
    block_exprs = {
        f"_block_{bits}": f"signum({value_col}) * floor(log1p(abs({value_col})) * {2**bits})"
        for bits in (26, 10)
    }
    return _add_cumulative_counts(
        with_columns(df, **block_exprs), keys, value_col, weight, list(block_exprs)
    ).drop(*block_exprs)


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, **measures: str
) -> DataFrame:
    """Return a frequency distribution with one row per group and distinct non-null number in `value_col`.

    `row_count` counts rows with that value, `rows_below` rows with a lower value, and `group_rows` all rows in the
    group. `measures` defines additional aggregates over the rows with each value.
    """
    counts_df = aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        [*keys, value_col],
        row_count="count(*)",
        **measures,
    )
    if measures:
        # The counts are read twice, and Spark reuses the shuffle only if both reads need the same aggregates.
        counts_df = stage(counts_df).frame
    return add_cumulative_weights(counts_df, keys, value_col, "row_count")


def build_rank_lookup(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str, **extra_cols: str
) -> Lookup:
    """Build a lookup for `join_lookups` that ranks each row within its group by descending `value_col`.

    Ties share a rank and leave a gap. `extra_cols` are expressions over the output of `compute_distribution`.
    """
    rank_expr = "group_rows - rows_below - row_count + 1"
    ranks_df = project(
        compute_distribution(df, keys, value_col),
        *keys,
        value_col,
        _tied="row_count",
        **{rank_col: rank_expr},
        **extra_cols,
    )
    return Lookup(ranks_df, [*keys, value_col], count_column="_tied")


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Sequence[int]
) -> DataFrame:
    """Return one row per group and `percentile_level`, with the exact percentile in `value_col`.

    For n sorted values, the percentile is at position (n - 1) * level / 100, using linear interpolation.
    """
    levels_sql = ", ".join(f"{level}L" for level in levels)
    exploded_df = with_columns(
        compute_distribution(df, keys, value_col),
        percentile_level=f"explode(array({levels_sql}))",
    )
    exploded_df = with_columns(
        exploded_df, _hundredths="(group_rows - 1) * percentile_level"
    )

    def value_at(position: str) -> str:
        return f"max({value_col}) FILTER (WHERE rows_below <= {position})"

    lower = value_at("_hundredths DIV 100")
    upper = value_at("(_hundredths + 99) DIV 100")
    interpolated = f"{lower} + ({upper} - {lower}) * (max(_hundredths) % 100) / 100"
    return aggregate(
        exploded_df, [*keys, "percentile_level"], **{value_col: interpolated}
    )


def add_row_numbers(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add `rows_below`, the zero-based row number within the group, and `group_rows`, the group size.

    `order_col` must hold distinct 64-bit integers. Dropping their low bits gives nested blocks of at most 2**18
    members, whether the values are dense or sparse. `df` is read twice, once for only `keys` and `order_col`.
    """
    block_exprs = {
        f"_block_{bits}": f"shiftright({order_col}, {bits})" for bits in (12, 30, 47)
    }
    return _add_cumulative_counts(
        with_columns(df, **block_exprs), keys, order_col, "1L", list(block_exprs)
    ).drop(*block_exprs)


def add_random_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    seed: int,
    max_group_rows: int | str,
    limit: str | None = None,
) -> DataFrame:
    """Like `add_row_numbers`, in a random order that depends only on the seed and the 64-bit ids in `id_col`.

    `max_group_rows`, a number or an expression, is an upper bound on group size and determines the number of blocks.
    `limit`, an expression that may reference `group_rows`, caps the number of rows kept per group.
    """
    block_bits = (
        f"length(bin({max_group_rows} DIV {limits.ROWS_PER_TASK.get(df.sparkSession)}))"
    )
    # xxhash64 is one-to-one on a single 64-bit input, so distinct ids never collide.
    sort_key = f"xxhash64({seed}L, bigint({id_col}))"
    hashed_df = with_columns(
        df, _lot=sort_key, _block=f"shiftright({sort_key}, 64 - {block_bits})"
    )
    return _add_cumulative_counts(
        hashed_df, keys, "_lot", "1L", ["_block"], limit
    ).drop("_lot", "_block")
