"""Matched-pair school gap: compare each private candidate with one public candidate of similar location and income."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import MUNICIPALITY_DIGITS
from scoregap.functions.exact import exact_avg
from scoregap.functions.labels import COHORT_FILTERS, INCOME_STATED, PUBLIC_OR_PRIVATE
from scoregap.functions.parsing import is_digits
from scoregap.functions.text import map_values
from scoregap.layers.silver import (
    cleaned_candidates,
    filter_known_exam_year,
    with_overall_score,
)
from scoregap.operators.dedup import keep_first
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.lookup import Lookup, join_lookups
from scoregap.operators.ordering import add_random_row_numbers
from scoregap.operators.staging import StagedTable, stage

# Location and income match keys, from the strictest level to the loosest. The exam year must also match.
MATCH_LEVELS = {
    "municipality": f"if({is_digits('co_municipio_prova', MUNICIPALITY_DIGITS)}, uf || co_municipio_prova, NULL)"
    " || renda_codigo",
    "state": "uf || renda_codigo",
    "region": "regiao || faixa_renda",
}
_POOL_KEYS = ["ano", "level", "pool"]
_MATCH_KEYS = [*_POOL_KEYS, "seat"]


def _get_eligible_candidates(silver: DataFrame) -> StagedTable:
    """Stage public and private candidates with a known year, state and income, adding a pool key per match level."""
    eligible_df = filter_known_exam_year(silver).filter(
        f"regiao IS NOT NULL AND {INCOME_STATED} AND {PUBLIC_OR_PRIVATE}"
    )
    pools_expr = f"array({', '.join(MATCH_LEVELS.values())})"
    scored_df = with_overall_score(eligible_df)
    return stage(
        project(
            scored_df,
            "row_id",
            "ano",
            "overall_score",
            is_private=COHORT_FILTERS["private"],
            pools=pools_expr,
        )
    )


def _match_pairs(eligible: StagedTable, seed: int) -> DataFrame:
    exploded_df = eligible.frame.selectExpr(
        "* EXCEPT (pools)", "posexplode(pools) AS (level, pool)"
    )
    public_df = exploded_df.filter("NOT is_private AND pool IS NOT NULL")

    private_pools_df = join_lookups(
        exploded_df.filter("is_private"),
        Lookup(aggregate(public_df, _POOL_KEYS, pool_size="count(*)"), _POOL_KEYS),
    )
    best_pool_df = keep_first(
        private_pools_df, ["row_id"], ["pool_size IS NULL", "level"]
    )
    private_df = stage(
        with_columns(
            best_pool_df, seat=f"pmod(xxhash64({seed}L, 'seat', row_id), pool_size)"
        )
    ).frame

    selected_pools = stage(
        private_df.filter("seat IS NOT NULL")
        .select(*_POOL_KEYS, "pool_size")
        .distinct()
    )
    numbered_df = add_random_row_numbers(
        public_df.join(selected_pools.for_join(), _POOL_KEYS),
        _POOL_KEYS,
        "row_id",
        seed,
        "pool_size",
    )
    controls_df = project(
        numbered_df,
        *_POOL_KEYS,
        seat="rows_below",
        public_row_id="row_id",
        public_score="overall_score",
    )
    return project(
        join_lookups(
            private_df,
            Lookup(controls_df.join(private_df, _MATCH_KEYS, "left_semi"), _MATCH_KEYS),
        ),
        "ano",
        private_row_id="row_id",
        public_row_id="public_row_id",
        match_level=f"if(seat IS NULL, NULL, {map_values('level', dict(enumerate(MATCH_LEVELS)))})",
        private_score="overall_score",
        public_score="public_score",
    )


def matched_pairs(silver: DataFrame, seed: int = 42) -> DataFrame:
    """Match each eligible private candidate to a random public candidate from the strictest non-empty pool.

    Matches are sampled with replacement, and are null if even the regional pool is empty. Each selected pool is
    indexed and each private candidate draws an index, so cost scales with candidates rather than possible pairs.
    """
    return _match_pairs(_get_eligible_candidates(silver), seed)


def matched_gaps(silver: DataFrame, seed: int = 42) -> DataFrame:
    """Return yearly counts of matched private candidates by match level, and the gap before and after matching."""
    eligible = _get_eligible_candidates(silver)
    summary_df = aggregate(
        _match_pairs(eligible, seed),
        ["ano"],
        private_rows="count(*)",
        matched_rows="count(public_row_id)",
        **{
            f"matched_in_{level}": f"count_if(match_level = '{level}')"
            for level in MATCH_LEVELS
        },
        private_mean=exact_avg("if(public_row_id IS NULL, NULL, private_score)"),
        matched_public_mean=exact_avg("public_score"),
    )
    summary_df = with_columns(
        summary_df, matched_gap="private_mean - matched_public_mean"
    )
    private_mean, public_mean = (
        exact_avg(f"if({condition}, overall_score, NULL)")
        for condition in ("is_private", "NOT is_private")
    )
    return summary_df.join(
        aggregate(
            eligible.frame, ["ano"], unmatched_gap=f"{private_mean} - {public_mean}"
        ),
        "ano",
    )


def matched_school_gap(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return the yearly gap in overall score between private candidates and their matched public candidates."""
    return matched_gaps(
        cleaned_candidates(spark, data_dir, use_states_table=True), seed
    )


def matched_candidate_pairs(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return the pairs used by `matched_school_gap`, so that the matching can be audited."""
    return matched_pairs(
        cleaned_candidates(spark, data_dir, use_states_table=True), seed
    )
