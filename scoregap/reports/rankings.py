"""Rankings and trends over the stored Gold tables, which have one row per income band, state or year."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.functions import windows
from scoregap.functions.exact import round_half_away, to_tenths
from scoregap.functions.labels import band_order
from scoregap.layers.gold import INCOME_TABLE, STATE_TABLE, YEARLY_TABLE
from scoregap.operators.frames import (
    with_columns,
    sort_report,
    project,
    select_prefixed,
)
from scoregap.plans import builds

# Maps current state ranking column names to their legacy names.
_LEGACY_COLUMN_NAMES = {
    "ranking_nacional": "ranking_gap_nacional",
    "ranking_regional": "ranking_gap_na_regiao",
    "gap_medio_regiao": "gap_medio_da_regiao",
}


def rank_income_bands(
    income_df: DataFrame, alphabetical: bool = False, brief: bool = False
) -> DataFrame:
    """Rank income bands by mean score, with differences from the previous and first bands and participant share.

    Bands are ordered by income, or by label if `alphabetical` is set. The null band sorts last. With `brief`, the
    participant columns are dropped and the difference from the first band is renamed to `gap_vs_baixa_renda`.
    """
    order_by = "faixa_renda" if alphabetical else band_order("faixa_renda")
    total_participants = windows.group_sum("qtd_participantes")
    ranked_df = project(
        income_df,
        "faixa_renda",
        "qtd_participantes",
        "nota_media_geral",
        ranking_desempenho=windows.rank_descending("nota_media_geral"),
        variacao_vs_faixa_anterior=round_half_away(
            windows.change_from_previous("nota_media_geral", order_by), 2
        ),
        gap_vs_faixa_mais_baixa=round_half_away(
            windows.change_from_baseline("nota_media_geral", order_by), 2
        ),
        pct_do_total_participantes=round_half_away(
            "100 * qtd_participantes", divisor=total_participants
        ),
    )
    if brief:
        ranked_df = ranked_df.drop("qtd_participantes", "pct_do_total_participantes")
        ranked_df = ranked_df.withColumnRenamed(
            "gap_vs_faixa_mais_baixa", "gap_vs_baixa_renda"
        )
    return sort_report(ranked_df, order_by)


def rank_states(state_df: DataFrame, digits: int = 1, brief: bool = False) -> DataFrame:
    """Rank states by gap nationally and regionally, with the regional mean and deviation from the national mean.

    Means are unweighted over states with a non-null gap. Results are rounded to `digits` decimals, half away from
    zero. With `brief`, the deviation from the national mean is omitted.
    """
    gap_tenths = to_tenths("gap_privada_publica")
    regional_sum = windows.group_sum(gap_tenths, ["regiao"])
    regional_count = windows.group_count(gap_tenths, ["regiao"])
    national_sum = windows.group_sum(gap_tenths)
    national_count = windows.group_count(gap_tenths)
    ranked_df = project(
        state_df,
        "uf",
        "regiao",
        "nota_media_publica",
        "nota_media_privada",
        "gap_privada_publica",
        ranking_nacional=windows.rank_descending("gap_privada_publica"),
        ranking_regional=windows.rank_descending("gap_privada_publica", ["regiao"]),
        gap_medio_regiao=round_half_away(
            regional_sum, digits, divisor=f"10 * {regional_count}"
        ),
        desvio_vs_media_nacional=round_half_away(
            f"{gap_tenths} * {national_count} - {national_sum}",
            digits,
            f"10 * {national_count}",
        ),
    )
    return sort_report(
        ranked_df.drop("desvio_vs_media_nacional") if brief else ranked_df,
        "ranking_nacional",
        "uf",
    )


def gap_trend(yearly_df: DataFrame) -> DataFrame:
    """Add each gap's change from the previous available year, and the school gap's change from the first year."""
    school_gap_column = "gap_escola_privada_publica"
    income_gap_column = "gap_renda_alta_baixa"
    trend_df = with_columns(
        yearly_df,
        variacao_gap_escola_vs_ano_anterior=windows.change_from_previous(
            school_gap_column, "ano"
        ),
        variacao_gap_renda_vs_ano_anterior=windows.change_from_previous(
            income_gap_column, "ano"
        ),
        gap_escola_ano_base=windows.baseline(school_gap_column, "ano"),
        variacao_acumulada_desde_ano_base=windows.change_from_baseline(
            school_gap_column, "ano"
        ),
    )
    return sort_report(trend_df, "ano")


def subject_income_gaps(income_df: DataFrame) -> DataFrame:
    """Return each income band's difference from the lowest available band, for every mean score column."""
    means_df = select_prefixed(income_df, "nota_media_", "faixa_renda")
    unpivoted_df = means_df.unpivot("faixa_renda", None, "measure_name", "nota_media")
    gap_expr = windows.change_from_baseline(
        "nota_media", band_order("faixa_renda"), ["measure_name"]
    )
    return with_columns(
        unpivoted_df, gap_vs_faixa_mais_baixa=round_half_away(gap_expr, 2)
    )


def _register_view(gold_df: DataFrame, name: str) -> DataFrame:
    """Register a stored Gold table as a temporary view for ad hoc SQL queries, and return it."""
    gold_df.createOrReplaceTempView(name)
    return gold_df


def income_ranking(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the income table and rank its bands."""
    return rank_income_bands(
        _register_view(builds.gold_income_scores(spark, data_dir, base), INCOME_TABLE)
    )


def income_ranking_by_label(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Build `income_ranking` with bands in alphabetical order, to reconcile with reports that use that order."""
    income_df = _register_view(
        builds.gold_income_scores(spark, data_dir, base), INCOME_TABLE
    )
    return rank_income_bands(income_df, alphabetical=True)


def income_gap_by_subject(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the income table, select its non-null bands with SQL and compute the income gaps per subject."""
    income_df = _register_view(
        builds.gold_income_scores(spark, data_dir, base), INCOME_TABLE
    )
    return subject_income_gaps(
        spark.sql(
            "SELECT * FROM {bands} WHERE faixa_renda IS NOT NULL", bands=income_df
        )
    )


def state_gap_ranking(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the state table and rank the states by their private-public gap."""
    return rank_states(
        _register_view(builds.gold_school_gap(spark, data_dir, base), STATE_TABLE)
    )


def state_gap_ranking_two_decimals(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Build `state_gap_ranking` in its legacy format, with mean gaps to two decimals and the legacy column names."""
    ranked_df = rank_states(
        _register_view(builds.gold_school_gap(spark, data_dir, base), STATE_TABLE),
        digits=2,
    )
    return ranked_df.withColumnsRenamed(_LEGACY_COLUMN_NAMES)


def yearly_gap_trend(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the yearly table and compute its gap trends."""
    return gap_trend(
        _register_view(builds.gold_yearly_gaps(spark, data_dir, base), YEARLY_TABLE)
    )
