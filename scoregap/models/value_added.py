"""School value-added model: each school's effect on scores after controlling for family income."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import INCOME_BANDS, SCHOOL_DIGITS
from scoregap.functions.labels import band_order
from scoregap.functions.parsing import is_digits
from scoregap.functions.text import literal
from scoregap.layers.silver import cleaned_candidates, with_overall_score
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import stage

# Band 0 means the income is not stated.
_BANDS = range(len(INCOME_BANDS) + 1)


def _fit_band_effects(
    schools_df: DataFrame, penalized_count: str
) -> tuple[np.ndarray, float]:
    """Return the fitted effect of each income band and the global mean score.

    Given the band effects, each school's optimal effect has a closed form. Substituting it leaves one linear
    equation per band, whose coefficients are sums over schools, so only one row is collected to the driver.
    """
    band_pairs = list(combinations_with_replacement(_BANDS, 2))
    lhs_exprs = [
        f"sum({f'rows_{a}' if a == b else 0} - rows_{a} / {penalized_count} * rows_{b})"
        for a, b in band_pairs
    ]
    rhs_exprs = [
        f"sum(total_{band} - rows_{band} / {penalized_count} * total)"
        for band in _BANDS
    ]
    sums = aggregate(
        schools_df,
        [],
        left=f"array({', '.join(lhs_exprs)})",
        right=f"array({', '.join(rhs_exprs)})",
        mean="sum(total) / sum(row_count)",
    ).first()
    if sums.mean is None:
        return np.zeros(len(_BANDS)), 0.0
    lhs_matrix = np.zeros((len(_BANDS), len(_BANDS)))
    for (a, b), value in zip(band_pairs, sums.left, strict=True):
        lhs_matrix[a, b] = lhs_matrix[b, a] = value
    return np.linalg.pinv(lhs_matrix) @ np.array(sums.right), sums.mean


def school_effects(silver: DataFrame, penalty: float = 10) -> DataFrame:
    """Return each school's raw and income-adjusted mean overall score.

    A score is modelled as an income band effect plus a school effect, fitted jointly by least squares with an L2
    (ridge) `penalty` on the school effects. This shrinks small schools towards the average.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, or levels and effects cannot be told apart"
        )
    scored_df = with_overall_score(silver.filter(is_digits("co_escola", SCHOOL_DIGITS)))
    banded_df = with_columns(
        scored_df, band=f"coalesce({band_order('faixa_renda')}, 0)"
    )
    band_counts = {f"rows_{band}": f"count_if(band = {band})" for band in _BANDS}
    band_totals = {
        f"total_{band}": f"sum(if(band = {band}, overall_score, 0))" for band in _BANDS
    }
    aggregated_df = aggregate(
        banded_df,
        ["co_escola"],
        row_count="count(*)",
        total="sum(overall_score)",
        **band_counts,
        **band_totals,
    )
    schools_df = stage(aggregated_df).frame

    penalized_count = f"(row_count + {literal(float(penalty))})"
    band_effects, global_mean = _fit_band_effects(schools_df, penalized_count)
    predicted_total = " + ".join(
        f"rows_{band} * {literal(float(band_effects[band]))}" for band in _BANDS
    )
    adjusted_mean = (
        f"{literal(global_mean)} + (total - ({predicted_total})) / {penalized_count}"
    )
    return project(
        schools_df,
        "co_escola",
        "row_count",
        raw_mean="total / row_count",
        adjusted_mean=adjusted_mean,
    )


def school_value_added(
    spark: SparkSession, data_dir: str, penalty: float = 10
) -> DataFrame:
    """Return each school's mean score adjusted for its candidates' income."""
    return school_effects(cleaned_candidates(spark, data_dir), penalty)
