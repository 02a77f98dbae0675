"""Solvers for one year's cells: a pandas DataFrame with one row per region, income band and school type.

These run inside Spark tasks. The module is pickled by value, so executors need NumPy and pandas but not this package.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop after this many consecutive iterations without improvement.
_MAX_STALLED_ITERATIONS = 50


def fit_indicator_regression(
    cells: pd.DataFrame, baselines: Mapping[str, str]
) -> pd.Series:
    """Regress `mean` on an intercept and dummies for all non-baseline levels, using least squares weighted by `rows`.

    Returns the coefficients indexed by term, or an empty Series if the solution isn't unique.
    """
    dummies = [
        pd.get_dummies(cells[factor]).drop(columns=baseline, errors="ignore")
        for factor, baseline in baselines.items()
    ]
    terms = pd.concat(
        [pd.Series(True, cells.index, name="intercept"), *dummies], axis=1
    )
    design = terms.to_numpy(float)
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return pd.Series([], pd.Index([], dtype=object), dtype=float)
    sqrt_weights = np.sqrt(cells["rows"].to_numpy(float))
    return pd.Series(
        np.linalg.pinv(design * sqrt_weights[:, None])
        @ (cells["mean"].to_numpy() * sqrt_weights),
        terms.columns,
    )


def rake(
    cells: pd.DataFrame, factors: Sequence[str], tolerance: float = 1e-8
) -> np.ndarray | None:
    """Reweight the cells with one positive multiplier per level until the marginal shares match `<factor>_target`.

    Returns the cells' weighted shares, or None if no such multipliers exist. The solution is the limit of iterative
    proportional fitting, computed with Newton's method on the log multipliers, which converges even with empty cells.
    """
    design = np.hstack(
        [pd.get_dummies(cells[factor]).to_numpy(float) for factor in factors]
    )
    targets = np.concatenate(
        [cells.groupby(factor)[f"{factor}_target"].first() for factor in factors]
    )
    shares = cells["rows"].to_numpy(float) / cells["rows"].sum()
    # Feasibility check: shares of any sign must be able to meet the targets and sum to 1. Fails if a level is missing.
    constraints = np.vstack([design.T, np.ones(len(cells))])
    rhs = np.append(targets, 1)
    if (
        np.abs(constraints @ np.linalg.lstsq(constraints, rhs)[0] - rhs).max()
        > tolerance * 1e-5
    ):
        return None
    best_error, num_stalled = np.inf, 0
    while (
        num_stalled < _MAX_STALLED_ITERATIONS
        and (error := np.abs(residuals := shares @ design - targets).max())
        > tolerance * 1e-5
    ):
        best_error, num_stalled = (
            (error, 0) if error < best_error * 0.999 else (best_error, num_stalled + 1)
        )
        step = (
            design
            @ np.linalg.lstsq(design.T * shares @ design, residuals, rcond=1e-14)[0]
        )
        # Damp the step so no weight changes by more than a factor of e, which ensures every step improves the fit.
        shares = shares * np.exp(-step / max(1, np.abs(step).max()))
    return shares if np.abs(shares @ design - targets).max() <= tolerance else None
