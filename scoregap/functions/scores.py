"""Row-level score expressions."""

from collections.abc import Sequence

from scoregap.codes import MAX_SCORE, MIN_SCORE
from scoregap.functions.exact import add_totals, mean, to_total
from scoregap.functions.parsing import is_finite
from scoregap.functions.text import count_true
from scoregap.schema import SCORES


def strict_mean(scores: Sequence[str] = SCORES) -> str:
    """Return the mean of the scores, or null if any score is null."""
    return f"(({' + '.join(scores)}) / {len(scores)})"


def overall_score(scores: Sequence[str] = SCORES) -> str:
    """Return the mean of the scores using exact summation, so that equal totals tie at any magnitude."""
    return f"({mean(add_totals(*map(to_total, scores)), str(len(scores)))} + 0D)"


def count_finite(scores: Sequence[str]) -> str:
    """Count the finite scores."""
    return count_true(map(is_finite, scores))


def mean_of_finite(scores: Sequence[str]) -> str:
    """Return the mean of the finite scores, or null if there are none."""
    total = " + ".join(f"if({is_finite(score)}, {score}, 0D)" for score in scores)
    return f"try_divide({total}, {count_finite(scores)})"


def on_scale(score: str) -> str:
    """Check that a score is within the valid range, inclusive."""
    return f"({score} >= {MIN_SCORE} AND {score} <= {MAX_SCORE})"


def clip(score: str) -> str:
    """Clip a score to the valid range. Null and NaN map to null rather than to a bound."""
    return (
        f"CASE WHEN isnan({score}) THEN NULL WHEN {score} < {MIN_SCORE} THEN {MIN_SCORE}"
        f" WHEN {score} > {MAX_SCORE} THEN {MAX_SCORE} ELSE {score} END"
    )
