"""Principal component analysis (PCA) of the five subjects, to check that their unweighted mean is a good summary."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoregap.analyses.distributions import pairwise_correlations
from scoregap.layers.silver import cleaned_candidates
from scoregap.operators.frames import create_local_table
from scoregap.schema import SCORES

_RESULT_TYPES = {
    "component_number": "bigint",
    "subject": "string",
    "loading": "double",
    "explained_share": "double",
}


def principal_components(silver: DataFrame) -> DataFrame:
    """Return each subject's loading on each component of the correlation matrix, by descending explained variance.

    Each component is signed so its largest-magnitude loading is positive. Empty if any correlation is undefined.
    """
    pairs = pairwise_correlations(silver, [], SCORES).collect()
    if any(pair.correlation is None for pair in pairs):
        return create_local_table(silver.sparkSession, [], _RESULT_TYPES)

    corr_matrix = np.eye(len(SCORES))
    for pair in pairs:
        i = SCORES.index(pair.variable_a)
        j = SCORES.index(pair.variable_b)
        corr_matrix[i, j] = corr_matrix[j, i] = pair.correlation
    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)

    rows = []
    for number, (variance, vector) in enumerate(
        zip(eigenvalues[::-1], eigenvectors.T[::-1], strict=True), 1
    ):
        loadings = vector * np.sign(vector[np.abs(vector).argmax()])
        rows += [
            (number, name, loading, variance / len(SCORES))
            for name, loading in zip(SCORES, loadings, strict=True)
        ]
    return create_local_table(silver.sparkSession, rows, _RESULT_TYPES)


def score_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the cleaned candidates' five scores to measure how much variance one general factor explains."""
    return principal_components(cleaned_candidates(spark, data_dir))
