"""Helpers for embeddings stored as Spark columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def filter_valid_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `vec_id`, `embedding` and `extra_cols` from rows with a non-null id and a finite, non-zero vector."""
    is_finite = (
        "forall(embedding, part -> part IS NOT NULL AND abs(part) < double('inf'))"
    )
    valid = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part != 0)"
    )
    return valid.selectExpr("bigint(vec_id) AS vec_id", "embedding", *extra_cols)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding those shorter than `dim`."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0))[1][:, None]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
