"""Shared helpers for the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_vector() -> Column:
    """Return `embedding` as `vector`, or null if it is zero or has a null or non-finite value."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return F.when(is_finite & is_nonzero, F.col("embedding")).alias("vector")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length.

    Rows are first rescaled by an exact power of two to avoid overflow or underflow when squaring.
    """
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
