"""Vectors as whole numbers, whose sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def whole_vectors(rows: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x). Vectors that are null
    or hold a null, infinite or undefined component are left out; a product beyond
    32 bits ends the job with an error."""
    finite = F.forall(column, lambda x: F.abs(x) < float("inf"))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where(finite).select("vec_id", whole.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` components per vector: zeros fill up a shorter one, and a
    longer one is cut."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width), np.int64)
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, in floating point, which
    is faster, while that is exact."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T
