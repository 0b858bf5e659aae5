"""Embedding vectors as whole numbers, so that sums over them are exact on any machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components are held within these bounds, which keeps all sums below 2**53.
LARGEST = 1 << 20


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def whole_components(vectors: pa.Array | pa.ChunkedArray, scale: int, width: int | None = None) -> np.ndarray:
    """One row per vector with ``floor(scale * x)`` of its components, as floats that hold whole numbers.

    Vectors shorter than ``width`` (by default, the longest) end in zeros.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.floor(scale * np.asarray(vectors.flatten()).astype(np.float64))
    sizes = np.diff(np.asarray(vectors.offsets))
    matrix = np.zeros((len(sizes), sizes.max(initial=0) if width is None else width))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return matrix
