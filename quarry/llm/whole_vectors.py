"""Vectors as whole numbers, for results that do not depend on the order of additions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A component x becomes floor(SCALE * x); those beyond LIMIT count as the limit, so that
#: sums of products over thousands of components fit into 64 bits.
SCALE, LIMIT = 256, 2 ** 24


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null and neither are its components, which must be finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole_numbers(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """An Arrow list column as a matrix of 64-bit integers, one row a vector.

    Shorter vectors are filled up with zeros to ``width``, by default the longest one's.
    """
    sizes = np.asarray(vectors.value_lengths()).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    values = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * SCALE)
    values = np.clip(values, -LIMIT, LIMIT).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    filled = np.zeros((len(sizes), width), dtype=np.int64)
    filled[np.arange(width)[None, :] < sizes[:, None]] = values
    return filled
