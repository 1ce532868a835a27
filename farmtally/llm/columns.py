"""Shared helpers for preparing text and vector columns and sampling rows for model fitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def is_usable_vector(column: str) -> Column:
    """Return true unless the vector is null, empty or all zeros, or has a null or non-finite component."""
    is_finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(is_finite & F.exists(column, lambda x: x != 0), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert usable vectors of equal length to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row. Rows are scaled first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(matrix).max(axis=1)
    return max_abs * np.linalg.norm(matrix / max_abs[:, None], axis=1)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    return matrix / row_norms(matrix)[:, None]


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by row hash. The result is deterministic across partitionings and retries.

    Rows with high hashes are filtered out map-side, so no task has to sort the full input.
    """
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )
