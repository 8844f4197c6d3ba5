"""Vectors as checked rows, and as unit vectors in numpy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """(id, length, vector, ...) with doubles, one row per id, without vectors that have no direction.

    Left out: null ids, and vectors that are null, empty or zero or hold null or
    non-finite components. Of rows with the same id the smallest stays. ``length``
    is the number of components; only vectors of one length can be compared.
    """
    def bad(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *more)
    rows = rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists("vector", bad))
    rows = rows.groupBy("id").agg(F.min(F.struct("vector", *more)).alias("row"))
    return rows.select("id", F.size("row.vector").alias("length"), "row.*")


def unit(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of length 1."""
    flat = column.combine_chunks()
    rows = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
