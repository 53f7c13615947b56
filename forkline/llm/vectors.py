"""Embedding vectors as integers, and their Arrow columns as matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_vectors(embeddings: DataFrame, scale: int, offset: int = 0, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, each component c as ``floor(scale * c) + offset``.

    Rows whose vector is null or holds a null or non-finite component are left out; other columns are ignored.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return embeddings.where(F.col(vector).isNotNull() & finite).select("vec_id", whole.alias("vector"))


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0).cast("long"), lambda total, c: total + c * c)


def matrix(lists: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(lists), -1)


def rows_of(values: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).ravel()))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``a`` with those of ``b``; each must fit 64 bits."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def summed(df: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``partial`` over the ``vector`` matrices of all batches, whose size must depend on their width alone.

    Each task adds up its own batches, so the shuffle holds one row of sums per task and entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = partial(matrix(batch["vector"], np.int64))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([rows_of(total.reshape(1, -1))], names=["total"])

    each = df.select("vector").mapInArrow(add, f"total array<{kind}>").select(F.posexplode("total").alias("at", "value"))
    found = each.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    return np.array([r["value"] for r in found])
