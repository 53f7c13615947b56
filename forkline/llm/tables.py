"""Intermediate tables that several later steps read, and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forkline.session import written

__all__ = ["unused", "written"]


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
