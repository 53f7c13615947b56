"""Snapshot of a relational table read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_snapshot(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC as ``partitions`` parallel range scans on the numeric ``key``.

    The key's bounds come from one MIN/MAX query run by the database, so no rows
    pass through the driver; each task then reads one key range.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=props)
