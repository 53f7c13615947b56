"""CSV sources and sinks for raw source files and seed exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forkline.operators.ordering import dense_number

# Options that make a written file read back to the same strings: no trimming,
# empty strings quoted (so they differ from null), quotes escaped by doubling.
_EXACT_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}
# Reading: an empty field is the empty string (the seed tables hold no nulls).
_EXACT_READ = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as header-first CSV with its column order; return the data rows written."""
    obs = Observation()
    counted = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.options(**_EXACT_WRITE).csv(path)
    return int(obs.get["rows"])


def read_exact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by ``export_csv`` back as strings, by header name."""
    return spark.read.options(**_EXACT_READ).option("inferSchema", "false").csv(path)


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a source CSV by header name as strings, with ``seq`` = 1-based record order.

    Multi-line records make a file unsplittable, so the order is file name, then
    the position within the file; ``seq`` is numbered densely in that order.
    An empty field and a column missing from the header read as null (the
    cleaners treat null as empty text).
    """
    raw = spark.read.options(**_EXACT_READ).csv(path)
    present = set(raw.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    staged = raw.select(
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        *cols,
    )
    numbered = dense_number(staged, ["_file", "_pos"], F.col("_file"), name="seq")
    return numbered.select("seq", *columns)


def scan_csv_tolerant(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Projected scan that skips malformed records and keeps every value as text.

    The header decides the schema (all strings) and a corrupt-record column flags
    records whose field count differs from it; those are dropped before the
    projection. When none of ``columns`` is in the header, all columns are kept.
    """
    header = spark.read.options(**_EXACT_READ).csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in header] + [StructField("_corrupt", StringType())])
    df = (
        spark.read.options(**_EXACT_READ)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .schema(schema)
        .csv(path)
    )
    # Spark refuses plans that read only the corrupt-record column (as a row
    # count would), so the parsed rows are persisted (memory, spilling to disk).
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df = df.where(F.col("_corrupt").isNull()).drop("_corrupt")
    wanted = [c for c in columns if c in header]
    return df.select(*wanted) if wanted else df
