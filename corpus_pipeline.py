"""Clean a document corpus and pack it into training sequences.

Each stage takes ``(spark, docs, data_dir)`` and is written as Parquet before the next one reads it. All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.line_dedup import drop_repeated_runs
from forkline.llm.packing import pack_documents
from forkline.llm.quality_rules import drop_low_quality
from forkline.llm.similar_documents import drop_similar
from forkline.llm.tables import written
from forkline.llm.toxicity import drop_toxic
from forkline.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a classifier fitted on the folder's labels."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return drop_low_quality(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line runs that occurred before; those of which nothing is left go."""
    left = drop_repeated_runs(docs).where("removed_lines = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents with their place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", copies),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
