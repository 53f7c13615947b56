"""Daily ranking of the restaurants that most people asked to book during the past week."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from forkline.session import new_work_dir, written
from forkline.sources.tables import read_table, table_path
from forkline.streaming.jobs import read_stream, run_to_end
from forkline.streaming.keyed_table import KeyedTable

WINDOW_DAYS = 7
ASKED_SCHEMA = StructType([
    StructField("restaurant_id", LongType()), StructField("subject", StringType()), StructField("days", ArrayType(DateType()))])
COUNT_SCHEMA = StructType([
    StructField("day", DateType()), StructField("restaurant_id", LongType()), StructField("requesters", LongType()),
    StructField("asked", LongType())])


def _replaced(keys: list[str]):
    return lambda old, new: old.join(new.select(*keys), keys, "left_anti").unionByName(new)


def _added(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("day", "restaurant_id").agg(F.sum("requesters").alias("requesters"), F.sum("asked").alias("asked"))


class TrendingStream:
    """Distinct requesters per restaurant and seven-day window, kept current as requests arrive.

    One table holds the days on which a person asked for a restaurant, the other the counts. A new day raises the count
    of those windows only that none of the person's other days reaches, so late rows and repeats need no special care.
    """

    def __init__(self, spark: SparkSession, restaurants: DataFrame, work_dir: str):
        self.spark = spark
        self.restaurants = restaurants
        self.work_dir = work_dir
        self.asked = KeyedTable(spark, os.path.join(work_dir, "asked"), ["restaurant_id", "subject"], ASKED_SCHEMA)
        self.counts = KeyedTable(spark, os.path.join(work_dir, "counts"), ["day", "restaurant_id"], COUNT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["restaurant_id", "subject"]
        books = batch.where(F.col("kind") == "book").join(self.restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_semi")
        new = books.groupBy(*keys).agg(F.collect_set(F.to_date("requested_at")).alias("new"))
        new = written(new, "trending-new")
        known = self.asked.lookup(new, before=batch_id)
        none = F.array().cast("array<date>")
        rows = new.join(known, keys, "left").withColumn("days", F.coalesce("days", none))
        rows = written(rows.select(*keys, "days", F.array_sort(F.array_union("days", "new")).alias("all")), "trending-asked")

        def windows(days: str):
            return F.array_distinct(F.flatten(F.transform(days, lambda d: F.sequence(d, F.date_add(d, WINDOW_DAYS - 1)))))

        reached = rows.select("restaurant_id", F.explode(F.array_except(windows("all"), windows("days"))).alias("day"), F.lit(1).alias("requesters"), F.lit(0).alias("asked"))
        first = rows.select("restaurant_id", F.explode(F.array_except("all", "days")).alias("day"), F.lit(0).alias("requesters"), F.lit(1).alias("asked"))
        more = reached.unionByName(first).groupBy("day", "restaurant_id").agg(
            F.sum("requesters").cast("long").alias("requesters"), F.sum("asked").cast("long").alias("asked"))
        self.counts.upsert(more, batch_id, _added)
        self.asked.upsert(rows.select(*keys, F.col("all").alias("days")), batch_id, _replaced(keys))

    def run(self, source_path: str, files_per_trigger: int | None = None) -> None:
        stream = read_stream(self.spark, source_path, self.spark.read.parquet(source_path).schema, files_per_trigger)
        run_to_end(stream, os.path.join(self.work_dir, "checkpoint"), self.process)

    def ranking(self, k: int) -> DataFrame:
        """The ``k`` restaurants with the most requesters for each day on which anyone asked; ties by id."""
        counts = self.counts.current()
        days = counts.where("asked > 0").select("day").distinct()
        best = Window.partitionBy("day").orderBy(F.desc("requesters"), "restaurant_id")
        ranked = counts.join(days, "day", "left_semi").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = self.restaurants.select(F.col("id").alias("restaurant_id"), "name")
        return ranked.join(names, "restaurant_id").select("day", F.col("rank").cast("int").alias("rank"), "restaurant_id", "name", "requesters")


def trending_restaurants(spark: SparkSession, data_dir: str, k: int = 10, work_dir: str | None = None,
                         source_path: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per day, the restaurants that most distinct people asked to book on it or the six days before.

    Run again in the same ``work_dir``, the stream resumes from its checkpoint.
    """
    job = TrendingStream(spark, read_table(spark, data_dir, "restaurants"), work_dir or new_work_dir(spark, "trending"))
    job.run(source_path or table_path(data_dir, "booking_requests"), files_per_trigger)
    return job.ranking(k)
