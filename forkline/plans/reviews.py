"""Review jobs: statistics, pages and the review write log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators import reviews as rv
from forkline.operators.recommendations import recommend
from forkline.session import new_work_dir, shared_dir
from forkline.sources.tables import read_table


# Rating statistics in plain SQL: exact mean in hundredths, rounded half up.
RATING_STATS_SQL = """
SELECT restaurant_id,
       CAST(((200 * SUM(rating) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(3,2)) AS average_rating,
       CAST(COUNT(*) AS INTEGER) AS review_count
FROM reviews GROUP BY restaurant_id
"""

# Review page totals for the default page size of 10.
REVIEW_PAGE_TOTALS_SQL = """
SELECT r.id AS restaurant_id, COALESCE(s.n, 0) AS total, CAST(CEIL(COALESCE(s.n, 0) / 10.0) AS BIGINT) AS pages
FROM restaurants r LEFT JOIN (SELECT restaurant_id, COUNT(*) AS n FROM reviews GROUP BY 1) s ON s.restaurant_id = r.id
"""


# Monthly review activity per restaurant in plain SQL.
REVIEW_ACTIVITY_SQL = """
SELECT restaurant_id, CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS reviews,
       CAST(((200 * SUM(rating) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(3,2)) AS average_rating,
       COUNT(DISTINCT user_id) AS reviewers
FROM reviews GROUP BY 1, 2
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def restaurant_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean rating to two decimals and review count per reviewed restaurant."""
    return rv.rating_stats(_t(spark, data_dir, "reviews"))


def review_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean rating and distinct reviewers per restaurant and month, for ranking work."""
    return rv.monthly_activity(_t(spark, data_dir, "reviews"))


def review_page(
    spark: SparkSession, data_dir: str, restaurant_id: int | None = None, page: int = 1, page_size: int = 10
) -> DataFrame:
    """One page of a restaurant's reviews; without an id, the most reviewed restaurant is paged."""
    reviews = _t(spark, data_dir, "reviews")
    if restaurant_id is None:
        top = reviews.groupBy("restaurant_id").count().orderBy(F.col("count").desc(), "restaurant_id").limit(1)
        restaurant_id = top.first()["restaurant_id"]
    return rv.review_page(reviews, _t(spark, data_dir, "restaurants"), restaurant_id, page, page_size)


def review_page_totals(spark: SparkSession, data_dir: str, page_size: int = 10) -> DataFrame:
    """Review totals and page counts per restaurant, from the rating statistics."""
    return rv.page_totals(_t(spark, data_dir, "restaurants"), rv.rating_stats(_t(spark, data_dir, "reviews")), page_size)


def review_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review create, update and delete requests validated in the order of checks."""
    return rv.validate_review_requests(_t(spark, data_dir, "review_requests")).select("request_id", "status", "reason")


def review_creates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create requests decided against the table; the table with inserted reviews is written."""
    outcomes, table = rv.create_reviews(_t(spark, data_dir, "reviews"), _t(spark, data_dir, "review_requests"),
                                        _t(spark, data_dir, "restaurants"))
    table.write.parquet(os.path.join(out_dir or new_work_dir(spark, "review_creates"), "reviews"))
    return outcomes


def review_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Author-only edits decided against the table; the edited table is written."""
    outcomes, table = rv.edit_reviews(_t(spark, data_dir, "reviews"), _t(spark, data_dir, "review_requests"))
    table.write.parquet(os.path.join(out_dir or new_work_dir(spark, "review_edits"), "reviews"))
    return outcomes


def review_deletes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Author-only deletes decided in seq order; the table without deleted reviews is written."""
    outcomes, table = rv.delete_reviews(_t(spark, data_dir, "reviews"), _t(spark, data_dir, "review_requests"))
    table.write.parquet(os.path.join(out_dir or new_work_dir(spark, "review_deletes"), "reviews"))
    return outcomes


def apply_review_log(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide the log, write the new review table and refreshed statistics; return (outcomes, reviews, stats)."""
    shared_dir(spark)
    reviews = _t(spark, data_dir, "reviews")
    outcomes, table = rv.apply_review_log(reviews, _t(spark, data_dir, "review_requests"), _t(spark, data_dir, "restaurants"))
    out_path = os.path.join(out_dir, "outcomes")
    outcomes.write.parquet(out_path)
    outcomes = spark.read.parquet(out_path)
    table_path = os.path.join(out_dir, "reviews")
    table.write.parquet(table_path)
    table = spark.read.parquet(table_path)
    touched = rv.touched_restaurants(outcomes, reviews, table)
    stats = rv.refresh_stats(rv.rating_stats(reviews), table, touched)
    stats_path = os.path.join(out_dir, "restaurant_stats")
    stats.write.parquet(stats_path)
    return outcomes, table, spark.read.parquet(stats_path)


def review_write_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review request log applied in seq order; writes reviews and refreshed statistics."""
    outcomes, _, _ = apply_review_log(spark, data_dir, out_dir or new_work_dir(spark, "review_writes"))
    return outcomes


def incremental_rating_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics refreshed only for restaurants touched by the review log."""
    _, _, stats = apply_review_log(spark, data_dir, out_dir or new_work_dir(spark, "review_writes"))
    return stats


def restaurant_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` restaurants that guests of the same taste like most, for every reviewer."""
    return recommend(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "restaurants"), k)
