"""Seed-load jobs: the raw source tables of a data folder become catalog tables.

Every job takes ``(spark, data_dir, ...)`` and returns a DataFrame; jobs that
write take an output folder and default to a fresh folder under the session's
shared checkpoint location.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators import catalog as cat
from forkline.operators.reviews import rating_stats
from forkline.operators.venues import resolve_venues
from forkline.session import new_work_dir, shared_dir
from forkline.sources.csv import export_csv, scan_csv
from forkline.sources.tables import RAW_TABLES, read_table, table_path

DEFAULT_DOMAIN = "users.example"
#: Columns that the seed load takes from each source file.
SOURCE_COLUMNS = {
    "raw_users": ["userName", "gPlusUserId"],
    "raw_places": ["name", "gPlusPlaceId", "address_line1", "address_line2", "address_line3", "latitude", "longitude",
                   "hours_monday", "hours_tuesday", "hours_wednesday", "hours_thursday", "hours_friday", "hours_saturday",
                   "hours_sunday"],
    "raw_reviews": ["gPlusPlaceId", "gPlusUserId", "categories", "rating", "reviewText", "unixReviewTime"],
    "raw_listings": ["restaurant_name", "latitude", "longitude", "address", "claimed", "top_tags", "cuisines", "meals", "features"],
}
#: Record numbers from here on are listings, those below are places.
LISTING_RECORDS = 1 << 62
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1)

# Outer whitespace as Python's str.strip() sees it, as an RE2 character class.
_SQL_WS = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Place keys: cleaned source id, then the first 8 SHA-256 bytes with the top bit cleared (0 becomes 1).
PLACE_SOURCE_KEYS_SQL = rf"""
WITH c AS (
  SELECT seq, regexp_replace(regexp_replace(coalesce("gPlusPlaceId", ''), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'),
                             '^([0-9]+)\.0$', '\1') AS source_id
  FROM raw_places),
k AS (SELECT seq, source_id,
             CAST(('0x' || substr(sha256(source_id), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT AS BIGINT) AS h
      FROM c)
SELECT seq, source_id, CASE WHEN source_id = '' THEN NULL WHEN h = 0 THEN 1 ELSE h END AS key FROM k
"""

# Users: slug username with the record number, lowercase e-mail, hashed id or the record number.
SEED_APP_USERS_SQL = rf"""
WITH n AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS n,
         regexp_replace(coalesce("userName", ''), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS name,
         regexp_replace(regexp_replace(coalesce("gPlusUserId", ''), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'),
                        '^([0-9]+)\.0$', '\1') AS source_id
  FROM raw_users),
s AS (
  SELECT *, substr(regexp_replace(regexp_replace(name, '[^A-Za-z0-9_]+', '_', 'g'), '^_+|_+$', '', 'g'), 1, 50) AS slug
  FROM n),
u AS (
  SELECT *, substr(CASE WHEN slug = '' THEN 'user_' || n ELSE slug END, 1, 50 - length('_' || n)) || '_' || n AS username,
         CAST(('0x' || substr(sha256(source_id), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT AS BIGINT) AS h
  FROM s)
SELECT seq, CASE WHEN source_id = '' THEN n WHEN h = 0 THEN 1 ELSE h END AS user_id, username,
       substr(lower(username) || '@users.example', 1, 100) AS email, source_id
FROM u
"""


def seed_app_users(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """User table built from the source accounts."""
    users = cat.app_users(read_table(spark, data_dir, "raw_users"), domain)
    return users.select("seq", "user_id", "username", "email", "source_id")


def user_id_crosswalk(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Cleaned source user id to user key, as the review loader looks it up."""
    return cat.user_crosswalk(cat.app_users(read_table(spark, data_dir, "raw_users"), domain))


def place_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 63-bit key of every raw place record's source id."""
    return cat.place_keys(read_table(spark, data_dir, "raw_places"))


def clean_place_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw places with a name and two finite coordinates, with match key and address."""
    return cat.clean_places(read_table(spark, data_dir, "raw_places"))


def place_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One opening and closing time per raw place from its weekday ranges."""
    return cat.opening_hours(read_table(spark, data_dir, "raw_places"))


def place_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing time per weekday of every raw place."""
    return cat.weekly_hours(read_table(spark, data_dir, "raw_places"))


def place_review_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct review tags per source place id."""
    return cat.place_categories(read_table(spark, data_dir, "raw_reviews"))


def prioritized_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean places ordered with review-tagged places first, file order within each group."""
    prio = cat.prioritize_places(
        cat.clean_places(read_table(spark, data_dir, "raw_places")),
        cat.place_categories(read_table(spark, data_dir, "raw_reviews")),
    )
    return prio.select("seq", "source_id", F.col("priority").cast("int"), "categories", "position")


def listing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten categories per second-source listing."""
    return cat.listing_tags(read_table(spark, data_dir, "raw_listings"))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.merge_catalog(
        read_table(spark, data_dir, "raw_places"),
        read_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "raw_listings"),
    )


def _catalog_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog computed once and checkpointed to shared storage, for jobs that read it several times."""
    shared_dir(spark)
    return _catalog(spark, data_dir).checkpoint(eager=True)


def _users_once(spark: SparkSession, data_dir: str, domain: str) -> DataFrame:
    shared_dir(spark)
    return cat.app_users(read_table(spark, data_dir, "raw_users"), domain).checkpoint(eager=True)


def merged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded catalog: first candidate per normalised name across both sources, with keys."""
    return _catalog(spark, data_dir).select(*cat.CATALOG_COLUMNS)


def seed_restaurant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered category rows of the seeded catalog with dense ids."""
    return cat.catalog_categories(_catalog(spark, data_dir))


def exact_name_place_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simpler place cleaner: first row per exact name with constant defaults."""
    return cat.exact_name_places(read_table(spark, data_dir, "raw_places"))


def clean_source_reviews(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned rating, comment and creation time of every raw review."""
    return cat.clean_reviews(read_table(spark, data_dir, "raw_reviews"), as_of)


def resolved_source_reviews(
    spark: SparkSession, data_dir: str, orphans: str = "fallback", as_of: _dt.datetime = DEFAULT_AS_OF,
    domain: str = DEFAULT_DOMAIN,
) -> DataFrame:
    """Cleaned reviews with catalog and user keys; unmatched ids fall back or are dropped."""
    users = _users_once(spark, data_dir, domain)
    return cat.resolve_reviews(read_table(spark, data_dir, "raw_reviews"), users, _catalog_once(spark, data_dir), as_of, orphans)


def seed_reviews(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """First review per resolved (restaurant, user), numbered densely by file order."""
    first = cat.first_reviews(resolved_source_reviews(spark, data_dir, "fallback", as_of)).checkpoint(eager=True)
    return cat.seed_review_table(first).drop("seq")


def demo_bookings(spark: SparkSession, data_dir: str, n: int | None = None, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Demonstration bookings; ``n`` defaults to one per source account."""
    raw_users = read_table(spark, data_dir, "raw_users")
    if n is None:
        n = raw_users.count()
    return cat.demo_bookings(spark, _users_once(spark, data_dir, domain), _catalog_once(spark, data_dir), n)


def welcome_mail_outbox(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """One welcome message per new user, with the first failed check as status."""
    return cat.welcome_outbox(cat.app_users(read_table(spark, data_dir, "raw_users"), domain))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers per source place."""
    return cat.distinct_reviewers(read_table(spark, data_dir, "raw_reviews"))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write once to shared storage and read back, so several outputs reuse one computation."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_seed_tables(
    spark: SparkSession, data_dir: str, out_dir: str, domain: str = DEFAULT_DOMAIN, as_of: _dt.datetime = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """Run the seed load and write app_user, restaurants, restaurant_categories and review under ``out_dir``."""
    users = _materialize(cat.app_users(read_table(spark, data_dir, "raw_users"), domain), os.path.join(out_dir, "_users"))
    catalog = _materialize(_catalog(spark, data_dir), os.path.join(out_dir, "_catalog"))
    resolved = cat.resolve_reviews(read_table(spark, data_dir, "raw_reviews"), users, catalog, as_of, "fallback")
    first = _materialize(cat.first_reviews(resolved), os.path.join(out_dir, "_reviews"))
    tables = {
        "app_user": users.select("user_id", "username", "email"),
        "restaurants": catalog.select(*[c for c in cat.CATALOG_COLUMNS if c not in ("position", "categories")]),
        "restaurant_categories": cat.catalog_categories(catalog),
        "review": cat.seed_review_table(first).drop("seq"),
    }
    written = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.parquet(path)
        written[name] = spark.read.parquet(path)
    return written


def seed_catalog_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full seed load; returns records read per raw table and rows written per output table."""
    out_dir = out_dir or new_work_dir(spark, "seed_load")
    written = build_seed_tables(spark, data_dir, out_dir)
    counts = [read_table(spark, data_dir, t).select(F.lit(t).alias("tbl"), F.count(F.lit(1)).alias("row_count"))
              for t in RAW_TABLES]
    counts += [df.select(F.lit(t).alias("tbl"), F.count(F.lit(1)).alias("row_count")) for t, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def seed_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed load from ``<table>.csv`` sources, each a file or a folder of files in name order.

    Columns are found by header name and a record's position is its ``seq``. Writes the tables of the seed load under
    ``out_dir``, and nothing when a source is missing. Returns the seeded restaurants with their categories and rating
    statistics, zeros where nobody reviewed one.
    """
    sources = {t: scan_csv(spark, os.path.join(csv_dir, f"{t}.csv"), columns) for t, columns in SOURCE_COLUMNS.items()}
    out_dir = out_dir or new_work_dir(spark, "seed_from_csv")
    raw_dir = os.path.join(out_dir, "_sources")
    for table, records in sources.items():
        records.write.parquet(table_path(raw_dir, table))
    review = build_seed_tables(spark, raw_dir, out_dir)["review"]
    catalog = spark.read.parquet(os.path.join(out_dir, "_catalog"))
    stats = rating_stats(review).withColumnRenamed("restaurant_id", "id")
    return catalog.join(stats, "id", "left").select(
        "position", "id", "name", "categories", F.coalesce("review_count", F.lit(0)).alias("review_count"),
        F.coalesce("average_rating", F.lit(0).cast("decimal(3,2)")).alias("average_rating"))


def seed_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write users, restaurants, restaurant_categories and reviews as header-first CSV files."""
    out_dir = out_dir or new_work_dir(spark, "seed_csv")
    written = build_seed_tables(spark, data_dir, os.path.join(out_dir, "_tables"))
    files = {
        "users": written["app_user"].select("user_id", "username", "email"),
        "restaurants": written["restaurants"],
        "restaurant_categories": written["restaurant_categories"],
        "reviews": written["review"].select(
            "review_id", "restaurant_id", "user_id", "comment", "rating",
            F.substring(F.col("created_at").cast("string"), 1, 19).alias("created_at")),
    }
    rows = [(name, export_csv(df, os.path.join(out_dir, name))) for name, df in files.items()]
    return spark.createDataFrame(rows, "file string, data_rows bigint")


def venue_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venue of every usable place and listing record, named by its first record, with the number of records."""
    places = cat.clean_places(read_table(spark, data_dir, "raw_places")).withColumn("record", F.col("seq"))
    listings = cat.clean_listings(read_table(spark, data_dir, "raw_listings")).withColumn("source_id", F.lit(""))
    # Listings are numbered after all places.
    listings = listings.withColumn("record", F.col("seq") + F.lit(LISTING_RECORDS))
    columns = ["record", "name", "source_id", "latitude", "longitude"]
    found = resolve_venues(places.select(*columns).unionByName(listings.select(*columns)))

    def named(record: str, prefix: str) -> list[Column]:
        listing = F.col(record) >= LISTING_RECORDS
        return [F.when(listing, "listing").otherwise("place").alias(f"{prefix}source"),
                F.when(listing, F.col(record) - F.lit(LISTING_RECORDS)).otherwise(F.col(record)).alias(f"{prefix}seq")]

    return found.select(*named("record", ""), *named("venue", "venue_"), "members")
