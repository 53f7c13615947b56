"""Seed ETL: clean raw users, places, listings and reviews into catalog tables.

The raw inputs are string columns plus ``seq``, the record's position in its
source file; ``seq`` decides which duplicate wins and which ordinals are given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.keys import source_key
from forkline.functions.text import (
    clean_id, clean_text, dedupe_ignore_case, name_key, parse_finite_double, split_tags, tag_pieces,
)
from forkline.functions.times import epoch_seconds_to_ntz, ntz_literal, seconds_to_hm, seconds_to_hms, with_hours_range
from forkline.operators.ordering import dense_number, first_per_key, seq_bucket
from forkline.session import shared_dir

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
DEFAULT_OPEN = "09:00:00"
DEFAULT_CLOSE = "17:00:00"
PLACE_MAX_SLOTS = 50
LISTING_MAX_SLOTS = 15
LISTING_CATEGORY_CAP = 10
SEED_OWNER_ID = 1
SEED_OWNER_NAME = "admin"


# ---------------------------------------------------------------- users

def app_users(raw_users: DataFrame, domain: str) -> DataFrame:
    """User table from source accounts: slug username with record number, e-mail, hashed id.

    Columns: seq, n, user_id, username, email, source_id.
    """
    u = dense_number(raw_users, ["seq"], seq_bucket("seq"), name="n")
    n_txt = F.col("n").cast("string")
    slug = F.regexp_replace(clean_text(F.col("userName")), r"[^A-Za-z0-9_]+", "_")
    slug = F.substring(F.regexp_replace(slug, r"^_+|_+$", ""), 1, 50)
    base = F.when(slug == "", F.concat(F.lit("user_"), n_txt)).otherwise(slug)
    suffix = F.concat(F.lit("_"), n_txt)
    username = F.concat(F.expr("substring(_base, 1, 50 - length(_suffix))"), F.col("_suffix"))
    return (
        u.withColumn("_base", base)
        .withColumn("_suffix", suffix)
        .withColumn("username", username)
        .withColumn("email", F.substring(F.concat(F.lower("username"), F.lit("@" + domain)), 1, 100))
        .withColumn("source_id", clean_id(F.col("gPlusUserId")))
        .withColumn("user_id", F.coalesce(source_key(F.col("source_id")), F.col("n")))
        .select("seq", "n", "user_id", "username", "email", "source_id")
    )


def user_crosswalk(users: DataFrame) -> DataFrame:
    """Distinct (source_id, user_id) for non-empty source ids; user_id is a function of source_id."""
    return users.where(F.col("source_id") != "").select("source_id", "user_id").distinct()


# ---------------------------------------------------------------- places

def place_keys(raw_places: DataFrame) -> DataFrame:
    """seq, cleaned source id and its key (null for an empty id) per raw place."""
    return raw_places.select(
        "seq",
        clean_id(F.col("gPlusPlaceId")).alias("source_id"),
    ).withColumn("key", source_key(F.col("source_id")))


def compose_address(*parts: Column, max_len: int | None = 100) -> Column:
    """Non-empty cleaned parts joined with ', ', cut to ``max_len``."""
    cleaned = F.filter(F.array(*[clean_text(p) for p in parts]), lambda x: x != "")
    out = F.array_join(cleaned, ", ")
    return F.substring(out, 1, max_len) if max_len else out


def clean_places(raw_places: DataFrame) -> DataFrame:
    """Places with a name and two finite coordinates, with match key and address."""
    p = raw_places.select(
        "seq",
        clean_text(F.col("name")).alias("_name_full"),
        clean_id(F.col("gPlusPlaceId")).alias("source_id"),
        parse_finite_double(F.col("latitude")).alias("latitude"),
        parse_finite_double(F.col("longitude")).alias("longitude"),
        compose_address(F.col("address_line1"), F.col("address_line2"), F.col("address_line3")).alias("address"),
    )
    p = p.where((F.col("_name_full") != "") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    p = p.withColumn("name", F.substring("_name_full", 1, 100)).withColumn("name_key", name_key(F.col("name")))
    return p.select("seq", "name", "name_key", "source_id", "latitude", "longitude", "address")


def _with_day_ranges(raw_places: DataFrame) -> DataFrame:
    out = raw_places
    for d in WEEKDAYS:
        out = with_hours_range(out, f"hours_{d}", d)
    return out


def opening_hours(raw_places: DataFrame) -> DataFrame:
    """First weekday whose range parses with open < close; otherwise 09:00:00-17:00:00."""
    days = _with_day_ranges(raw_places.select("seq", *[f"hours_{d}" for d in WEEKDAYS]))
    good = [F.when(F.col(f"{d}_open") < F.col(f"{d}_close"),
                   F.struct(F.col(f"{d}_open").alias("o"), F.col(f"{d}_close").alias("c")))
            for d in WEEKDAYS]
    first = days.select("seq", F.coalesce(*good).alias("_first"))
    return first.select(
        "seq",
        F.coalesce(seconds_to_hms(F.col("_first.o")), F.lit(DEFAULT_OPEN)).alias("opening_time"),
        F.coalesce(seconds_to_hms(F.col("_first.c")), F.lit(DEFAULT_CLOSE)).alias("closing_time"),
    )


def weekly_hours(raw_places: DataFrame) -> DataFrame:
    """Per weekday open and close as HH:mm; overnight and equal ranges kept; both null on failure."""
    days = _with_day_ranges(raw_places.select("seq", *[f"hours_{d}" for d in WEEKDAYS]))
    cols = [F.col("seq")]
    for d in WEEKDAYS:
        both = F.col(f"{d}_open").isNotNull() & F.col(f"{d}_close").isNotNull()
        cols.append(F.when(both, seconds_to_hm(F.col(f"{d}_open"))).alias(f"{d}_open"))
        cols.append(F.when(both, seconds_to_hm(F.col(f"{d}_close"))).alias(f"{d}_close"))
    return days.select(*cols)


def place_categories(raw_reviews: DataFrame) -> DataFrame:
    """Sorted distinct review tags per cleaned place id (blank ids skipped).

    Tags are deduplicated per (place, tag) before the shuffle, so a place holding
    a large share of reviews ships at most one row per distinct tag per task.
    """
    tags = raw_reviews.where(F.col("categories") != "").select(
        clean_id(F.col("gPlusPlaceId")).alias("source_id"),
        F.explode(split_tags(F.col("categories"))).alias("tag"),
    ).where(F.col("source_id") != "")
    return (
        tags.distinct()
        .groupBy("source_id")
        .agg(F.array_sort(F.collect_list("tag")).alias("categories"))
    )


def prioritize_places(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Places with review categories first (priority 0), file order within each group."""
    j = clean.join(categories.withColumnRenamed("categories", "_cats"), "source_id", "left")
    j = j.withColumn("categories", F.coalesce(F.col("_cats"), F.array().cast("array<string>"))).drop("_cats")
    j = j.withColumn("priority", F.when(F.size("categories") > 0, 0).otherwise(1))
    return dense_number(j, ["priority", "seq"], F.struct(F.col("priority"), seq_bucket("seq")), name="position")


def listing_tags(raw_listings: DataFrame) -> DataFrame:
    """seq and up to ten case-insensitively distinct tags from the four tag columns."""
    pieces = F.concat(*[tag_pieces(F.col(c)) for c in ("top_tags", "cuisines", "meals", "features")])
    return raw_listings.select("seq", F.slice(dedupe_ignore_case(pieces), 1, LISTING_CATEGORY_CAP).alias("categories"))


def clean_listings(raw_listings: DataFrame) -> DataFrame:
    """Listings with a name and two finite coordinates."""
    cleaned = raw_listings.select(
        "seq",
        clean_text(F.col("restaurant_name")).alias("_full"),
        parse_finite_double(F.col("latitude")).alias("latitude"),
        parse_finite_double(F.col("longitude")).alias("longitude"),
        clean_text(F.col("address"), 100).alias("address"),
        F.when(F.lower(clean_text(F.col("claimed"))) == "claimed", 1).otherwise(0).alias("sponsor_tier"),
    )
    cleaned = cleaned.where((F.col("_full") != "") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return cleaned.withColumn("name", F.substring("_full", 1, 100)).drop("_full")


CATALOG_COLUMNS = [
    "position", "id", "name", "latitude", "longitude", "address", "opening_time", "closing_time",
    "media_url", "max_slots", "owner_id", "owner_name", "sponsor_tier", "categories",
]


def merge_catalog(raw_places: DataFrame, raw_reviews: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Union of prioritised places and listings; first candidate per name key survives.

    Columns: CATALOG_COLUMNS plus source_id (the place id, '' for listings).
    """
    clean = clean_places(raw_places)
    prio = prioritize_places(clean, place_categories(raw_reviews))
    hours = opening_hours(raw_places)
    places = prio.join(hours, "seq").select(
        F.lit(0).alias("src"),
        F.col("position").alias("ord"),
        "name", "name_key", "source_id", "latitude", "longitude", "address",
        "opening_time", "closing_time",
        F.lit(PLACE_MAX_SLOTS).alias("max_slots"),
        F.lit(0).alias("sponsor_tier"),
        "categories",
    )
    listings = (
        clean_listings(raw_listings)
        .join(listing_tags(raw_listings), "seq")
        .select(
            F.lit(1).alias("src"),
            F.col("seq").alias("ord"),
            "name",
            name_key(F.col("name")).alias("name_key"),
            F.lit("").alias("source_id"),
            "latitude", "longitude", "address",
            F.lit(DEFAULT_OPEN).alias("opening_time"),
            F.lit(DEFAULT_CLOSE).alias("closing_time"),
            F.lit(LISTING_MAX_SLOTS).alias("max_slots"),
            "sponsor_tier",
            "categories",
        )
    )
    survivors = first_per_key(places.unionByName(listings), ["name_key"], ["src", "ord"])
    shared_dir(raw_places.sparkSession)
    # Survivors are numbered twice (position, then the counter of keyless rows);
    # a reliable checkpoint keeps both numberings from re-running the merge.
    survivors = survivors.withColumn("_key", source_key(F.col("source_id"))).checkpoint(eager=False)
    keyed = dense_number(survivors, ["src", "ord"], F.struct(F.col("src"), seq_bucket("ord")), name="position")
    keyless = dense_number(
        survivors.where(F.col("_key").isNull()).select("src", "ord"), ["src", "ord"],
        F.struct(F.col("src"), seq_bucket("ord")), name="_counter")
    out = keyed.join(keyless, ["src", "ord"], "left").withColumn("id", F.coalesce("_key", "_counter"))
    return out.select(
        "position", "id", "name", "latitude", "longitude", "address", "opening_time", "closing_time",
        F.lit("").alias("media_url"),
        F.col("max_slots").cast("int").alias("max_slots"),
        F.lit(SEED_OWNER_ID).cast("long").alias("owner_id"),
        F.lit(SEED_OWNER_NAME).alias("owner_name"),
        F.col("sponsor_tier").cast("int").alias("sponsor_tier"),
        "categories",
        "source_id",
    )


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """Ordered category rows of the seeded catalog with dense ids (by position, list index)."""
    rows = catalog.select("position", F.col("id").alias("restaurant_id"), F.posexplode("categories").alias("pos", "category"))
    rows = dense_number(rows, ["position", "pos"], seq_bucket("position"), name="id")
    return rows.select("id", "restaurant_id", "category")


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def exact_name_places(raw_places: DataFrame) -> DataFrame:
    """Simpler cleaner: non-empty name and coordinates, first row per exact name, constant defaults."""
    p = raw_places.where(_nonempty("name") & _nonempty("latitude") & _nonempty("longitude"))
    parts = F.filter(F.array("address_line1", "address_line2", "address_line3"), lambda x: x.isNotNull() & (x != ""))
    p = p.select("seq", "name", "latitude", "longitude", F.array_join(parts, ", ").alias("address"))
    p = first_per_key(p, ["name"], ["seq"])
    return p.select(
        "seq", "name", "latitude", "longitude", "address",
        F.lit(None).cast("string").alias("media_url"),
        F.lit(PLACE_MAX_SLOTS).cast("int").alias("max_slots"),
        F.lit(SEED_OWNER_ID).cast("long").alias("owner_id"),
        F.lit(SEED_OWNER_NAME).alias("owner_name"),
        F.lit(0).cast("int").alias("sponsor_tier"),
    )


# ---------------------------------------------------------------- reviews

_MIN_EPOCH = -62135596800   # 0001-01-01 00:00:00
_MAX_EPOCH = 253402300799   # 9999-12-31 23:59:59


def clean_reviews(raw_reviews: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Rating 1..5 (default 3 before clamping), comment with default, epoch to timestamp."""
    # Each number is parsed in a step of its own, as the conditions below name it several times.
    parsed = raw_reviews.withColumns({"_rating": parse_finite_double(F.col("rating")), "_time": parse_finite_double(F.col("unixReviewTime"))})
    r, t = F.col("_rating"), F.col("_time")
    rating = F.when(r.isNull(), F.lit(3)).otherwise(F.least(F.greatest(r, F.lit(1.0)), F.lit(5.0)).cast("int"))
    comment = clean_text(F.col("reviewText"), 100)
    comment = F.when(comment == "", F.lit("No comment")).otherwise(comment)
    t_ok = t.isNotNull() & (t >= _MIN_EPOCH) & (t < _MAX_EPOCH + 1)
    created = F.when(t_ok, epoch_seconds_to_ntz(F.when(t_ok, t).cast("long")))
    created = F.coalesce(created, ntz_literal(as_of))
    return parsed.select("seq", rating.cast("int").alias("rating"), comment.alias("comment"), created.alias("created_at"))


def resolve_reviews(
    raw_reviews: DataFrame, users: DataFrame, catalog: DataFrame, as_of: _dt.datetime, orphans: str = "fallback"
) -> DataFrame:
    """Attach catalog and user keys to cleaned reviews.

    ``orphans='fallback'`` gives an unmatched id the dimension row at position
    (n - 1) mod count, where n is the review's rank by seq; ``'drop'`` removes it.
    Both fallbacks are equi-joins on a computed ordinal, never a scan of a list.
    """
    if orphans not in ("fallback", "drop"):
        raise ValueError("orphans must be 'fallback' or 'drop'")
    cleaned = clean_reviews(raw_reviews, as_of)
    ids = raw_reviews.select(
        "seq",
        clean_id(F.col("gPlusPlaceId")).alias("_place_src"),
        clean_id(F.col("gPlusUserId")).alias("_user_src"),
    )
    place_ids = catalog.where(F.col("source_id") != "").select(
        F.col("source_id").alias("_place_src"), F.col("id").alias("_rid")).distinct()
    user_ids = user_crosswalk(users).select(F.col("source_id").alias("_user_src"), F.col("user_id").alias("_uid"))
    if orphans == "fallback":
        # Numbered before the joins, which keep each row once: numbering reads its input twice.
        ids = dense_number(ids, ["seq"], seq_bucket("seq"), name="_n")
    r = ids.join(place_ids, "_place_src", "left").join(user_ids, "_user_src", "left")
    if orphans == "drop":
        r = r.where(F.col("_rid").isNotNull() & F.col("_uid").isNotNull()).select(
            "seq", F.col("_rid").alias("restaurant_id"), F.col("_uid").alias("user_id"))
    else:
        n_cat = catalog.select(F.count(F.lit(1))).scalar()
        n_usr = users.select(F.count(F.lit(1))).scalar()
        r = r.withColumn("_cpos", F.when(n_cat > 0, F.pmod(F.col("_n") - 1, F.greatest(n_cat, F.lit(1))) + 1))
        r = r.withColumn("_upos", F.when(n_usr > 0, F.pmod(F.col("_n") - 1, F.greatest(n_usr, F.lit(1))) + 1))
        cat_pos = catalog.select(F.col("position").alias("_cpos"), F.col("id").alias("_rid_fb"))
        usr_pos = users.select(F.col("n").alias("_upos"), F.col("user_id").alias("_uid_fb"))
        r = r.join(cat_pos, "_cpos", "left").join(usr_pos, "_upos", "left")
        r = r.select(
            "seq",
            F.coalesce("_rid", "_rid_fb").alias("restaurant_id"),
            F.coalesce("_uid", "_uid_fb").alias("user_id"),
        ).where(F.col("restaurant_id").isNotNull() & F.col("user_id").isNotNull())
    return r.join(cleaned, "seq").select("seq", "restaurant_id", "user_id", "rating", "comment", "created_at")


def first_reviews(resolved: DataFrame) -> DataFrame:
    """First review per (restaurant, user) by seq."""
    return first_per_key(resolved, ["restaurant_id", "user_id"], ["seq"])


def seed_review_table(first: DataFrame) -> DataFrame:
    """The first reviews numbered densely by seq. ``first`` is read twice, so it should be stored."""
    numbered = dense_number(first, ["seq"], seq_bucket("seq"), name="review_id")
    return numbered.select("review_id", "restaurant_id", "user_id", "comment", "rating", "created_at", "seq")


def demo_bookings(spark, users: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """n demonstration bookings placed on users and restaurants by modular position."""
    n_usr = users.select(F.count(F.lit(1))).scalar()
    n_cat = catalog.select(F.count(F.lit(1))).scalar()
    i = F.col("id") - 1
    rows = spark.range(1, n + 1).select(
        F.col("id").cast("long").alias("id"),
        (F.pmod(i, F.greatest(n_usr, F.lit(1))) + 1).alias("_upos"),
        (F.pmod(i * 7, F.greatest(n_cat, F.lit(1))) + 1).alias("_cpos"),
        i.alias("_i"),
    ).where((n_usr > 0) & (n_cat > 0))
    day0 = ntz_literal(_dt.datetime(2026, 4, 1))
    start = F.timestamp_add("DAY", F.pmod(F.col("_i"), F.lit(120)), day0)
    start = F.timestamp_add("HOUR", F.lit(11) + F.pmod(F.col("_i"), F.lit(10)), start)
    start = F.timestamp_add("MINUTE", F.when(F.pmod(F.col("_i"), F.lit(2)) == 1, 30).otherwise(0), start)
    out = (
        rows.join(users.select(F.col("n").alias("_upos"), "user_id"), "_upos")
        .join(catalog.select(F.col("position").alias("_cpos"), F.col("id").alias("restaurant_id")), "_cpos")
        .withColumn("time_start", start)
    )
    return out.select(
        "id", "user_id", "restaurant_id", "time_start",
        F.timestamp_add("MINUTE", F.lit(90), F.col("time_start")).alias("time_end"),
        (F.lit(1) + F.pmod(F.col("_i"), F.lit(4))).cast("int").alias("people_count"),
    )


def welcome_outbox(users: DataFrame) -> DataFrame:
    """One welcome message per new user; empty username, then empty e-mail, is rejected."""
    status = (F.when(F.col("username") == "", "invalid_username")
              .when(F.coalesce(F.col("email"), F.lit("")) == "", "invalid_email")
              .otherwise("ok"))
    ok = status == "ok"
    return users.select(
        "seq", "user_id", F.col("email").alias("recipient"), status.alias("status"),
        F.when(ok, F.lit("Welcome to the table")).alias("subject"),
        F.when(ok, F.concat(F.lit("Hello "), F.col("username"),
                            F.lit(", your account is ready. Find a restaurant and book a table."))).alias("body"),
    )


def distinct_reviewers(raw_reviews: DataFrame) -> DataFrame:
    """Distinct reviewers per source place, counted exactly in two aggregations.

    (place, user) pairs are deduplicated first, keyed on both ids, so a place
    holding a large share of the reviews is spread over many reducers; the count
    per place then combines map-side. Spark's HyperLogLog++ keeps no sparse
    registers, so small places would suffer register collisions, and its
    per-group register array outweighs the distinct pairs here.
    """
    r = raw_reviews.select(
        clean_id(F.col("gPlusPlaceId")).alias("source_id"), clean_id(F.col("gPlusUserId")).alias("user")
    ).where((F.col("source_id") != "") & (F.col("user") != ""))
    pairs = r.select("source_id", "user").distinct()
    return pairs.groupBy("source_id").agg(F.count(F.lit(1)).cast("double").alias("reviewers"))
