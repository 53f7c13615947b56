"""Restaurant catalog rules: details, lookups, owner writes and table constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.text import strip_ws
from forkline.functions.times import parse_hms, seconds_to_hms
from forkline.operators.ordering import dense_number, seq_bucket
from forkline.operators.reviews import rating_stats
from forkline.operators.search import ordered_categories

RESTAURANT_COLUMNS = [
    "id", "name", "latitude", "longitude", "address", "opening_time", "closing_time", "media_url",
    "max_slots", "owner_id", "owner_name", "sponsor_tier",
]


def details(ids: DataFrame, restaurants: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Full details per requested id, or status invalid (id <= 0) / not_found.

    Categories and reviews are reduced to the requested ids before they are
    grouped, so the work follows the request, not the size of the tables.
    """
    wanted = ids.select(F.col("id").alias("restaurant_id")).distinct()
    cats = ordered_categories(categories.join(wanted, "restaurant_id", "left_semi"))
    stats = rating_stats(reviews.join(wanted, "restaurant_id", "left_semi"))
    r = restaurants.join(cats, restaurants["id"] == cats["restaurant_id"], "left").drop("restaurant_id")
    r = r.join(stats, r["id"] == stats["restaurant_id"], "left").drop("restaurant_id").withColumn("_found", F.lit(True))
    j = ids.join(r, "id", "left")
    status = F.when(F.col("id") <= 0, "invalid").when(F.col("_found").isNull(), "not_found").otherwise("ok")
    ok = status == "ok"
    cols = [F.col("id"), status.alias("status")]
    for c in RESTAURANT_COLUMNS[1:]:
        v = F.col(c)
        if c == "media_url":
            v = F.when(F.col(c) != "", F.col(c))
        cols.append(F.when(ok, v).alias(c))
    cols += [
        F.when(ok, F.coalesce("categories", F.array().cast("array<string>"))).alias("categories"),
        F.when(ok, F.coalesce("average_rating", F.lit(0).cast("decimal(3,2)"))).alias("average_rating"),
        F.when(ok, F.coalesce("review_count", F.lit(0))).cast("int").alias("review_count"),
    ]
    return j.select(*cols)


COMPARE_FIELDS = ["id", "name", "latitude", "longitude", "address", "categories", "average_rating", "review_count"]


def compare(id1: Column, id2: Column, restaurants: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Two restaurants' details side by side; nothing is computed between them."""
    spark = restaurants.sparkSession
    pair = spark.range(1).select(id1.cast("long").alias("id1"), id2.cast("long").alias("id2"))
    ids = pair.select(F.col("id1").alias("id")).unionByName(pair.select(F.col("id2").alias("id"))).distinct()
    d = details(ids, restaurants, categories, reviews).select("id", "status", F.struct(*COMPARE_FIELDS).alias("s"))
    a = d.select(F.col("id").alias("id1"), F.col("status").alias("st1"), F.col("s").alias("left"))
    b = d.select(F.col("id").alias("id2"), F.col("status").alias("st2"), F.col("s").alias("right"))
    j = pair.join(a, "id1", "left").join(b, "id2", "left")
    status = (F.when((F.col("id1") <= 0) | (F.col("id2") <= 0) | (F.col("id1") == F.col("id2")), "invalid")
              .when((F.col("st1") != "ok") | (F.col("st2") != "ok"), "not_found").otherwise("ok"))
    return j.select(status.alias("status"), F.when(status == "ok", F.col("left")).alias("left"),
                    F.when(status == "ok", F.col("right")).alias("right"))


def lookup_by_name(names: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Smallest id whose lowercased stored name equals the lowercased, stripped requested name."""
    keyed = restaurants.groupBy(F.lower("name").alias("_k")).agg(F.min("id").alias("id"))
    req = names.withColumn("_k", F.lower(strip_ws(F.col("name"))))
    return req.join(keyed, "_k", "left").select("name", "id")


def known_flags(rows: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Adds ``known``: whether the row's restaurant_id is a restaurant id."""
    ids = restaurants.select(F.col("id").alias("restaurant_id")).distinct().withColumn("known", F.lit(True))
    return rows.join(ids, "restaurant_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


# ---------------------------------------------------------------- owner requests

def _round_up_hour(sec: Column) -> Column:
    return F.ceil(sec / F.lit(3600)).cast("int") * 3600


def validate_creates(creates: DataFrame) -> DataFrame:
    """status/reason of create requests, plus rounded opening and closing times for ok rows."""
    lat, lon = F.col("latitude"), F.col("longitude")
    o = parse_hms(F.col("opening_time"))
    c = parse_hms(F.col("closing_time"))
    df = creates.withColumn("_o", o).withColumn("_c", c)
    ro, rc = _round_up_hour(F.col("_o")), _round_up_hour(F.col("_c"))
    norm = F.transform(F.col("categories"), lambda x: F.lower(strip_ws(x)))
    dup = F.coalesce(F.size(F.array_distinct(norm)) < F.size(F.col("categories")), F.lit(False))
    reason = (
        F.when(lat.isNull() | (lat < -90) | (lat > 90), "latitude")
        .when(lon.isNull() | (lon < -180) | (lon > 180), "longitude")
        .when(F.col("_o").isNull(), "opening_time")
        .when(F.col("_c").isNull(), "closing_time")
        .when(ro >= rc, "time_order")
        .when(dup, "categories")
        .when(F.col("owner_id").isNull() | (F.col("owner_id") <= 0), "owner")
        .when(F.coalesce(strip_ws(F.col("name")), F.lit("")) == "", "name")
        .when(F.col("max_slots").isNull() | (F.col("max_slots") < 0), "max_slots")
    )
    ok = reason.isNull()
    return df.withColumn("reason", reason).withColumn("status", F.when(ok, "ok").otherwise("invalid")).select(
        "*",
        F.when(ok, seconds_to_hms(ro % 86400)).alias("_open_txt"),
        F.when(ok, seconds_to_hms(rc % 86400)).alias("_close_txt"),
    ).drop("_o", "_c")


def authorize(requests: DataFrame, restaurants: DataFrame, categories: DataFrame) -> DataFrame:
    """not_found / forbidden / ok per update or sponsor request, with the restaurant's categories."""
    owners = restaurants.select(F.col("id").alias("restaurant_id"), F.col("owner_id").alias("_owner"))
    cats = ordered_categories(categories).withColumnRenamed("categories", "_cats")
    j = requests.join(owners, "restaurant_id", "left").join(cats, "restaurant_id", "left")
    status = (F.when(F.col("restaurant_id").isNull() | F.col("_owner").isNull(), "not_found")
              .when(F.col("user_id") != F.col("_owner"), "forbidden").otherwise("ok"))
    j = j.withColumn("auth", status)
    cats_ok = F.when(F.col("auth") == "ok", F.coalesce("_cats", F.array().cast("array<string>")))
    return j.withColumn("auth_categories", cats_ok).drop(
        "_owner", "_cats")


def _create_claims(restaurants: DataFrame, requests: DataFrame) -> DataFrame:
    """Validated creates; ``_cand`` marks those whose name ``_lname`` is free in the catalog."""
    creates = validate_creates(requests.where(F.col("kind") == "create"))
    taken = restaurants.select(F.lower("name").alias("_lname")).distinct().withColumn("_taken", F.lit(True))
    c = creates.withColumn("_lname", F.lower("name")).join(taken, "_lname", "left")
    return c.withColumn("_cand", (F.col("status") == "ok") & F.col("_taken").isNull())


def _first_claims(claims: DataFrame) -> DataFrame:
    """The lowest ``seq`` that claims each free name, as ``_rival``."""
    return claims.where("_cand").groupBy("_lname").agg(F.min("seq").alias("_rival"))


def create_restaurants(
    restaurants: DataFrame, categories: DataFrame, requests: DataFrame, with_renames: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Creates in seq order; returns (outcomes, new restaurants, new category rows).

    ``with_renames`` also refuses names that an earlier update in ``requests`` takes.
    """
    c = _create_claims(restaurants, requests).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_lname", "_cand").orderBy("seq")))
    if with_renames:
        c = c.join(_first_claims(_rename_claims(restaurants, requests, categories)), "_lname", "left")
        c = c.withColumn("_rn", F.when(F.col("_rival") < F.col("seq"), 0).otherwise(F.col("_rn")))
    c = c.withColumn("status", F.when(F.col("status") == "invalid", "invalid")
                     .when(F.col("_cand") & (F.col("_rn") == 1), "ok").otherwise("already_exists"))
    max_id = restaurants.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    oks = dense_number(c.where(F.col("status") == "ok").select("request_id", "seq"), ["seq"], seq_bucket("seq"), name="_rank")
    c = c.join(oks.select("request_id", "_rank"), "request_id", "left").withColumn("id", F.col("_rank") + max_id)
    ok = F.col("status") == "ok"
    outcomes = c.select("request_id", "status", "id", F.when(ok, F.col("name")).alias("name"),
                        F.col("_open_txt").alias("opening_time"), F.col("_close_txt").alias("closing_time"))
    inserted = c.where(ok).select(
        "id", "name", "latitude", "longitude", "address",
        F.col("_open_txt").alias("opening_time"), F.col("_close_txt").alias("closing_time"),
        "media_url", F.col("max_slots").cast("int"), "owner_id", "owner_name", F.lit(0).cast("int").alias("sponsor_tier"),
    )
    new_restaurants = restaurants.select(*RESTAURANT_COLUMNS).unionByName(inserted)
    listed = F.coalesce("categories", F.array().cast("array<string>"))
    new_cats = c.where(ok).select("id", "seq", F.posexplode(listed).alias("pos", "category"))
    new_cats = new_cats.withColumn("category", strip_ws(F.col("category"))).where(F.col("category") != "")
    max_cat = categories.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_cats = dense_number(new_cats, ["seq", "pos"], seq_bucket("seq"), name="_cid")
    appended = new_cats.select((F.col("_cid") + max_cat).alias("id"), F.col("id").alias("restaurant_id"), "category")
    return outcomes, new_restaurants, categories.select("id", "restaurant_id", "category").unionByName(appended)


_TEXT_PATCH = ["name", "address", "opening_time", "closing_time"]
_NUM_PATCH = ["latitude", "longitude", "max_slots"]


def _rename_claims(restaurants: DataFrame, requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Authorized updates; ``_cand`` marks those that give a restaurant a name ``_lname`` no other one has."""
    ups = authorize(requests.where(F.col("kind") == "update"), restaurants, categories)
    pre = (F.when(F.col("auth") != "ok", F.col("auth"))
           .when(F.col("max_slots") < 0, "invalid"))
    u = ups.withColumn("_pre", pre).withColumn("_lname", F.when(F.coalesce(F.col("name"), F.lit("")) != "", F.lower("name")))
    names = restaurants.groupBy(F.lower("name").alias("_lname")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_holder"))
    u = u.join(names, "_lname", "left")
    clash_start = F.col("_n").isNotNull() & ((F.col("_n") > 1) | (F.col("_holder") != F.col("restaurant_id")))
    u = u.withColumn("_clash0", F.coalesce(clash_start, F.lit(False)))
    return u.withColumn("_cand", F.col("_pre").isNull() & F.col("_lname").isNotNull() & ~F.col("_clash0"))


def patch_restaurants(
    restaurants: DataFrame, requests: DataFrame, categories: DataFrame, with_creates: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Owner-only partial updates in seq order; returns (outcomes with request columns, new restaurants).

    ``with_creates`` also refuses names that an earlier create in ``requests`` takes.
    """
    u = _rename_claims(restaurants, requests, categories)
    winners = u.where("_cand").groupBy("_lname").agg(F.min_by("restaurant_id", "seq").alias("_winner"), F.min("seq").alias("_first"))
    if with_creates:
        winners = winners.join(_first_claims(_create_claims(restaurants, requests)), "_lname", "left")
        winners = winners.withColumn("_winner", F.when(F.col("_rival") < F.col("_first"), -1).otherwise(F.col("_winner")))
    winners = winners.select("_lname", "_winner")
    u = u.join(winners, "_lname", "left")
    status = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(F.col("_lname").isNotNull()
                    & (F.col("_clash0") | (F.col("_winner") != F.col("restaurant_id"))), "already_exists")
              .otherwise("ok"))
    u = u.withColumn("status", status)
    ok = u.where(F.col("status") == "ok")
    aggs = []
    for c in _TEXT_PATCH:
        aggs.append(F.max_by(c, F.when(F.coalesce(F.col(c), F.lit("")) != "", F.col("seq"))).alias(f"_p_{c}"))
    for c in _NUM_PATCH:
        aggs.append(F.max_by(c, F.when(F.coalesce(F.col(c) != 0, F.lit(False)), F.col("seq"))).alias(f"_p_{c}"))
    patch = ok.groupBy("restaurant_id").agg(*aggs).withColumnRenamed("restaurant_id", "id")
    new = restaurants.join(patch, "id", "left")
    cols = []
    for c in RESTAURANT_COLUMNS:
        if c in _TEXT_PATCH or c in _NUM_PATCH:
            cols.append(F.coalesce(F.col(f"_p_{c}"), F.col(c)).cast(restaurants.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return u, new.select(*cols)


def replace_categories(categories: DataFrame, ok_updates: DataFrame) -> DataFrame:
    """Latest ok update with a non-empty list replaces a restaurant's categories (position, category)."""
    lists = ok_updates.where(F.col("categories").isNotNull() & (F.size("categories") > 0))
    latest = lists.groupBy("restaurant_id").agg(F.max_by("categories", "seq").alias("_list"))
    replaced = latest.select("restaurant_id", F.posexplode("_list").alias("pos", "category"))
    replaced = replaced.withColumn("category", strip_ws(F.col("category"))).where(F.col("category") != "")
    replaced = replaced.withColumn("position", F.row_number().over(Window.partitionBy("restaurant_id").orderBy("pos")))
    kept = categories.join(latest.select("restaurant_id"), "restaurant_id", "left_anti")
    kept = kept.withColumn("position", F.row_number().over(Window.partitionBy("restaurant_id").orderBy("id")))
    return kept.select("restaurant_id", F.col("position").cast("int"), "category").unionByName(
        replaced.select("restaurant_id", F.col("position").cast("int"), "category"))


def apply_category_replacements(categories: DataFrame, ok_updates: DataFrame) -> DataFrame:
    """New category table: rows of replaced restaurants give way to their new list.

    Kept rows keep their ids; new rows get ids after the current maximum, in
    (request seq, list position) order.
    """
    lists = ok_updates.where(F.col("categories").isNotNull() & (F.size("categories") > 0))
    latest = lists.groupBy("restaurant_id").agg(F.max_by(F.struct("seq", "categories"), "seq").alias("_l"))
    rows = latest.select("restaurant_id", F.col("_l.seq").alias("seq"), F.posexplode("_l.categories").alias("pos", "category"))
    rows = rows.withColumn("category", strip_ws(F.col("category"))).where(F.col("category") != "")
    max_id = categories.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    rows = dense_number(rows, ["seq", "pos"], seq_bucket("seq"), name="_n")
    kept = categories.join(latest.select("restaurant_id"), "restaurant_id", "left_anti").select("id", "restaurant_id", "category")
    return kept.unionByName(rows.select((F.col("_n") + max_id).alias("id"), "restaurant_id", "category"))


# ---------------------------------------------------------------- constraints

def _rows(df: DataFrame, tbl: str, key: str, rule: str, pred: Column) -> DataFrame:
    return df.where(pred).select(F.lit(tbl).alias("tbl"), F.col(key).cast("long").alias("row_key"), F.lit(rule).alias("rule"))


def _dupes(df: DataFrame, tbl: str, key: str, cols: list[str]) -> DataFrame:
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    nn = F.lit(True)
    for c in cols:
        nn = nn & F.col(c).isNotNull()
    hit = df.where(nn).join(counts, cols, "left_semi")
    return hit.select(F.lit(tbl).alias("tbl"), F.col(key).cast("long").alias("row_key"),
                      F.lit("unique:" + ",".join(cols)).alias("rule"))


_HMS_STRICT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def constraint_violations(restaurants: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per (table, first-column key, broken rule)."""
    parts = []
    for c in RESTAURANT_COLUMNS:
        if c != "media_url":
            parts.append(_rows(restaurants, "restaurants", "id", f"not_null:{c}", F.col(c).isNull()))
    for c, n in (("name", 100), ("address", 100), ("owner_name", 100), ("media_url", 255)):
        parts.append(_rows(restaurants, "restaurants", "id", f"length:{c}", F.length(c) > n))
    parts.append(_rows(restaurants, "restaurants", "id", "check:max_slots", F.col("max_slots") < 0))
    parts.append(_rows(restaurants, "restaurants", "id", "check:sponsor_tier", F.col("sponsor_tier") < 0))
    for c in ("opening_time", "closing_time"):
        parts.append(_rows(restaurants, "restaurants", "id", f"format:{c}", F.col(c).isNotNull() & ~F.col(c).rlike(_HMS_STRICT)))
    parts.append(_dupes(restaurants, "restaurants", "id", ["id"]))
    parts.append(_dupes(restaurants, "restaurants", "id", ["name"]))
    for c in ("id", "restaurant_id", "category"):
        parts.append(_rows(categories, "restaurant_categories", "id", f"not_null:{c}", F.col(c).isNull()))
    parts.append(_dupes(categories, "restaurant_categories", "id", ["id"]))
    fk = categories.where(F.col("restaurant_id").isNotNull()).join(
        restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_anti")
    parts.append(fk.select(F.lit("restaurant_categories").alias("tbl"), F.col("id").cast("long").alias("row_key"),
                           F.lit("fk:restaurant_id").alias("rule")))
    for c in ("review_id", "restaurant_id", "user_id", "comment", "rating", "created_at"):
        parts.append(_rows(reviews, "reviews", "review_id", f"not_null:{c}", F.col(c).isNull()))
    parts.append(_rows(reviews, "reviews", "review_id", "length:comment", F.length("comment") > 100))
    parts.append(_rows(reviews, "reviews", "review_id", "check:rating", (F.col("rating") < 1) | (F.col("rating") > 5)))
    parts.append(_dupes(reviews, "reviews", "review_id", ["review_id"]))
    parts.append(_dupes(reviews, "reviews", "review_id", ["restaurant_id", "user_id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
