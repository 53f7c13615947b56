"""Reviews: rating statistics, review pages and the review write rules.

Write requests are decided as a whole log in ``seq`` order. Independent checks
are column expressions; only decisions that depend on earlier outcomes of the
same (restaurant, user) pair run as an ordered per-pair fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from forkline.functions.numbers import mean_hundredths
from forkline.functions.text import strip_ws
from forkline.operators.ordering import dense_number, opt_int, ordered_fold, seq_bucket
from forkline.session import shared_dir

DEFAULT_REVIEW_PAGE = 10
MAX_REVIEW_PAGE = 100
MAX_COMMENT_BYTES = 100

STATS_SCHEMA = "restaurant_id bigint, average_rating decimal(3,2), review_count int"


def rating_stats(reviews: DataFrame) -> DataFrame:
    """Exact mean rating (half away from zero, 2 decimals) and count per reviewed restaurant.

    sum and count combine map-side, so a restaurant holding a large share of the
    reviews costs one partial row per task.
    """
    agg = reviews.groupBy("restaurant_id").agg(F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_c"))
    return agg.select(
        "restaurant_id",
        mean_hundredths(F.col("_s"), F.col("_c")).alias("average_rating"),
        F.col("_c").cast("int").alias("review_count"),
    )


def monthly_activity(reviews: DataFrame) -> DataFrame:
    """Per restaurant and calendar month of creation: reviews, exact mean rating, distinct reviewers.

    Reviewers are counted exactly in two aggregations: (restaurant, month,
    user) first, keyed on the user too, so a busy restaurant spreads over many
    reducers; both steps combine map-side.
    """
    r = reviews.select("restaurant_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "user_id", "rating")
    per_user = r.groupBy("restaurant_id", "month", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    g = per_user.groupBy("restaurant_id", "month").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.count(F.lit(1)).alias("_users"))
    return g.select("restaurant_id", "month", F.col("_n").cast("long").alias("reviews"),
                    mean_hundredths(F.col("_s"), F.col("_n")).alias("average_rating"),
                    F.col("_users").cast("long").alias("reviewers"))


def review_page(reviews: DataFrame, restaurants: DataFrame, restaurant_id: int, page: int, page_size: int) -> DataFrame:
    """One page of a restaurant's reviews, newest first (ties: higher review_id first)."""
    page = 1 if page == 0 else page
    page_size = DEFAULT_REVIEW_PAGE if page_size == 0 else page_size
    own = reviews.where(F.col("restaurant_id") == F.lit(restaurant_id))
    known = restaurants.where(F.col("id") == F.lit(restaurant_id)).select(F.col("id").alias("restaurant_id"))
    own = own.join(known, "restaurant_id", "left_semi")
    if page < 0 or page_size < 0 or page_size > MAX_REVIEW_PAGE:
        own = own.where(F.lit(False))
        page, page_size = 1, 1
    order = [F.col("created_at").desc(), F.col("review_id").desc()]
    offset = (page - 1) * page_size
    top = own.orderBy(*order).offset(offset).limit(page_size) if offset else own.orderBy(*order).limit(page_size)
    ranked = top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))
    return ranked.select("rank", "review_id", "user_id", "rating", "comment", "created_at")


def page_totals(restaurants: DataFrame, stats: DataFrame, page_size: int) -> DataFrame:
    """Review totals and page counts per restaurant for a page size (0 means 10)."""
    page_size = DEFAULT_REVIEW_PAGE if page_size == 0 else page_size
    if not 1 <= page_size <= MAX_REVIEW_PAGE:
        raise ValueError("page_size must be 1..100")
    j = restaurants.select(F.col("id").alias("restaurant_id")).join(stats, "restaurant_id", "left")
    total = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    return j.select("restaurant_id", total.alias("total"),
                    F.ceil(total / F.lit(page_size)).cast("long").alias("pages"))


# ---------------------------------------------------------------- validation

def _rating_bad(c: Column) -> Column:
    return (c < 1) | (c > 5)


def validate_review_requests(requests: DataFrame) -> DataFrame:
    """Adds status ('ok'/'invalid') and reason by kind, in the service's order of checks."""
    kind, rating, comment = F.col("kind"), F.col("rating"), F.col("comment")
    empty = F.coalesce(strip_ws(comment), F.lit("")) == ""
    long_ = F.octet_length(comment) > MAX_COMMENT_BYTES
    bad_user = F.coalesce(F.col("user_id") <= 0, F.lit(True))
    bad_review_id = F.col("review_id").isNull() | (F.col("review_id") <= 0)
    create = (
        F.when(rating.isNull() | _rating_bad(rating), "rating")
        .when(empty, "comment_empty")
        .when(long_, "comment_long")
        .when(F.coalesce(F.col("restaurant_id") <= 0, F.lit(True)) | bad_user, "ids")
    )
    update = (
        F.when(rating.isNotNull() & _rating_bad(rating), "rating")
        .when(comment.isNotNull() & empty, "comment_empty")
        .when(comment.isNotNull() & long_, "comment_long")
        .when(bad_review_id | bad_user, "ids")
    )
    delete = F.when(bad_review_id | bad_user, "ids")
    reason = F.when(kind == "create", create).when(kind == "update", update).when(kind == "delete", delete)
    return requests.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("invalid"))


# ---------------------------------------------------------------- independent write jobs

def create_reviews(reviews: DataFrame, requests: DataFrame, restaurants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Creates in seq order against the current table; returns (outcomes, new review table)."""
    creates = validate_review_requests(requests.where(F.col("kind") == "create"))
    known = restaurants.select(F.col("id").alias("restaurant_id")).distinct()
    pairs = reviews.select("restaurant_id", "user_id").distinct().withColumn("_exists", F.lit(True))
    c = creates.join(known.withColumn("_known", F.lit(True)), "restaurant_id", "left")
    c = c.join(pairs, ["restaurant_id", "user_id"], "left")
    cand = (F.col("status") == "ok") & F.col("_known").isNotNull() & F.col("_exists").isNull()
    first_in_pair = Window.partitionBy("restaurant_id", "user_id", cand).orderBy("seq")
    c = c.withColumn("_first", F.when(cand, F.row_number().over(first_in_pair) == 1))
    status = (F.when(F.col("status") == "invalid", "invalid")
              .when(F.col("_known").isNull(), "not_found")
              .when(F.col("_exists").isNotNull() | ~F.coalesce(F.col("_first"), F.lit(False)), "already_exists")
              .otherwise("ok"))
    c = c.withColumn("status", status)
    max_id = reviews.select(F.coalesce(F.max("review_id"), F.lit(0))).scalar()
    oks = dense_number(c.where(F.col("status") == "ok").select("request_id", "seq"), ["seq"], seq_bucket("seq"), name="_rank")
    c = c.join(oks.select("request_id", "_rank"), "request_id", "left").withColumn("review_id", F.col("_rank") + max_id)
    outcomes = c.select("request_id", "status", "review_id")
    inserted = c.where(F.col("status") == "ok").select(
        "review_id", "restaurant_id", "user_id", "comment", "rating", F.col("requested_at").alias("created_at"))
    return outcomes, reviews.select(*inserted.columns).unionByName(inserted)


def edit_reviews(reviews: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Author-only edits; the highest-seq ok request that sets a field wins it."""
    ups = validate_review_requests(requests.where(F.col("kind") == "update"))
    owners = reviews.select("review_id", "user_id").withColumn("_own", F.lit(True))
    u = ups.join(owners, ["review_id", "user_id"], "left")
    u = u.withColumn("status", F.when(F.col("status") == "invalid", "invalid")
                     .when(F.col("_own").isNull(), "forbidden").otherwise("ok"))
    outcomes = u.select("request_id", "review_id", "status")
    ok = u.where(F.col("status") == "ok")
    latest = ok.groupBy("review_id").agg(
        F.max_by("rating", F.when(F.col("rating").isNotNull(), F.col("seq"))).alias("_rating"),
        F.max_by("comment", F.when(F.col("comment").isNotNull(), F.col("seq"))).alias("_comment"),
    )
    new = reviews.join(latest, "review_id", "left").select(
        "review_id", "restaurant_id", "user_id",
        F.coalesce("_comment", "comment").alias("comment"),
        F.coalesce("_rating", "rating").alias("rating"),
        "created_at",
    )
    return outcomes, new


def delete_reviews(reviews: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Author-only deletes in seq order; a repeat or a non-author delete is forbidden."""
    dels = validate_review_requests(requests.where(F.col("kind") == "delete"))
    owners = reviews.select("review_id", "user_id").withColumn("_own", F.lit(True))
    d = dels.join(owners, ["review_id", "user_id"], "left")
    cand = (F.col("status") == "ok") & F.col("_own").isNotNull()
    d = d.withColumn("_cand", cand)
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy("review_id", "_cand").orderBy("seq")))
    d = d.withColumn("status", F.when(F.col("status") == "invalid", "invalid")
                     .when(F.col("_cand") & (F.col("_rn") == 1), "ok").otherwise("forbidden"))
    outcomes = d.select("request_id", "review_id", "status")
    gone = d.where(F.col("status") == "ok").select("review_id")
    return outcomes, reviews.join(gone, "review_id", "left_anti")


# ---------------------------------------------------------------- ordered write log

_FOLD_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("status", StringType()),
    StructField("review_id", LongType()),
    StructField("new_rating", IntegerType()),
    StructField("new_comment", StringType()),
    StructField("effect", StringType()),
])


class _PairState:
    __slots__ = ("live_id",)

    def __init__(self):
        self.live_id = None


def _pair_step(state: _PairState, row: dict) -> dict | None:
    """One request against the live review of its (restaurant, user) pair."""
    kind = row["kind"]
    if kind == "initial":
        state.live_id = int(row["review_id"])
        return None
    rid = int(row["request_id"])
    if kind == "create":
        if state.live_id is not None:
            return {"request_id": rid, "status": "already_exists", "review_id": None, "new_rating": None,
                    "new_comment": None, "effect": None}
        # A create carries the id it was given in the previous pass (or none yet).
        provisional = opt_int(row["review_id"])
        state.live_id = provisional if provisional is not None else -1
        return {"request_id": rid, "status": "ok", "review_id": None, "new_rating": opt_int(row["rating"]),
                "new_comment": row["comment"], "effect": "create"}
    target = int(row["review_id"])
    if state.live_id is None or state.live_id != target:
        return {"request_id": rid, "status": "forbidden", "review_id": None, "new_rating": None,
                "new_comment": None, "effect": None}
    if kind == "delete":
        state.live_id = None
        return {"request_id": rid, "status": "ok", "review_id": target, "new_rating": None, "new_comment": None,
                "effect": "delete"}
    return {"request_id": rid, "status": "ok", "review_id": target, "new_rating": opt_int(row["rating"]),
            "new_comment": row["comment"], "effect": "update"}


def decide_review_log(reviews: DataFrame, requests: DataFrame, restaurants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide creates, edits and deletes in seq order; returns (folded outcomes, fixed outcomes).

    Edits and deletes address reviews by id, so each request is routed to the
    (restaurant, user) pair of the review it names; a request from someone other
    than the author is forbidden outright. Per pair, an ordered fold keeps only
    whether a live review exists. New review ids are dense after the current
    maximum in seq order of accepted creates. Edits naming a review created in
    the same log are routed through the ids of the previous pass, and the fold
    is repeated until those ids no longer change (one pass when no request names
    a new id). Each pass settles at least the next create in seq order, so this ends. Folded rows carry seq, kind, restaurant_id, user_id, requested_at,
    review_id, new_rating, new_comment and effect ('create', 'update', 'delete'
    or null).
    """
    checked = validate_review_requests(requests)
    known = restaurants.select(F.col("id").alias("restaurant_id")).distinct().withColumn("_known", F.lit(True))
    authors = reviews.select("review_id", F.col("restaurant_id").alias("_r"), F.col("user_id").alias("_u"))
    max_id = reviews.select(F.coalesce(F.max("review_id"), F.lit(0))).scalar()

    creates = checked.where(F.col("kind") == "create").join(known, "restaurant_id", "left")
    create_fixed = creates.where((F.col("status") == "invalid") | F.col("_known").isNull()).select(
        "request_id", F.when(F.col("status") == "invalid", "invalid").otherwise("not_found").alias("status"))
    create_rows = creates.where((F.col("status") == "ok") & F.col("_known").isNotNull()).select(
        "request_id", "seq", "kind", "restaurant_id", "user_id", "rating", "comment")

    edits = checked.where(F.col("kind").isin("update", "delete")).join(authors, "review_id", "left")
    routed = (F.col("status") == "ok") & F.col("_u").isNotNull() & (F.col("_u") == F.col("user_id"))
    edit_events = edits.where(routed).select(
        "request_id", "seq", "kind", F.col("_r").alias("restaurant_id"), "user_id", "review_id", "rating", "comment")
    # Valid edits naming an id that no stored review has may name a review created in this log.
    pending = edits.where((F.col("status") == "ok") & F.col("_u").isNull()).select(
        "request_id", "seq", "kind", "user_id", "review_id", "rating", "comment")
    edit_fixed = edits.where(~routed & ~((F.col("status") == "ok") & F.col("_u").isNull())).select(
        "request_id", F.when(F.col("status") == "invalid", "invalid").otherwise("forbidden").alias("status"))

    initial = reviews.select(
        F.lit(None).cast("long").alias("request_id"), F.lit(-1).cast("long").alias("seq"), F.lit("initial").alias("kind"),
        "restaurant_id", "user_id", "review_id", F.lit(None).cast("int").alias("rating"),
        F.lit(None).cast("string").alias("comment"))
    base = requests.select("request_id", "seq", "kind", "user_id", "requested_at")

    def run(provisional: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """One pass; ``provisional`` maps create request_id to the id given in the previous pass."""
        if provisional is None:
            cre = create_rows.withColumn("review_id", F.lit(None).cast("long"))
            late = pending.limit(0).select("request_id", "seq", "kind", F.lit(None).cast("long").alias("restaurant_id"),
                                           "user_id", "review_id", "rating", "comment")
        else:
            cre = create_rows.join(provisional.select("request_id", F.col("_pid").alias("review_id")), "request_id", "left")
            targets = cre.where(F.col("review_id").isNotNull()).select(
                F.col("review_id"), F.col("restaurant_id").alias("_cr"), F.col("user_id").alias("_cu"))
            late = pending.join(targets, "review_id").where(F.col("_cu") == F.col("user_id")).select(
                "request_id", "seq", "kind", F.col("_cr").alias("restaurant_id"), "user_id", "review_id", "rating", "comment")
        cre = cre.select("request_id", "seq", "kind", "restaurant_id", "user_id", "review_id", "rating", "comment")
        moving = cre.unionByName(edit_events).unionByName(late)
        touched = moving.select("restaurant_id", "user_id").distinct()
        events = initial.join(touched, ["restaurant_id", "user_id"], "left_semi").unionByName(moving)
        folded = ordered_fold(events, ["restaurant_id", "user_id"], ["seq"], _PairState, _pair_step, _FOLD_SCHEMA)
        routes = moving.select("request_id", "restaurant_id")
        decided = folded.join(base, "request_id").join(routes, "request_id")
        ranks = dense_number(decided.where(F.col("effect") == "create").select("request_id", "seq"), ["seq"],
                             seq_bucket("seq"), name="_rank")
        ids = ranks.select("request_id", (F.col("_rank") + max_id).alias("_pid"))
        decided = decided.join(ids, "request_id", "left").withColumn("review_id", F.coalesce("review_id", "_pid")).drop("_pid")
        return decided, ids

    n_creates = create_rows.count()
    names_new = pending.where((F.col("review_id") > max_id) & (F.col("review_id") <= max_id + F.lit(n_creates))).limit(1).count()
    decided, ids = run(None)
    if names_new:
        shared_dir(requests.sparkSession)
        while True:
            ids = ids.checkpoint(eager=True)
            decided, new_ids = run(ids)
            new_ids = new_ids.checkpoint(eager=True)
            if new_ids.exceptAll(ids).isEmpty() and ids.exceptAll(new_ids).isEmpty():
                break
            ids = new_ids
    if names_new:
        decided = decided.checkpoint(eager=True)
        pending_fixed = pending.join(decided.select("request_id"), "request_id", "left_anti").select(
            "request_id", F.lit("forbidden").alias("status"))
    else:
        pending_fixed = pending.select("request_id", F.lit("forbidden").alias("status"))
    fixed = create_fixed.unionByName(edit_fixed).unionByName(pending_fixed).join(
        base.select("request_id", "kind"), "request_id").select(
        "request_id", "kind", "status", F.lit(None).cast("long").alias("review_id"))
    return decided, fixed


def apply_review_log(reviews: DataFrame, requests: DataFrame, restaurants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the review request log in seq order; returns (outcomes, new review table)."""
    decided, fixed = decide_review_log(reviews, requests, restaurants)
    # The decided log feeds four outputs; checkpointing it runs the fold once.
    shared_dir(requests.sparkSession)
    decided = decided.checkpoint(eager=True)
    outcomes = decided.select("request_id", "kind", "status", "review_id").unionByName(fixed)
    inserted = decided.where(F.col("effect") == "create").select(
        "review_id", "restaurant_id", "user_id", F.col("new_comment").alias("comment"),
        F.col("new_rating").alias("rating"), F.col("requested_at").alias("created_at"))
    deleted = decided.where(F.col("effect") == "delete").select("review_id")
    upd = decided.where(F.col("effect") == "update")
    edits_latest = upd.groupBy("review_id").agg(
        F.max_by("new_rating", F.when(F.col("new_rating").isNotNull(), F.col("seq"))).alias("_rating"),
        F.max_by("new_comment", F.when(F.col("new_comment").isNotNull(), F.col("seq"))).alias("_comment"),
    )
    cols = ["review_id", "restaurant_id", "user_id", "comment", "rating", "created_at"]
    table = reviews.select(*cols).unionByName(inserted)
    table = table.join(deleted, "review_id", "left_anti").join(edits_latest, "review_id", "left").select(
        "review_id", "restaurant_id", "user_id",
        F.coalesce("_comment", "comment").alias("comment"),
        F.coalesce("_rating", "rating").cast("int").alias("rating"),
        "created_at",
    )
    return outcomes, table


def rating_changes(reviews: DataFrame, decided: DataFrame) -> DataFrame:
    """Signed rating changes of the ok outcomes: (restaurant_id, d_sum, d_count, seq).

    A create adds its rating; a delete removes the rating the review had then; an
    edit that sets a rating adds new - old. The rating a review had before a
    request is the last one set by an earlier create or edit in the log, else the
    stored one.
    """
    ok = decided.where(F.col("effect").isNotNull())
    stored = reviews.select("review_id", F.col("rating").alias("_stored"))
    prev = F.last(F.when(F.col("effect").isin("create", "update"), F.col("new_rating")), ignorenulls=True).over(
        Window.partitionBy("review_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    ok = ok.withColumn("_prev", prev).join(stored, "review_id", "left").withColumn(
        "_old", F.coalesce("_prev", "_stored"))
    deletes = ok.where(F.col("effect") == "delete").select("restaurant_id", (-F.col("_old")).cast("long").alias("d_sum"),
                                                          F.lit(-1).cast("long").alias("d_count"), "seq")
    updates = ok.where((F.col("effect") == "update") & F.col("new_rating").isNotNull()).select(
        "restaurant_id", (F.col("new_rating") - F.col("_old")).cast("long").alias("d_sum"),
        F.lit(0).cast("long").alias("d_count"), "seq")
    creates = ok.where(F.col("effect") == "create").select("restaurant_id", F.col("new_rating").cast("long").alias("d_sum"),
                                                           F.lit(1).cast("long").alias("d_count"), "seq")
    return creates.unionByName(deletes).unionByName(updates)


def refresh_stats(old_stats: DataFrame, new_reviews: DataFrame, touched: DataFrame) -> DataFrame:
    """Recompute statistics for touched restaurants only; untouched rows are kept as they are."""
    keep = old_stats.join(touched, "restaurant_id", "left_anti")
    fresh = rating_stats(new_reviews.join(touched, "restaurant_id", "left_semi"))
    return keep.unionByName(fresh)


def touched_restaurants(outcomes: DataFrame, old_reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Restaurants with an ok create or delete, or an ok update that changed the rating."""
    ok = outcomes.where(F.col("status") == "ok")
    before = old_reviews.select("review_id", "restaurant_id", F.col("rating").alias("_old"))
    after = new_reviews.select("review_id", F.col("rating").alias("_new"))
    cd = ok.where(F.col("kind").isin("create", "delete")).select("review_id")
    cd_rest = cd.join(before.select("review_id", "restaurant_id").unionByName(
        new_reviews.select("review_id", "restaurant_id")).distinct(), "review_id").select("restaurant_id")
    upd = ok.where(F.col("kind") == "update").select("review_id").distinct()
    changed = upd.join(before, "review_id").join(after, "review_id").where(F.col("_old") != F.col("_new")).select("restaurant_id")
    return cd_rest.unionByName(changed).distinct()

