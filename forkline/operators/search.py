"""Search over the restaurant catalog: documents, filters, BM25 name scoring and pages.

A search document is one catalog row with its ordered category list and a geo
point. Filters follow one set of rules whether a single search is run with
literal parameters or a whole request log is answered in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.geo import bounding_box_predicate, haversine_m
from forkline.functions.text import blank_to_null
from forkline.operators.ordering import dense_number

DOC_COLUMNS = [
    "id", "name", "latitude", "longitude", "address", "media_url", "max_slots", "owner_id", "owner_name",
    "sponsor_tier", "categories", "location",
]
BM25_K1 = 1.2
BM25_B = 0.75
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# A token is a run of Unicode letters, marks, digits or underscores; an
# apostrophe (ASCII or U+2019) between two such characters stays inside it.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+(?:['\x{2019}][\p{L}\p{M}\p{Nd}_]+)*"


def ordered_categories(categories: DataFrame) -> DataFrame:
    """(restaurant_id, categories) with each list in category row id order."""
    return categories.groupBy("restaurant_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", "category"))), lambda s: s["category"]).alias("categories")
    )


def with_location(df: DataFrame) -> DataFrame:
    """Adds ``location`` struct(lat, lon) when both coordinates are present."""
    loc = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                 F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    return df.withColumn("location", loc)


def search_documents(restaurants: DataFrame, categories: DataFrame) -> DataFrame:
    """One document per restaurant: catalog columns without hours, categories ([] if none), location."""
    cats = ordered_categories(categories)
    docs = restaurants.join(cats, restaurants["id"] == cats["restaurant_id"], "left").drop("restaurant_id")
    docs = docs.withColumn("categories", F.coalesce("categories", F.array().cast("array<string>")))
    return with_location(docs).select(*DOC_COLUMNS)


def bulk_lines(docs: DataFrame, index: str = "restaurants") -> DataFrame:
    """Bulk-load text per document: an index action line with the id, then the document JSON.

    Ids are written as JSON integers (exact for 64-bit values) and nulls are kept.
    """
    action = F.format_string('{"index":{"_index":"%s","_id":"%s"}}', F.lit(index), F.col("id").cast("string"))
    body = F.to_json(F.struct(*[F.col(c) for c in DOC_COLUMNS]), {"ignoreNullFields": "false"})
    return docs.select("id", F.concat_ws("\n", action, body).alias("text"))


# ---------------------------------------------------------------- text scoring

def tokens(c: Column) -> Column:
    """Lowercased name tokens: runs of letters, marks, digits or underscores (inner apostrophes kept)."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def with_name_tokens(docs: DataFrame) -> DataFrame:
    """Adds the name's tokens as ``_tokens``."""
    return docs.withColumn("_tokens", tokens(F.col("name")))


def corpus_stats(tokenized: DataFrame) -> tuple[Column, Column]:
    """(N, average token count) over the whole corpus, as lazy scalar subqueries."""
    n_docs = tokenized.select(F.count(F.lit(1))).scalar()
    avg_len = tokenized.select(F.avg(F.size("_tokens")).cast("double")).scalar()
    return n_docs, avg_len


def term_frequencies(tokenized: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """(term, n): number of documents whose name contains each term (optionally only ``terms``)."""
    exploded = tokenized.select("id", F.explode(F.array_distinct("_tokens")).alias("term"))
    if terms is not None:
        exploded = exploded.join(terms, "term", "left_semi")
    return exploded.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def idf(n: Column, n_docs: Column) -> Column:
    """BM25 inverse document frequency ln(1 + (N - n + 0.5) / (n + 0.5))."""
    return F.log(F.lit(1.0) + (n_docs - n + F.lit(0.5)) / (n + F.lit(0.5)))


def bm25_norm(doc_tokens: Column, avg_len: Column) -> Column:
    """Length normalisation k1 * (1 - b + b * L / A) of a document."""
    return F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * F.size(doc_tokens) / avg_len)


def bm25_score(doc_tokens: Column, weighted_terms: Column, norm: Column) -> Column:
    """Sum over query terms of idf * f * (k1 + 1) / (f + norm), rounded to 6 places.

    ``weighted_terms`` is an array of struct(term, idf); ``norm`` is a column
    holding ``bm25_norm`` (a plain column, so it may come from a subquery).
    """
    def add(acc: Column, t: Column) -> Column:
        f = F.size(F.filter(doc_tokens, lambda x: x == t["term"])).cast("double")
        return acc + t["idf"] * f * F.lit(BM25_K1 + 1) / (f + norm)

    return F.round(F.aggregate(weighted_terms, F.lit(0.0), add), 6)


def contains_all(doc_tokens: Column, terms: Column) -> Column:
    """True when there is at least one query term and the document holds every one."""
    return (F.size(terms) > 0) & (F.size(F.array_except(terms, doc_tokens)) == 0)


# ---------------------------------------------------------------- single search

def prefix_like_pattern(prefix: Column) -> Column:
    """LIKE pattern for a name prefix: '*' -> '%', '?' -> '_', everything else literal."""
    p = F.lower(prefix)
    p = F.regexp_replace(p, r"([\\%_])", r"\\$1")
    p = F.regexp_replace(p, r"\*", "%")
    p = F.regexp_replace(p, r"\?", "_")
    return F.concat(p, F.lit("%"))


def prefix_match(name: Column, prefix: Column) -> Column:
    """Case-insensitive prefix match with ``*`` and ``?`` as wildcards."""
    return F.like(F.lower(name), prefix_like_pattern(prefix), F.lit("\\"))


def filter_category(docs: DataFrame, category: str) -> DataFrame:
    """Documents whose category list holds ``category`` exactly."""
    return docs.where(F.array_contains("categories", F.lit(category)))


def filter_name_prefix(docs: DataFrame, prefix: str) -> DataFrame:
    """Documents whose name starts with ``prefix``."""
    return docs.where(prefix_match(F.col("name"), F.lit(prefix)))


def filter_nearby(docs: DataFrame, lat: float, lon: float, radius_m: float) -> DataFrame:
    """Documents within ``radius_m`` metres (boundary included), with ``distance_m``.

    The box test on the plain coordinate columns is pushed to the scan first.
    """
    box = bounding_box_predicate(F.col("latitude"), F.col("longitude"), lat, lon, radius_m)
    near = docs.where(F.col("location").isNotNull() & box)
    near = near.withColumn("distance_m", haversine_m(F.lit(lat), F.lit(lon), F.col("location.lat"), F.col("location.lon")))
    return near.where(F.col("distance_m") <= F.lit(radius_m))


def match_name_text(docs: DataFrame, text: str) -> DataFrame:
    """Documents whose name holds every query token, with a BM25 ``score`` over the whole corpus."""
    return match_text(docs, F.col("name"), text).withColumn("score", F.round("score", 6))


def match_text(docs: DataFrame, field: Column, text: str) -> DataFrame:
    """Documents whose ``field`` holds every token of ``text``, with its unrounded BM25 ``score`` over the whole corpus.

    Term weights reach the matched documents through an equi-join on the term,
    and each document's score is the sum of its per-term parts. A null field has no tokens.
    """
    tokenized = docs.withColumn("_tokens", tokens(F.coalesce(field, F.lit(""))))
    n_docs, avg_len = corpus_stats(tokenized)
    spark = docs.sparkSession
    q = spark.range(1).select(F.array_distinct(tokens(F.lit(text))).alias("terms"))
    q_terms = q.select(F.explode("terms").alias("term"))
    tf = term_frequencies(tokenized, q_terms)
    weights = q_terms.join(tf, "term", "left").select("term", idf(F.coalesce("n", F.lit(0)), n_docs).alias("_idf"))
    terms = q.select("terms").scalar()
    matched = tokenized.where(contains_all(F.col("_tokens"), terms)).withColumn("_norm", bm25_norm(F.col("_tokens"), avg_len))
    parts = matched.select("id", "_tokens", "_norm", F.explode(F.array_distinct("_tokens")).alias("term")).join(weights, "term")
    f = F.size(F.filter(F.col("_tokens"), lambda x: x == F.col("term"))).cast("double")
    part = F.col("_idf") * f * F.lit(BM25_K1 + 1) / (f + F.col("_norm"))
    scores = parts.groupBy("id").agg(F.sum(part).alias("score"))
    return matched.drop("_tokens", "_norm").join(scores, "id")


def match_address_and_categories(docs: DataFrame, address: str | None = None, categories: str | None = None) -> DataFrame:
    """Documents whose address and categories hold every token of the given texts, with their added BM25 ``score``.

    A document's categories count as one text of separate words, repeats included. Null and blank texts are not
    searched for; without any text nothing matches.
    """
    fields = {"address": (F.col("address"), address), "categories": (F.array_join("categories", " "), categories)}
    given = [(field, text) for field, text in fields.values() if text and text.strip()]
    if not given:
        return docs.where(F.lit(False)).withColumn("score", F.lit(0.0))
    matches = match_text(docs, *given[0])
    for field, text in given[1:]:
        other = match_text(docs, field, text).select("id", F.col("score").alias("_other"))
        matches = matches.join(other, "id").withColumn("score", F.col("score") + F.col("_other")).drop("_other")
    return matches.withColumn("score", F.round("score", 6))


def search(
    docs: DataFrame,
    category: str | None = None,
    name_prefix: str | None = None,
    full_name: str | None = None,
    latitude: float | None = None,
    longitude: float | None = None,
    radius_meters: float | None = None,
) -> DataFrame:
    """All documents matching every given filter, with ``score`` (0 without a text query)."""
    out = docs
    if category is not None:
        out = filter_category(out, category)
    if name_prefix is not None:
        out = filter_name_prefix(out, name_prefix)
    if latitude is not None and longitude is not None and radius_meters is not None:
        out = filter_nearby(out, latitude, longitude, radius_meters).drop("distance_m")
    if full_name is not None:
        scored = match_name_text(docs, full_name).select("id", "score")
        out = out.join(scored, "id")
    else:
        out = out.withColumn("score", F.lit(0.0))
    return out


def page_of(matches: DataFrame, page: int, page_size: int, order: list[Column]) -> DataFrame:
    """One page of ranked matches, planned as a top-k (no global sort of all matches)."""
    offset = (page - 1) * page_size
    top = matches.orderBy(*order).offset(offset).limit(page_size) if offset else matches.orderBy(*order).limit(page_size)
    w = Window.orderBy(*order)
    return top.withColumn("rank", (F.row_number().over(w) + F.lit(offset)).cast("int"))


def score_order() -> list[Column]:
    """Ranking order of search results: score descending, then id."""
    return [F.col("score").desc(), F.col("id").asc()]


def search_page(docs: DataFrame, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE, **filters) -> DataFrame:
    """One page of matching documents ranked by score, then id."""
    matches = search(docs, **filters)
    ranked = page_of(matches, page, page_size, score_order())
    return ranked.select(
        "rank", "id", "score", "name",
        F.coalesce(F.col("location.lat"), F.col("latitude")).alias("latitude"),
        F.coalesce(F.col("location.lon"), F.col("longitude")).alias("longitude"),
        "address", "categories", "media_url",
    )


def nearest(docs: DataFrame, lat: float, lon: float, radius_m: float, k: int) -> DataFrame:
    """The ``k`` nearest documents within the radius, with rank and distance."""
    near = filter_nearby(docs, lat, lon, radius_m)
    return page_of(near, 1, k, [F.col("distance_m").asc(), F.col("id").asc()]).select("rank", "id", "name", "distance_m")


def rank_all(df: DataFrame, order: list[Column], bucket: Column, name: str = "rank") -> DataFrame:
    """Gap-free rank over every row (for reports that return all matches)."""
    return dense_number(df, order, bucket, name=name).withColumn(name, F.col(name).cast("int"))


# ---------------------------------------------------------------- similar restaurants

# Sets up to this size are indexed by all their non-empty subsets (at most 1023).
MAX_SUBSET_INDEX = 10


def _subsets(arr: Column, size: Column) -> Column:
    """All non-empty subsets of a small sorted array, each joined into one text key."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), size).cast("int") - 1)
    return F.transform(masks, lambda m: F.array_join(
        F.filter(arr, lambda x, i: F.floor(m / F.pow(F.lit(2), i)).cast("int") % 2 == 1), "\u0001"))


def _jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)).cast("double") / F.size(F.array_union(a, b)).cast("double")


def similar_restaurants(restaurants: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """Top-k other restaurants per restaurant by Jaccard overlap of category sets.

    Exact without pairing every two restaurants that share a category. Each
    restaurant's set B is indexed under every non-empty subset T of B together
    with |B|, keeping only the k + 1 smallest ids per (T, |B|). For a set A the
    candidates are the index entries of A's subsets: a restaurant missing from
    its (A ∩ B, |B|) entry is preceded there by k + 1 restaurants with smaller
    ids and at least the same overlap, hence at least the same similarity, so it
    cannot be in A's top k + 1. Answers are computed once per distinct set and
    handed to its restaurants, dropping the restaurant itself. Sets larger than
    MAX_SUBSET_INDEX are paired through their shared categories instead.
    """
    known = restaurants.select(F.col("id").alias("restaurant_id"))
    clean = categories.join(known, "restaurant_id", "left_semi")
    clean = clean.select("restaurant_id", F.lower(F.trim(F.col("category"))).alias("c")).where(F.col("c") != "")
    sets = clean.groupBy("restaurant_id").agg(F.array_sort(F.collect_set("c")).alias("cset"))
    sets = sets.withColumn("m", F.size("cset")).withColumn("sig", F.array_join("cset", "\u0001"))
    small = sets.where(F.col("m") <= MAX_SUBSET_INDEX)
    large = sets.where(F.col("m") > MAX_SUBSET_INDEX)

    entries = small.select("restaurant_id", "cset", "m", F.explode(_subsets(F.col("cset"), F.col("m"))).alias("t"))
    w_entry = Window.partitionBy("t", "m").orderBy("restaurant_id")
    index = entries.withColumn("_r", F.row_number().over(w_entry)).where(F.col("_r") <= k + 1).select(
        "t", F.col("restaurant_id").alias("other_id"), F.col("cset").alias("ocset"))

    distinct_sets = sets.groupBy("sig").agg(F.first("cset").alias("cset"), F.first("m").alias("m"))
    probes = distinct_sets.where(F.col("m") <= MAX_SUBSET_INDEX).select(
        "sig", "cset", F.explode(_subsets(F.col("cset"), F.col("m"))).alias("t"))
    cands = probes.join(index, "t").select("sig", "cset", "other_id", "ocset")

    # Large sets: pair through shared categories, in both directions.
    large_elems = large.select(F.col("restaurant_id").alias("lid"), F.col("cset").alias("lcset"),
                               F.col("sig").alias("lsig"), F.explode("cset").alias("c"))
    all_elems = sets.select("restaurant_id", "cset", "sig", F.explode("cset").alias("c"))
    lpairs = large_elems.join(all_elems, "c").select("lid", "lcset", "lsig", "restaurant_id", "cset", "sig").distinct()
    cands = cands.unionByName(lpairs.select(F.col("sig"), F.col("cset"), F.col("lid").alias("other_id"),
                                            F.col("lcset").alias("ocset")))
    cands = cands.unionByName(lpairs.select(F.col("lsig").alias("sig"), F.col("lcset").alias("cset"),
                                            F.col("restaurant_id").alias("other_id"), F.col("cset").alias("ocset")))
    cands = cands.select("sig", "other_id", _jaccard(F.col("cset"), F.col("ocset")).alias("similarity")).distinct()
    w_c = Window.partitionBy("sig").orderBy(F.col("similarity").desc(), F.col("other_id").asc())
    cands = cands.withColumn("_cr", F.row_number().over(w_c)).where(F.col("_cr") <= k + 1).drop("_cr")
    out = sets.select("restaurant_id", "sig").join(cands, "sig").where(F.col("other_id") != F.col("restaurant_id"))
    w_o = Window.partitionBy("restaurant_id").orderBy(F.col("similarity").desc(), F.col("other_id").asc())
    out = out.withColumn("rank", F.row_number().over(w_o).cast("int")).where(F.col("rank") <= k)
    return out.select(F.col("restaurant_id").alias("id"), "rank", "other_id", "similarity")


# ---------------------------------------------------------------- request validation

def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def normalize_search_requests(requests: DataFrame) -> DataFrame:
    """Default pages and sizes, reject inconsistent filters in order, then drop blank filters."""
    lat, lon, rad = F.col("latitude"), F.col("longitude"), F.col("radius_meters")
    n_geo = lat.isNull().cast("int") + lon.isNull().cast("int") + rad.isNull().cast("int")
    reason = (
        F.when((n_geo > 0) & (n_geo < 3), "geo_partial")
        .when(_nonempty("name_prefix") & _nonempty("full_name"), "name_conflict")
        .when((n_geo == 0) & ((F.abs(lat) > 90) | (F.abs(lon) > 180) | (rad <= 0)), "geo_range")
    )
    page = F.when(F.col("page").isNull() | (F.col("page") <= 0), 1).otherwise(F.col("page"))
    size = F.when(F.col("page_size").isNull() | (F.col("page_size") <= 0), DEFAULT_PAGE_SIZE).otherwise(
        F.least(F.col("page_size"), F.lit(MAX_PAGE_SIZE)))
    return requests.select(
        "request_id",
        F.when(reason.isNull(), "ok").otherwise("invalid").alias("status"),
        reason.alias("reason"),
        page.cast("int").alias("page"),
        size.cast("int").alias("page_size"),
        blank_to_null(F.col("category")).alias("category"),
        blank_to_null(F.col("name_prefix")).alias("name_prefix"),
        blank_to_null(F.col("full_name")).alias("full_name"),
        "latitude", "longitude", "radius_meters",
    )

