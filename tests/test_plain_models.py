"""Pages, comparisons, single-table writes and their written tables against plain Python over the same rows."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from forkline.plans import  reviews

POINT = {"latitude": 38.7101, "longitude": -9.142}
FILTERS = ("category", "name_prefix", "full_name", "latitude", "longitude", "radius_meters")
MAX_COMMENT_BYTES = 100


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def rating_stats(folder):
    """Count and mean, rounded half up to hundredths, of every reviewed restaurant."""
    sums = {}
    for r in rows(folder, "reviews"):
        s, n = sums.get(r["restaurant_id"], (0, 0))
        sums[r["restaurant_id"]] = s + r["rating"], n + 1
    return {k: (Decimal((200 * s + n) // (2 * n)) / 100, n) for k, (s, n) in sums.items()}


# ---------------------------------------------------------------- search


def plain_documents(folder, restaurants):
    categories = {}
    for c in sorted(rows(folder, "restaurant_categories"), key=lambda c: c["id"]):
        categories.setdefault(c["restaurant_id"], []).append(c["category"])
    out = {}
    for r in restaurants:
        located = r["latitude"] is not None and r["longitude"] is not None
        out[r["id"]] = {k: r[k] for k in ("id", "name", "latitude", "longitude", "address", "media_url", "max_slots", "owner_id",
                                          "owner_name", "sponsor_tier")}
        out[r["id"]] |= {"categories": categories.get(r["id"], []),
                         "location": {"lat": r["latitude"], "lon": r["longitude"]} if located else None}
    return out


# ---------------------------------------------------------------- restaurants and reviews


def test_review_pages(spark, folder):
    known, own = {r["id"] for r in rows(folder, "restaurants")}, {}
    for r in rows(folder, "reviews"):
        own.setdefault(r["restaurant_id"], []).append(r)
    busiest = max(known & set(own), key=lambda k: len(own[k]))
    newest = sorted(own[busiest], key=lambda r: (r["created_at"], r["review_id"]), reverse=True)
    for page, size, first, n in ((1, 2, 0, 2), (2, 2, 2, 2), (0, 0, 0, 10), (1, 100, 0, 100), (-1, 5, 0, 0), (1, -5, 0, 0), (1, 101, 0, 0)):
        found = sorted(reviews.review_page(spark, folder, busiest, page, size).collect())
        want = [{"rank": i, **{c: r[c] for c in ("review_id", "user_id", "rating", "comment", "created_at")}}
                for i, r in enumerate(newest[first : first + n], first + 1)]
        assert [r.asDict() for r in found] == want, (page, size)
    assert reviews.review_page(spark, folder, max(known) + 1, 1, 10).count() == 0


def invalid(q):
    """Whether a review request breaks a rule that needs no table."""
    comment, rating = q["comment"], q["rating"]
    bad_rating = rating is not None and not 1 <= rating <= 5
    bad_comment = comment is not None and (not comment.strip() or len(comment.encode()) > MAX_COMMENT_BYTES)
    key = q["restaurant_id"] if q["kind"] == "create" else q["review_id"]
    bad_ids = key is None or key <= 0 or q["user_id"] is None or q["user_id"] <= 0
    if q["kind"] == "create":
        return rating is None or comment is None or bad_rating or bad_comment or bad_ids
    return bad_ids or q["kind"] == "update" and (bad_rating or bad_comment)


def decided(folder, kind):
    """Outcomes of the requests of one kind, in order, and the reviews they leave."""
    table = {r["review_id"]: r for r in rows(folder, "reviews")}
    known, pairs = {r["id"] for r in rows(folder, "restaurants")}, {(r["restaurant_id"], r["user_id"]) for r in table.values()}
    out = {}
    for q in sorted((q for q in rows(folder, "review_requests") if q["kind"] == kind), key=lambda q: q["seq"]):
        review, status = q["review_id"], "ok"
        if invalid(q):
            status = "invalid"
        elif kind == "create":
            pair = q["restaurant_id"], q["user_id"]
            status = "not_found" if pair[0] not in known else "already_exists" if pair in pairs else "ok"
            if status == "ok":
                pairs.add(pair)
                review = max(table) + 1
                table[review] = {"review_id": review, "created_at": q["requested_at"],
                                 **{c: q[c] for c in ("restaurant_id", "user_id", "rating", "comment")}}
        elif review not in table or table[review]["user_id"] != q["user_id"]:
            status = "forbidden"
        elif kind == "delete":
            del table[review]
        else:
            table[review] = table[review] | {c: q[c] for c in ("rating", "comment") if q[c] is not None}
        out[q["request_id"]] = status, review if status == "ok" or kind != "create" else None
    return out, table


@pytest.mark.parametrize("kind, job", [("create", reviews.review_creates), ("update", reviews.review_edits), ("delete", reviews.review_deletes)])
def test_review_writes(spark, folder, tmp_path, kind, job):
    want, table = decided(folder, kind)
    found = job(spark, folder, str(tmp_path)).collect()
    assert len(found) == len(want) and {r["request_id"]: (r["status"], r["review_id"]) for r in found} == want
    stored = spark.read.parquet(str(tmp_path / "reviews")).collect()
    assert len(stored) == len(table) and {r["review_id"]: r.asDict() for r in stored} == table


# ---------------------------------------------------------------- sponsorships and receipts
