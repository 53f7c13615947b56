"""Ordered write logs compared with plain sequential loops over the same requests."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from forkline.operators import reviews as rv
from forkline.plans import reviews as review_jobs


def _read(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pandas(integer_object_nulls=True)


def _blank(s):
    return s is None or s.strip() == ""


def sequential_reviews(data_dir):
    reviews = _read(data_dir, "reviews")
    known = set(_read(data_dir, "restaurants")["id"])
    live = {r.review_id: [r.restaurant_id, r.user_id, r.rating] for r in reviews.itertuples()}
    pairs = {(r[0], r[1]): rid for rid, r in live.items()}
    next_id = max(live) + 1
    out = {}
    for q in _read(data_dir, "review_requests").sort_values("seq").itertuples():
        bad_user = q.user_id is None or q.user_id <= 0
        bad_rid = q.review_id is None or q.review_id <= 0
        rating_bad = q.rating is not None and not (1 <= q.rating <= 5)
        if q.kind == "create":
            if q.rating is None or rating_bad or _blank(q.comment) or len(q.comment.encode()) > 100 or \
                    q.restaurant_id <= 0 or bad_user:
                out[q.request_id] = "invalid"
            elif q.restaurant_id not in known:
                out[q.request_id] = "not_found"
            elif (q.restaurant_id, q.user_id) in pairs:
                out[q.request_id] = "already_exists"
            else:
                live[next_id] = [q.restaurant_id, q.user_id, q.rating]
                pairs[(q.restaurant_id, q.user_id)] = next_id
                next_id += 1
                out[q.request_id] = "ok"
            continue
        if q.kind == "update" and (rating_bad or (q.comment is not None and (
                _blank(q.comment) or len(q.comment.encode()) > 100))):
            out[q.request_id] = "invalid"
        elif bad_rid or bad_user:
            out[q.request_id] = "invalid"
        elif q.review_id not in live or live[q.review_id][1] != q.user_id:
            out[q.request_id] = "forbidden"
        elif q.kind == "delete":
            r = live.pop(q.review_id)
            del pairs[(r[0], r[1])]
            out[q.request_id] = "ok"
        else:
            if q.rating is not None:
                live[q.review_id][2] = q.rating
            out[q.request_id] = "ok"
    stats = {}
    for r in live.values():
        s = stats.setdefault(r[0], [0, 0])
        s[0] += r[2]
        s[1] += 1
    return out, stats


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_log_matches_sequential_model(spark, data_root, scale, tmp_path):
    data_dir = os.path.join(data_root, scale)
    expected, stats = sequential_reviews(data_dir)
    outcomes, _, new_stats = review_jobs.apply_review_log(spark, data_dir, str(tmp_path))
    got = {r["request_id"]: r["status"] for r in outcomes.collect()}
    assert got == expected
    got_stats = {r["restaurant_id"]: (r["review_count"], float(r["average_rating"])) for r in new_stats.collect()}
    want = {k: (c, float((200 * s + c) // (2 * c)) / 100) for k, (s, c) in stats.items()}
    assert got_stats == want


def _go_month(d):
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return dt.date(y, m, 1) + dt.timedelta(days=d.day - 1)


def sequential_sponsorships(data_dir):
    rest = _read(data_dir, "restaurants").set_index("id")
    table, out = {}, {}
    for q in _read(data_dir, "owner_requests").sort_values("seq").itertuples():
        if q.kind != "sponsor":
            continue
        if q.tier is None or not (1 <= q.tier <= 4):
            out[q.request_id] = ("invalid", "tier")
        elif q.restaurant_id is None or q.restaurant_id not in rest.index:
            out[q.request_id] = ("not_found", None)
        elif rest.loc[q.restaurant_id].owner_id != q.user_id:
            out[q.request_id] = ("forbidden", None)
        else:
            cur = table.get(q.restaurant_id)
            active = cur[0] if cur and pd.Timestamp(cur[1]) > q.requested_at else 0
            if q.tier <= active:
                out[q.request_id] = ("invalid", "not_upgrade")
            else:
                table[q.restaurant_id] = (q.tier, _go_month(q.requested_at.date()))
                out[q.request_id] = ("ok", None)
    return out, table


def test_review_validation_order(spark):
    rows = [(1, 1, "create", None, 5, 6, 0, "x"), (2, 2, "create", None, 5, 6, 3, "  "), (3, 3, "create", None, 5, 6, 3, "é" * 60),
            (4, 4, "create", None, -1, 6, 3, "fine"), (5, 5, "update", None, 5, 6, None, None),
            (6, 6, "update", 7, 5, 6, None, None), (7, 7, "delete", 7, 5, 0, None, None)]
    df = spark.createDataFrame(rows, "request_id long, seq long, kind string, review_id long, restaurant_id long, "
                                     "user_id long, rating int, comment string")
    got = {r["request_id"]: r["reason"] for r in rv.validate_review_requests(df).collect()}
    assert got == {1: "rating", 2: "comment_empty", 3: "comment_long", 4: "ids", 5: "ids", 6: None, 7: "ids"}


def test_reservation_commission_brute_force(spark, sf001):
    from decimal import Decimal

    from forkline.plans import reservations as res_jobs
    from tests.test_reservations import sequential_reservations

    outcomes = sequential_reservations(sf001)
    req = _read(sf001, "booking_requests")
    want = {}
    for r in req[req.kind == "book"].itertuples():
        if outcomes[r.request_id][0] != "ok":
            continue
        month = r.time_start.date().replace(day=1)
        w = want.setdefault((r.restaurant_id, month), [0, 0])
        w[0] += 1
        w[1] += int(r.people_count)
    got = {(x["restaurant_id"], x["month"]): x for x in res_jobs.reservation_commission(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (n, seats) in want.items():
        g = got[key]
        assert (g["bookings"], g["seats"]) == (n, seats)
        assert g["commission"] == (Decimal(seats * 10) * Decimal("0.05")).quantize(Decimal("0.01"))


def test_review_log_edits_reviews_created_in_the_same_log(spark):
    t0 = dt.datetime(2026, 3, 1)
    reviews = spark.createDataFrame([(1, 10, 7, "old", 3, t0), (2, 11, 7, "old", 4, t0)],
                                    "review_id long, restaurant_id long, user_id long, comment string, rating int, "
                                    "created_at timestamp_ntz")
    restaurants = spark.createDataFrame([(10,), (11,)], "id long")
    reqs = spark.createDataFrame([
        (101, 1, t0, "create", None, 10, 5, 2, "new"),
        (102, 2, t0, "update", 3, 10, 5, 4, None),
        (103, 3, t0, "update", 3, 10, 6, 1, None),
        (104, 4, t0, "delete", 3, 10, 5, None, None),
        (105, 5, t0, "create", None, 10, 5, 5, "again"),
        (106, 6, t0, "delete", 3, 10, 5, None, None),
        (107, 7, t0, "update", 4, 10, 5, 1, "edited"),
        (108, 8, t0, "delete", 1, 10, 7, None, None),
    ], "request_id long, seq long, requested_at timestamp_ntz, kind string, review_id long, restaurant_id long, "
       "user_id long, rating int, comment string")
    outcomes, table = rv.apply_review_log(reviews, reqs, restaurants)
    got = {r["request_id"]: (r["status"], r["review_id"]) for r in outcomes.collect()}
    assert got == {101: ("ok", 3), 102: ("ok", 3), 103: ("forbidden", None), 104: ("ok", 3), 105: ("ok", 4),
                   106: ("forbidden", None), 107: ("ok", 4), 108: ("ok", 1)}
    rows = {r["review_id"]: (r["rating"], r["comment"]) for r in table.collect()}
    assert rows == {2: (4, "old"), 4: (1, "edited")}


def test_rating_changes_follow_same_log_edits(spark):
    t0 = dt.datetime(2026, 3, 1)
    reviews = spark.createDataFrame([(1, 10, 7, "old", 3, t0)], "review_id long, restaurant_id long, user_id long, "
                                                                 "comment string, rating int, created_at timestamp_ntz")
    restaurants = spark.createDataFrame([(10,)], "id long")
    reqs = spark.createDataFrame([
        (101, 1, t0, "create", None, 10, 5, 2, "new"), (102, 2, t0, "update", 2, 10, 5, 4, None),
        (103, 3, t0, "update", 1, 10, 7, 5, None), (104, 4, t0, "delete", 2, 10, 5, None, None),
    ], "request_id long, seq long, requested_at timestamp_ntz, kind string, review_id long, restaurant_id long, "
       "user_id long, rating int, comment string")
    decided, _ = rv.decide_review_log(reviews, reqs, restaurants)
    changes = sorted((r["seq"], r["d_sum"], r["d_count"]) for r in rv.rating_changes(reviews, decided).collect())
    assert changes == [(1, 2, 1), (2, 2, 0), (3, 2, 0), (4, -4, -1)]


def test_review_log_settles_long_chains_of_new_reviews(spark):
    t0 = dt.datetime(2026, 3, 1)
    reviews = spark.createDataFrame([], "review_id long, restaurant_id long, user_id long, comment string, rating int, created_at timestamp_ntz")
    reqs = []
    for k in range(8):
        reqs += [(2 * k, 2 * k, t0, "create", None, 10, 5, 3, "x"), (2 * k + 1, 2 * k + 1, t0, "delete", k + 1, 10, 5, None, None)]
    reqs = spark.createDataFrame(reqs, "request_id long, seq long, requested_at timestamp_ntz, kind string, review_id long, "
                                       "restaurant_id long, user_id long, rating int, comment string")
    outcomes, _ = rv.apply_review_log(reviews, reqs, spark.createDataFrame([(10,)], "id long"))
    assert {r["request_id"]: (r["status"], r["review_id"]) for r in outcomes.collect()} == {i: ("ok", i // 2 + 1) for i in range(16)}
