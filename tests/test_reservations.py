import datetime as dt
import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forkline.operators import bookings as bk
from forkline.plans import reservations as res

REQ_SCHEMA = ("request_id long, seq long, requested_at timestamp_ntz, kind string, booking_id long, subject string, "
              "user_email string, restaurant_id long, time_start timestamp_ntz, people_count int")
REST_SCHEMA = ("id long, name string, latitude double, longitude double, address string, opening_time string, "
               "closing_time string, media_url string, max_slots int, owner_id long, owner_name string, sponsor_tier int")
T0 = dt.datetime(2026, 3, 1)


def restaurants(spark, rows):
    return spark.createDataFrame([(i, f"R{i}", 1.0, 2.0, "a", o, c, None, 15, 1, "o", 0) for i, o, c in rows], REST_SCHEMA)


def book(rid, seq, subject, restaurant, start, party):
    return (rid, seq, T0, "book", None, subject, None, restaurant, start, party)


def cancel(rid, seq, subject, booking_id, restaurant, start):
    return (rid, seq, T0, "cancel", booking_id, subject, None, restaurant, start, None)


def test_schedule_cases(spark):
    r = restaurants(spark, [(1, "09:00:00", "18:00:00"), (2, "22:00:00", "02:00:00")])
    day = dt.datetime(2026, 3, 27)
    reqs = spark.createDataFrame([
        book(1, 1, "a", 1, day.replace(hour=10), 16),
        book(2, 2, "a", 1, day.replace(hour=8), 2),
        book(3, 3, "a", 1, day.replace(hour=19), 2),
        book(4, 4, "a", 1, day.replace(hour=10), 2),
        book(5, 5, "a", 1, day.replace(hour=17, minute=45), 2),
        book(6, 6, "a", 1, day.replace(hour=18, minute=10), 2),
        book(7, 7, "a", 2, day.replace(hour=1), 2),
        book(8, 8, "a", 3, day.replace(hour=10), 2),
        book(9, 9, "a", 1, day.replace(hour=10), None),
    ], REQ_SCHEMA)
    got = {x["request_id"]: x for x in bk.schedule(reqs, r).collect()}
    assert [got[i]["status"] for i in range(1, 10)] == [
        "invalid", "invalid", "invalid", "ok", "ok", "ok", "invalid", "not_found", "invalid"]
    assert (got[5]["start"], got[5]["time_end"]) == (day.replace(hour=17, minute=30), day.replace(hour=18))
    assert (got[6]["start"], got[6]["time_end"]) == (day.replace(hour=18), day.replace(hour=18))
    hours = {x["request_id"]: x for x in bk.working_hours(reqs.where("request_id in (4, 7)"), r).collect()}
    assert (hours[7]["open_at"], hours[7]["close_at"]) == (day.replace(hour=22), day.replace(hour=2) + dt.timedelta(days=1))


def test_admission_is_a_fold(spark):
    r = restaurants(spark, [(1, "09:00:00", "22:00:00")])
    start = dt.datetime(2026, 4, 1, 12)
    reqs = spark.createDataFrame([book(10 + i, i, f"user{i}", 1, start, p) for i, p in enumerate([15, 15, 15, 10, 5])]
                                 + [book(20, 9, "user0", 1, start, 1)], REQ_SCHEMA)
    sched = bk.schedule(bk.subject_keys(reqs), r)
    got = {x["request_id"]: (x["status"], x["seats_after"]) for x in bk.admit(sched).collect()}
    assert got == {10: ("ok", 15), 11: ("ok", 30), 12: ("ok", 45), 13: ("invalid", 45), 14: ("ok", 50),
                   20: ("already_exists", 50)}


def test_cancellation_frees_seats(spark):
    r = restaurants(spark, [(1, "09:00:00", "22:00:00")])
    start = dt.datetime(2026, 4, 1, 12)
    reqs = spark.createDataFrame([
        book(1, 1, "u1", 1, start, 15),
        book(2, 2, "u2", 1, start, 15),
        book(3, 3, "u3", 1, start, 15),
        book(4, 4, "u4", 1, start, 10),
        cancel(5, 5, "u2", 1, 1, start),
        cancel(6, 6, "u1", 1, 1, start),
        book(7, 7, "u4", 1, start, 10),
        cancel(8, 8, "u1", 1, 1, start),
        cancel(9, 9, "u1", 999, 1, start),
    ], REQ_SCHEMA)
    got = {x["request_id"]: (x["status"], x["seats_taken"]) for x in bk.apply_booking_log(reqs, r).collect()}
    assert got == {1: ("ok", 15), 2: ("ok", 30), 3: ("ok", 45), 4: ("invalid", None), 5: ("not_found", None),
                   6: ("ok", 30), 7: ("ok", 40), 8: ("not_found", None), 9: ("not_found", None)}


def _fnv(s):
    h = 14695981039346656037
    for b in s.encode():
        h = ((h ^ b) * 1099511628211) % (1 << 64)
    return h & ((1 << 63) - 1)


def _hms(t):
    h, m, s = map(int, t.split(":"))
    return h * 3600 + m * 60 + s


def sequential_reservations(data_dir):
    """A plain loop over the request log in seq order: the rules stated one request at a time."""
    req = pq.read_table(os.path.join(data_dir, "booking_requests.parquet")).to_pandas(integer_object_nulls=True)
    rest = pd.read_parquet(os.path.join(data_dir, "restaurants.parquet")).set_index("id")
    sched, out, slots = {}, {}, {}
    for r in req.sort_values("seq").itertuples():
        uid = _fnv(r.subject)
        if r.kind == "book":
            p = r.people_count
            if p is None or pd.isna(p) or p < 1 or p > 15:
                out[r.request_id] = ("invalid", None)
                continue
            ts = r.time_start
            start = ts.replace(minute=ts.minute - ts.minute % 30, second=0, microsecond=0)
            if r.restaurant_id not in rest.index:
                out[r.request_id] = ("not_found", None)
                continue
            row = rest.loc[r.restaurant_id]
            day = pd.Timestamp(start.date())
            o = day + pd.Timedelta(seconds=_hms(row.opening_time))
            c = day + pd.Timedelta(seconds=_hms(row.closing_time))
            if c <= o:
                c += pd.Timedelta(hours=24)
            if start < o or start > c:
                out[r.request_id] = ("invalid", None)
                continue
            key = (r.restaurant_id, start)
            sched[r.request_id] = key
            s = slots.setdefault(key, {"seats": 0, "live": {}})
            if any(u == uid for (u, _) in s["live"].values()):
                out[r.request_id] = ("already_exists", None)
            elif s["seats"] + int(p) > 50:
                out[r.request_id] = ("invalid", None)
            else:
                s["seats"] += int(p)
                s["live"][r.request_id] = (uid, int(p))
                out[r.request_id] = ("ok", s["seats"])
        else:
            key = sched.get(r.booking_id) if r.booking_id is not None else None
            s = slots.get(key) if key else None
            if s is None or r.booking_id not in s["live"] or s["live"][r.booking_id][0] != uid:
                out[r.request_id] = ("not_found", None)
                continue
            _, p = s["live"].pop(r.booking_id)
            s["seats"] -= p
            out[r.request_id] = ("ok", s["seats"])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reservation_log_matches_sequential_model(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    expected = sequential_reservations(data_dir)
    got = {r["request_id"]: (r["status"], r["seats_taken"]) for r in res.reservation_outcomes(spark, data_dir).collect()}
    assert got == expected


def test_occupancy_bounds(spark, sf001):
    occ = res.slot_occupancy(spark, sf001)
    assert occ.where((F.col("seats_taken") <= 0) | (F.col("seats_taken") > 50)).count() == 0


def test_booking_payment_key(spark):
    adm = spark.createDataFrame([(42, 1, "a@b", 7, 2, dt.datetime(2026, 4, 1, 12), dt.datetime(2026, 4, 1, 13), T0, 1)],
                                "request_id long, user_id long, user_email string, restaurant_id long, people_count int, "
                                "start timestamp_ntz, time_end timestamp_ntz, requested_at timestamp_ntz, seq long")
    row = bk.booking_payments(adm).first()
    import hashlib

    assert row["idempotency_key"] == hashlib.sha256(b"1:20.000000:42:B").hexdigest()
    assert row["description"] == "BOOKING 42 FOR USER 1 IN RESTAURANT 7 FROM 2026-04-01T12:00 TO 2026-04-01T13:00"
    assert str(row["amount"]) == "20.00"


def sequential_admission(data_dir):
    """booking_admission by a plain loop: scheduled book requests only, cancellations ignored."""
    req = pq.read_table(os.path.join(data_dir, "booking_requests.parquet")).to_pandas(integer_object_nulls=True)
    rest = pd.read_parquet(os.path.join(data_dir, "restaurants.parquet")).set_index("id")
    slots, out = {}, {}
    for r in req[req.kind == "book"].sort_values("seq").itertuples():
        p = r.people_count
        if p is None or pd.isna(p) or p < 1 or p > 15 or r.restaurant_id not in rest.index:
            continue
        ts = r.time_start
        start = ts.replace(minute=ts.minute - ts.minute % 30, second=0, microsecond=0)
        row = rest.loc[r.restaurant_id]
        day = pd.Timestamp(start.date())
        o = day + pd.Timedelta(seconds=_hms(row.opening_time))
        c = day + pd.Timedelta(seconds=_hms(row.closing_time))
        if c <= o:
            c += pd.Timedelta(hours=24)
        if start < o or start > c:
            continue
        s = slots.setdefault((r.restaurant_id, start), {"seats": 0, "users": set()})
        uid = _fnv(r.subject)
        if uid in s["users"]:
            out[r.request_id] = ("already_exists", s["seats"])
        elif s["seats"] + int(p) > 50:
            out[r.request_id] = ("invalid", s["seats"])
        else:
            s["seats"] += int(p)
            s["users"].add(uid)
            out[r.request_id] = ("ok", s["seats"])
    return out


def test_admission_matches_sequential_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = {r["request_id"]: (r["status"], r["seats_after"]) for r in bk.admit(res.scheduled_books(spark, data_dir)).collect()}
    assert got == sequential_admission(data_dir)


def test_admission_of_random_small_slots(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 3, 2, 12)
    rows = [(i, i, rng.randint(1, 40), start, rng.randint(1, 6), rng.randint(1, 5), "ok") for i in range(900)]
    df = spark.createDataFrame(
        rows, "request_id long, seq long, restaurant_id long, start timestamp_ntz, user_id long, people_count int, status string")
    expected, seats, users = {}, {}, set()
    for rid, _, slot, _, user, party, _ in rows:
        taken = seats.get(slot, 0)
        status = "already_exists" if (slot, user) in users else "invalid" if taken + party > 7 else "ok"
        if status == "ok":
            users.add((slot, user))
            seats[slot] = taken = taken + party
        expected[rid] = (status, taken)
    assert {r["request_id"]: (r["status"], r["seats_after"]) for r in bk.admit(df, capacity=7).collect()} == expected


def _admitted_with_slots(data_dir):
    """Admitted bookings of the sequential admission model: request_id -> (user, slot, party, end, seq)."""
    req = pq.read_table(os.path.join(data_dir, "booking_requests.parquet")).to_pandas(integer_object_nulls=True)
    rest = pd.read_parquet(os.path.join(data_dir, "restaurants.parquet")).set_index("id")
    status = sequential_admission(data_dir)
    out = {}
    for r in req[req.kind == "book"].itertuples():
        if status.get(r.request_id, ("",))[0] != "ok":
            continue
        ts = r.time_start
        start = ts.replace(minute=ts.minute - ts.minute % 30, second=0, microsecond=0)
        row = rest.loc[r.restaurant_id]
        day = pd.Timestamp(start.date())
        o = day + pd.Timedelta(seconds=_hms(row.opening_time))
        c = day + pd.Timedelta(seconds=_hms(row.closing_time))
        if c <= o:
            c += pd.Timedelta(hours=24)
        out[r.request_id] = (_fnv(r.subject), (r.restaurant_id, start), int(r.people_count),
                             min(start + pd.Timedelta(hours=1), c), r.seq)
    return out, req


def test_cancellations_and_occupancy_match_model(spark, sf001):
    admitted, req = _admitted_with_slots(sf001)
    cancelled, expected = set(), {}
    for r in req[req.kind == "cancel"].sort_values("seq").itertuples():
        b = admitted.get(r.booking_id)
        if b is not None and r.booking_id not in cancelled and b[0] == _fnv(r.subject):
            cancelled.add(r.booking_id)
            expected[r.request_id] = "ok"
        else:
            expected[r.request_id] = "not_found"
    got = {r["request_id"]: r["status"] for r in res.booking_cancellations(spark, sf001).collect()}
    assert got == expected
    slots = {}
    for bid, (user, slot, party, end, seq) in admitted.items():
        if bid in cancelled:
            continue
        s = slots.setdefault(slot, [0, (seq, end)])
        s[0] += party
        s[1] = min(s[1], (seq, end))
    want = {(k[0], k[1].to_pydatetime()): (v[0], 50 - v[0], v[1][1].to_pydatetime()) for k, v in slots.items()}
    occ = {(r["restaurant_id"], r["time_start"]): (r["seats_taken"], r["seats_left"], r["time_end"])
           for r in res.slot_occupancy(spark, sf001).collect()}
    assert occ == want
    free = {(r["restaurant_id"], r["slot_start"]): r["free"] for r in res.free_seats_by_slot(spark, sf001, "2026-05-01").collect()}
    for (rid, start), (taken, left, _) in want.items():
        if (rid, start) in free:
            assert free[(rid, start)] == left
    assert all(0 <= v <= 50 for v in free.values())


def test_slots_for_party_are_free_slots_that_fit(spark, sf001):
    free = {(r["restaurant_id"], r["slot_start"]): r["free"]
            for r in res.free_seats_by_slot(spark, sf001, "2026-05-01").collect()}
    fits = {(r["restaurant_id"], r["slot_start"]): r["free"]
            for r in res.slots_for_party(spark, sf001, "2026-05-01", 12).collect()}
    assert fits == {k: v for k, v in free.items() if v >= 12}

