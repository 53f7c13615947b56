import datetime as dt

import pytest
from pyspark.sql import functions as F

from forkline.operators import catalog as cat
from forkline.operators.ordering import dense_number, first_per_key, seq_bucket

PLACE_COLS = ["seq", "name", "gPlusPlaceId", "address_line1", "address_line2", "address_line3", "latitude", "longitude",
              "hours_monday", "hours_tuesday", "hours_wednesday", "hours_thursday", "hours_friday", "hours_saturday",
              "hours_sunday"]
PLACE_SCHEMA = "seq long, " + ", ".join(f"{c} string" for c in PLACE_COLS[1:])


def place(seq, name, pid, lat, lon, **hours):
    row = {c: None for c in PLACE_COLS}
    row.update(seq=seq, name=name, gPlusPlaceId=pid, latitude=lat, longitude=lon, address_line1="Rua 1")
    row.update({f"hours_{k}": v for k, v in hours.items()})
    return tuple(row[c] for c in PLACE_COLS)


def test_dense_number_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq"))
    numbered = dense_number(df, ["seq"], seq_bucket("seq", width=64), name="n")
    rows = sorted((r["seq"], r["n"]) for r in numbered.collect())
    assert [n for _, n in rows] == list(range(1, 5001))


def test_first_per_key(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a", 2, "w")], "k string, seq int, v string")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["seq"]).collect()}
    assert got == {"a": "y", "b": "z"}


def test_app_users_slugs(spark):
    raw = spark.createDataFrame([(1, "José Silva", "  123.0 "), (2, None, None), (3, "!!!", "abc"), (5, "x" * 60, "")],
                                "seq long, userName string, gPlusUserId string")
    users = {r["seq"]: r for r in cat.app_users(raw, "example.org").collect()}
    assert users[1]["username"] == "Jos_Silva_1"
    assert users[1]["user_id"] == 2766798248789290909
    assert users[3]["username"] == "user_3_3"
    assert users[2]["username"] == "user_2_2" and users[2]["user_id"] == 2
    assert len(users[5]["username"]) == 50 and users[5]["username"].endswith("_4")
    assert users[1]["email"] == "jos_silva_1@example.org"


def test_opening_hours(spark):
    raw = spark.createDataFrame([
        place(1, "A", "p1", "1", "2", monday="6 pm--2 am", tuesday="6:30 am--4:15 pm"),
        place(2, "B", "p2", "1", "2", monday="12--23"),
        place(3, "C", "p3", "1", "2", monday="Closed", tuesday="Open 24 hours"),
        place(4, "D", "p4", "1", "2", friday="  10:00   am -- 11  pm "),
    ], PLACE_SCHEMA)
    got = {r["seq"]: (r["opening_time"], r["closing_time"]) for r in cat.opening_hours(raw).collect()}
    assert got == {1: ("06:30:00", "16:15:00"), 2: ("12:00:00", "23:00:00"), 3: ("09:00:00", "17:00:00"),
                   4: ("10:00:00", "23:00:00")}
    weekly = {r["seq"]: r for r in cat.weekly_hours(raw).collect()}
    assert (weekly[1]["monday_open"], weekly[1]["monday_close"]) == ("18:00", "02:00")
    assert weekly[3]["monday_open"] is None


def test_clean_places_and_dedupe(spark):
    raw = spark.createDataFrame([
        place(1, "Cafe  A", "p1", "", "2"),
        place(2, "cafe a", "p2", "38.7", " -9.1 "),
        place(3, "Bad", "p3", "nan", "1"),
        place(4, "Comma", "p4", "38,7", "1"),
        place(5, "Far", "p5", "91.5", "1"),
    ], PLACE_SCHEMA)
    clean = {r["seq"]: r for r in cat.clean_places(raw).collect()}
    assert set(clean) == {2, 5}
    assert clean[2]["name_key"] == "cafe a" and clean[2]["longitude"] == -9.1
    empty_reviews = spark.createDataFrame([], "seq long, gPlusPlaceId string, gPlusUserId string, categories string, "
                                              "rating string, reviewText string, unixReviewTime string")
    listings = spark.createDataFrame([(1, "CAFE A", "1", "2", "x", "CLAIMED", "Mid-range, Cafe", None, None, None)],
                                     "seq long, restaurant_name string, latitude string, longitude string, address string, "
                                     "claimed string, top_tags string, cuisines string, meals string, features string")
    catalog = cat.merge_catalog(raw, empty_reviews, listings).collect()
    names = sorted(r["name"] for r in catalog)
    assert names == ["Far", "cafe a"]


def test_place_categories(spark):
    reviews = spark.createDataFrame([
        (1, "p1", "u1", "bar", "4", "ok", "1300000000"),
        (2, "p1", "u2", "Bar", "4", "ok", "1300000000"),
        (3, " p1.0 ", "u3", None, "4", "ok", "1300000000"),
        (4, "", "u3", "Pub", "4", "ok", "1300000000"),
    ], "seq long, gPlusPlaceId string, gPlusUserId string, categories string, rating string, reviewText string, "
       "unixReviewTime string")
    got = {r["source_id"]: r["categories"] for r in cat.place_categories(reviews).collect()}
    assert got == {"p1": ["Bar", "bar"]}


def test_clean_reviews(spark):
    raw = spark.createDataFrame([
        (1, "4.9", "  good  ", "1300000000.0"), (2, "0", "", "abc"), (3, "7", None, "-5"), (4, "abc", "x", ""),
        (5, None, "y", "99999999999999"), (6, "1e1", "z", "inf"), (7, "nan", "w", "1e9"),
    ], "seq long, rating string, reviewText string, unixReviewTime string")
    as_of = dt.datetime(2026, 7, 1)
    got = {r["seq"]: r for r in cat.clean_reviews(raw, as_of).collect()}
    assert [got[i]["rating"] for i in range(1, 8)] == [4, 1, 5, 3, 3, 5, 3]
    assert got[1]["comment"] == "good" and got[2]["comment"] == "No comment"
    assert got[1]["created_at"] == dt.datetime(2011, 3, 13, 7, 6, 40)
    assert got[3]["created_at"] == dt.datetime(1969, 12, 31, 23, 59, 55)
    assert got[2]["created_at"] == as_of and got[5]["created_at"] == as_of and got[6]["created_at"] == as_of
    assert got[7]["created_at"] == dt.datetime(2001, 9, 9, 1, 46, 40)


def test_seed_reviews_first_wins(spark, sf001):
    from forkline.plans import seed

    reviews = seed.seed_reviews(spark, sf001)
    pairs = reviews.groupBy("restaurant_id", "user_id").count().where("count > 1").count()
    assert pairs == 0
    ids = sorted(r["review_id"] for r in reviews.select("review_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_reviews_are_looked_up_once(spark, capsys):
    columns = "seq long, gPlusPlaceId string, gPlusUserId string, rating string, reviewText string, unixReviewTime string"
    raw = spark.createDataFrame([(4, "p2", "u1", "5", "good", "0"), (7, "?", "u2", None, None, None), (9, "p1", None, "1", "bad", "60")], columns)
    users = spark.createDataFrame([("u1", 11, 1), ("u2", 12, 2)], "source_id string, user_id long, n long")
    catalog = spark.createDataFrame([("p1", 21, 1), ("p2", 22, 2)], "source_id string, id long, position long")
    found = cat.resolve_reviews(raw, users, catalog, dt.datetime(2026, 7, 1))
    found.explain()
    # By place, by user, and the stand-ins for both.
    assert capsys.readouterr().out.count("LeftOuter") == 4
    rows = sorted((r["seq"], r["restaurant_id"], r["user_id"], r["rating"], r["comment"]) for r in found.collect())
    assert rows == [(4, 22, 11, 5, "good"), (7, 22, 12, 3, "No comment"), (9, 21, 11, 1, "bad")]


def test_dense_number_by_time_ignores_session_zone(spark):
    from forkline.operators.ordering import time_bucket

    base = dt.datetime(2026, 10, 25, 0, 0)
    rows = [(i, base + dt.timedelta(minutes=7 * i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
        got = sorted((r["t"], r["n"]) for r in dense_number(df, ["t", "k"], time_bucket("t", 600), name="n").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [n for _, n in got] == list(range(1, 201))


def test_seed_catalog_load_reconciles(spark, sf001, tmp_path):
    from forkline.plans import seed

    counts = {r["tbl"]: r["row_count"] for r in seed.seed_catalog_load(spark, sf001, str(tmp_path / "load")).collect()}
    assert counts["app_user"] == seed.seed_app_users(spark, sf001).count() == counts["raw_users"]
    assert counts["restaurants"] == seed.merged_catalog(spark, sf001).count()
    assert counts["restaurant_categories"] == seed.seed_restaurant_categories(spark, sf001).count()
    assert counts["review"] == seed.seed_reviews(spark, sf001).count()
    assert counts["restaurants"] <= counts["raw_places"] + counts["raw_listings"]
    assert counts["review"] <= counts["raw_reviews"]
    cats = spark.read.parquet(str(tmp_path / "load" / "restaurant_categories"))
    listed = {r["id"]: list(r["categories"]) for r in seed.merged_catalog(spark, sf001).select("id", "categories").collect()}
    rebuilt = {}
    for r in cats.orderBy("id").collect():
        rebuilt.setdefault(r["restaurant_id"], []).append(r["category"])
    assert rebuilt == {k: v for k, v in listed.items() if v}


def test_demo_bookings_and_welcome_outbox(spark, data_root):
    import os

    from forkline.plans import seed

    data_dir = os.path.join(data_root, "sf0.001")
    users = [r["user_id"] for r in seed.seed_app_users(spark, data_dir).orderBy("seq").collect()]
    catalog = [r["id"] for r in seed.merged_catalog(spark, data_dir).orderBy("position").collect()]
    got = {r["id"]: r for r in seed.demo_bookings(spark, data_dir, n=50).collect()}
    assert sorted(got) == list(range(1, 51))
    for i in range(50):
        r = got[i + 1]
        start = dt.datetime(2026, 4, 1) + dt.timedelta(days=i % 120, hours=11 + i % 10, minutes=30 if i % 2 else 0)
        assert (r["user_id"], r["restaurant_id"]) == (users[i % len(users)], catalog[(7 * i) % len(catalog)])
        assert (r["time_start"], r["time_end"], r["people_count"]) == (start, start + dt.timedelta(minutes=90), 1 + i % 4)
    outbox = seed.welcome_mail_outbox(spark, data_dir).collect()
    assert len(outbox) == len(users)
    for r in outbox:
        ok = r["status"] == "ok"
        assert ok == (r["subject"] is not None) == (r["body"] is not None)


def _strptime_seconds(token):
    for fmt in ("%I:%M %p", "%I %p", "%H:%M", "%H"):
        try:
            t = dt.datetime.strptime(token, fmt)
        except ValueError:
            continue
        return t.hour * 3600 + t.minute * 60
    return None


def _hm(s):
    return None if s is None else f"{s // 3600:02d}:{s % 3600 // 60:02d}"


def _python_range(value):
    if value is None:
        return None, None
    v = " ".join(value.split())
    if "--" not in v:
        return None, None
    left, right = v.split("--", 1)
    return _strptime_seconds(left.strip().lower()), _strptime_seconds(right.strip().lower())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hours_match_strptime(spark, data_root, scale):
    import os

    import pyarrow.parquet as pq

    from forkline.operators.catalog import WEEKDAYS
    from forkline.plans import seed

    data_dir = os.path.join(data_root, scale)
    raw = pq.read_table(os.path.join(data_dir, "raw_places.parquet")).to_pandas()
    weekly = {r["seq"]: r for r in seed.place_weekly_hours(spark, data_dir).collect()}
    opening = {r["seq"]: (r["opening_time"], r["closing_time"]) for r in seed.place_opening_hours(spark, data_dir).collect()}
    for row in raw.itertuples():
        first = None
        for d in WEEKDAYS:
            o, c = _python_range(getattr(row, f"hours_{d}"))
            both = o is not None and c is not None
            assert (weekly[row.seq][f"{d}_open"], weekly[row.seq][f"{d}_close"]) == ((_hm(o), _hm(c)) if both else (None, None))
            if first is None and both and o < c:
                first = (_hm(o) + ":00", _hm(c) + ":00")
        assert opening[row.seq] == (first or ("09:00:00", "17:00:00"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_cleaning_matches_python_float(spark, data_root, scale):
    import math
    import os

    import pyarrow.parquet as pq

    from forkline.plans import seed

    data_dir = os.path.join(data_root, scale)
    as_of = dt.datetime(2026, 7, 1)
    raw = pq.read_table(os.path.join(data_dir, "raw_reviews.parquet")).to_pandas()
    got = {r["seq"]: (r["rating"], r["created_at"], r["comment"])
           for r in seed.clean_source_reviews(spark, data_dir, as_of).collect()}
    for r in raw.itertuples():
        try:
            v = float((r.rating or "").strip())
            rating = max(1, min(5, int(v))) if math.isfinite(v) else 3
        except ValueError:
            rating = 3
        try:
            v = float((r.unixReviewTime or "").strip())
            created = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(v)) if math.isfinite(v) else as_of
        except (ValueError, OverflowError):
            created = as_of
        comment = (r.reviewText or "").strip()[:100] or "No comment"
        assert got[r.seq] == (rating, created, comment), r.seq


def _py_pieces(text):
    import re

    parts = re.split(r"\s*[;,|/]\s*|\s+-\s+", (text or "").strip())
    return [p.strip()[:64] for p in parts if p.strip()[:64]]


def _py_dedupe(pieces):
    seen, out = set(), []
    for p in pieces:
        if p.lower() not in seen:
            seen.add(p.lower())
            out.append(p)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_splitting_matches_python(spark, data_root, scale):
    import os

    import pyarrow.parquet as pq

    from forkline.plans import seed

    data_dir = os.path.join(data_root, scale)
    listings = pq.read_table(os.path.join(data_dir, "raw_listings.parquet")).to_pandas()
    got = {r["seq"]: list(r["categories"]) for r in seed.listing_categories(spark, data_dir).collect()}
    for r in listings.itertuples():
        pieces = []
        for c in (r.top_tags, r.cuisines, r.meals, r.features):
            pieces += _py_pieces(c)
        assert got[r.seq] == _py_dedupe(pieces)[:10], r.seq
    reviews = pq.read_table(os.path.join(data_dir, "raw_reviews.parquet")).to_pandas()
    want = {}
    for r in reviews.itertuples():
        pid = (r.gPlusPlaceId or "").strip()
        pid = pid[:-2] if pid.endswith(".0") and pid[:-2].isdigit() else pid
        tags = _py_dedupe(_py_pieces(r.categories))
        if pid and tags:
            want.setdefault(pid, set()).update(tags)
    got = {r["source_id"]: list(r["categories"]) for r in seed.place_review_categories(spark, data_dir).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_place_cleaning_matches_python(spark, data_root, scale):
    import math
    import os

    import pyarrow.parquet as pq

    from forkline.plans import seed

    def coord(v):
        try:
            x = float((v or "").strip())
        except ValueError:
            return None
        return x if math.isfinite(x) else None

    data_dir = os.path.join(data_root, scale)
    raw = pq.read_table(os.path.join(data_dir, "raw_places.parquet")).to_pandas()
    want = {}
    for r in raw.itertuples():
        name = (r.name or "").strip()
        lat, lon = coord(r.latitude), coord(r.longitude)
        if not name or lat is None or lon is None:
            continue
        name = name[:100]
        parts = [(p or "").strip() for p in (r.address_line1, r.address_line2, r.address_line3)]
        want[r.seq] = (name, " ".join(name.lower().split()), lat, lon, ", ".join(p for p in parts if p)[:100])
    got = {r["seq"]: (r["name"], r["name_key"], r["latitude"], r["longitude"], r["address"])
           for r in seed.clean_place_locations(spark, data_dir).collect()}
    assert got == want


def _py_clean_id(v):
    v = (v or "").strip()
    return v[:-2] if v.endswith(".0") and v[:-2].isdigit() else v


def _py_key(source_id):
    import hashlib

    k = int.from_bytes(hashlib.sha256(source_id.encode()).digest()[:8], "big") & ((1 << 63) - 1)
    return k or 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_catalog_matches_python_model(spark, data_root, scale):
    import math
    import os

    import pyarrow.parquet as pq

    from forkline.operators.catalog import WEEKDAYS
    from forkline.plans import seed

    def coord(v):
        try:
            x = float((v or "").strip())
        except ValueError:
            return None
        return x if math.isfinite(x) else None

    data_dir = os.path.join(data_root, scale)

    def read(t):
        return pq.read_table(os.path.join(data_dir, f"{t}.parquet")).to_pandas()

    tags = {}
    for r in read("raw_reviews").itertuples():
        pid, t = _py_clean_id(r.gPlusPlaceId), _py_dedupe(_py_pieces(r.categories))
        if pid and t:
            tags.setdefault(pid, set()).update(t)
    places = []
    for r in read("raw_places").itertuples():
        name, lat, lon = (r.name or "").strip(), coord(r.latitude), coord(r.longitude)
        if not name or lat is None or lon is None:
            continue
        sid = _py_clean_id(r.gPlusPlaceId)
        cats = sorted(tags.get(sid, set())) if sid else []
        hours = ("09:00:00", "17:00:00")
        for d in WEEKDAYS:
            o, c = _python_range(getattr(r, f"hours_{d}"))
            if o is not None and c is not None and o < c:
                hours = (_hm(o) + ":00", _hm(c) + ":00")
                break
        parts = [(p or "").strip() for p in (r.address_line1, r.address_line2, r.address_line3)]
        places.append((0 if cats else 1, r.seq, dict(name=name[:100], sid=sid, lat=lat, lon=lon, cats=cats, hours=hours,
                                                      address=", ".join(p for p in parts if p)[:100], slots=50, tier=0)))
    cands = [p[2] for p in sorted(places, key=lambda p: (p[0], p[1]))]
    for r in read("raw_listings").sort_values("seq").itertuples():
        name, lat, lon = (r.restaurant_name or "").strip(), coord(r.latitude), coord(r.longitude)
        if not name or lat is None or lon is None:
            continue
        pieces = []
        for c in (r.top_tags, r.cuisines, r.meals, r.features):
            pieces += _py_pieces(c)
        cands.append(dict(name=name[:100], sid="", lat=lat, lon=lon, cats=_py_dedupe(pieces)[:10],
                          hours=("09:00:00", "17:00:00"), address=(r.address or "").strip()[:100], slots=15,
                          tier=1 if (r.claimed or "").strip().lower() == "claimed" else 0))
    seen, want, counter = set(), [], 0
    for c in cands:
        key = " ".join(c["name"].lower().split())
        if key in seen:
            continue
        seen.add(key)
        if c["sid"]:
            rid = _py_key(c["sid"])
        else:
            counter += 1
            rid = counter
        want.append((len(want) + 1, rid, c["name"], c["lat"], c["lon"], c["address"], *c["hours"], "", c["slots"], 1,
                     "admin", c["tier"], c["cats"]))
    got = [tuple(r[:13]) + (list(r["categories"]),) for r in seed.merged_catalog(spark, data_dir).orderBy("position").collect()]
    assert got == want


@pytest.mark.parametrize("orphans", ["fallback", "drop"])
def test_resolved_reviews_match_python_model(spark, sf001, orphans):
    import os

    import pyarrow.parquet as pq

    from forkline.plans import seed

    catalog = seed.merged_catalog(spark, sf001).orderBy("position").select("id").collect()
    survivors = {}
    for r in seed._catalog(spark, sf001).select("source_id", "id").collect():
        if r["source_id"]:
            survivors[r["source_id"]] = r["id"]
    users = seed.seed_app_users(spark, sf001).orderBy("seq").collect()
    by_source = {u["source_id"]: u["user_id"] for u in users if u["source_id"]}
    raw = pq.read_table(os.path.join(sf001, "raw_reviews.parquet")).to_pandas().sort_values("seq")
    want = {}
    for n, r in enumerate(raw.itertuples(), start=1):
        rid = survivors.get(_py_clean_id(r.gPlusPlaceId))
        uid = by_source.get(_py_clean_id(r.gPlusUserId))
        if orphans == "fallback":
            rid = rid if rid is not None else catalog[(n - 1) % len(catalog)]["id"]
            uid = uid if uid is not None else users[(n - 1) % len(users)]["user_id"]
        if rid is not None and uid is not None:
            want[r.seq] = (rid, uid)
    got = {r["seq"]: (r["restaurant_id"], r["user_id"])
           for r in seed.resolved_source_reviews(spark, sf001, orphans).collect()}
    assert got == want
