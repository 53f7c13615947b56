import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from forkline.operators import search as srch

R = 6371008.7714
TOKEN = re.compile(r"[\w]+(?:['’][\w]+)*")


def _docs(data_dir):
    rest = pq.read_table(os.path.join(data_dir, "restaurants.parquet")).to_pandas()
    cats = pq.read_table(os.path.join(data_dir, "restaurant_categories.parquet")).to_pandas().sort_values("id")
    lists = cats.groupby("restaurant_id")["category"].apply(list).to_dict()
    rest["categories"] = [lists.get(i, []) for i in rest["id"]]
    rest["tokens"] = [TOKEN.findall(n.lower()) for n in rest["name"]]
    return rest


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(a)))


def _like(name, prefix):
    pat = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in prefix.lower())
    return re.match(pat, name.lower(), re.S) is not None


def brute_force(docs, q):
    """Matches and scores of one search by plain Python over every document."""
    n_docs = len(docs)
    avg = sum(len(t) for t in docs["tokens"]) / n_docs
    terms = list(dict.fromkeys(TOKEN.findall(q["full_name"].lower()))) if q.get("full_name") else None
    df = {}
    if terms:
        for t in terms:
            df[t] = sum(1 for toks in docs["tokens"] if t in toks)
    out = []
    for d in docs.itertuples():
        if q.get("category") and q["category"] not in d.categories:
            continue
        if q.get("name_prefix") and not _like(d.name, q["name_prefix"]):
            continue
        if q.get("latitude") is not None:
            if pd.isna(d.latitude) or pd.isna(d.longitude):
                continue
            if _hav(q["latitude"], q["longitude"], d.latitude, d.longitude) > q["radius_meters"]:
                continue
        score = 0.0
        if q.get("full_name") is not None:
            if not terms or any(t not in d.tokens for t in terms):
                continue
            for t in terms:
                f = d.tokens.count(t)
                idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                score += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(d.tokens) / avg))
            score = round(score, 6)
        out.append((score, d.id))
    out.sort(key=lambda x: (-x[0], x[1]))
    return out


def test_antimeridian_nearby(spark):
    schema = ("id long, name string, latitude double, longitude double, address string, media_url string, max_slots int, "
              "owner_id long, owner_name string, sponsor_tier int, categories array<string>")
    rows = [(1, "East", -16.8, 179.99, "a", None, 1, 1, "o", 0, []), (2, "West", -16.8, -179.99, "a", None, 1, 1, "o", 0, []),
            (3, "Far", -16.8, 170.0, "a", None, 1, 1, "o", 0, []), (4, "Pole", 89.99, 10.0, "a", None, 1, 1, "o", 0, []),
            (5, "Pole2", 89.99, -170.0, "a", None, 1, 1, "o", 0, [])]
    docs = srch.with_location(spark.createDataFrame(rows, schema))
    assert {r["id"] for r in srch.filter_nearby(docs, -16.8, 180.0, 5000.0).collect()} == {1, 2}
    assert {r["id"] for r in srch.filter_nearby(docs, 90.0, 0.0, 5000.0).collect()} == {4, 5}


def test_validation_rules(spark):
    rows = [(1, 0, None, None, "x", "y", None, None, None), (2, -1, 150, None, None, None, 1.0, None, None),
            (3, 2, 0, "  ", "", " ", 91.0, 0.0, 10.0), (4, None, 5, " ", None, None, 1.0, 2.0, 0.0),
            (5, 1, 5, "Cafe", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "request_id long, page int, page_size int, category string, name_prefix string, "
                                     "full_name string, latitude double, longitude double, radius_meters double")
    got = {r["request_id"]: r for r in srch.normalize_search_requests(df).collect()}
    assert got[1]["reason"] == "name_conflict" and (got[1]["page"], got[1]["page_size"]) == (1, 20)
    assert got[2]["reason"] == "geo_partial" and got[2]["page_size"] == 100
    assert got[3]["reason"] == "geo_range" and got[3]["category"] is None and got[3]["name_prefix"] is None
    assert got[4]["reason"] == "geo_range"
    assert got[5]["status"] == "ok" and got[5]["category"] == "Cafe"


def test_similar_restaurants_large_sets(spark):
    import random

    rnd = random.Random(3)
    vocab = [f"c{i}" for i in range(16)]
    rows, sets = [], {}
    for rid in range(1, 41):
        size = 12 if rid in (5, 17) else rnd.randint(0, 4)
        chosen = rnd.sample(vocab, size)
        sets[rid] = {c.lower() for c in chosen}
        rows += [(len(rows) + 1, rid, f" {c.upper()} " if i % 2 else c) for i, c in enumerate(chosen)]
    cats = spark.createDataFrame(rows, "id long, restaurant_id long, category string")
    rest = spark.createDataFrame([(rid,) for rid in sets], "id long")
    for k in (1, 4):
        got = {}
        for r in srch.similar_restaurants(rest, cats, k).collect():
            got.setdefault(r["id"], []).append((r["rank"], r["other_id"], round(r["similarity"], 9)))
        for a in sets:
            cands = sorted((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in sets if b != a and sets[a] & sets[b])
            assert sorted(got.get(a, [])) == [(i + 1, b, round(-s, 9)) for i, (s, b) in enumerate(cands[:k])]
