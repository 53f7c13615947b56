"""Venue resolution against all pairs of records in plain Python."""

import math
import random
import re

import duckdb

from forkline.operators.graph import components
from forkline.operators.venues import resolve_venues
from forkline.plans.seed import clean_place_locations, venue_resolution

SCHEMA = "record long, name string, source_id string, latitude double, longitude double"


def metres(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
    return 2 * 6371008.7714 * math.asin(math.sqrt(min(1, h)))


def venues(rows):
    words = {r[0]: set(re.findall(r"\w+(?:['’]\w+)*", r[1].lower())) for r in rows}
    venue = {r[0]: r[0] for r in rows}

    def root(x):
        while venue[x] != x:
            x = venue[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[:i]:
            one, two = words[a[0]], words[b[0]]
            inside = all(abs(r[3]) <= 90 and abs(r[4]) <= 180 for r in (a, b))
            alike = one and two and 2 * len(one & two) >= len(one | two)
            if (a[2] and a[2] == b[2]) or (inside and alike and metres(a, b) <= 200):
                x, y = sorted((root(a[0]), root(b[0])))
                venue[y] = x
    found = {x: root(x) for x in venue}
    return {x: (v, sum(w == v for w in found.values())) for x, v in found.items()}


def resolved(df):
    return {r["record"]: (r["venue"], r["members"]) for r in resolve_venues(df).collect()}


def test_dense_areas_chains_and_odd_places(spark):
    rng = random.Random(6)
    names = ["Casa Azul", "casa azul", "Casa Azul Grill", "Grill", "Noodle House 7", "Noodle House 8", "O'Neil Bar", "?!", "Bar"]
    rows = []

    def add(name, lat, lon, source_id=""):
        rows.append((len(rows), name, source_id, lat, lon))

    for _ in range(220):  # a crowd of the same few names, with gaps about as wide as the radius
        add(rng.choice(names), 38.7 + rng.randrange(9) * 0.0018 + rng.random() * 0.0002, -9.1 + rng.random() * 0.02, rng.choice(["", "", "", f"s{rng.randrange(60)}"]))
    for k in range(30):  # a chain of links, each a little too short or too long
        add("Far Chain", 10 + k * (0.0017988 if k % 7 else 0.00182), 20.0)
    for lon in (179.9995, -179.9995, 180.0, 0.0):
        add("Edge Cafe", 0.0, lon)
    for lon in (0.0, 90.0, 180.0):
        add("Polar Cafe", 89.9995, lon)
    add("Casa Azul", 91.5, -9.1, "out")
    add("Casa Azul", 91.5, -9.1)
    add("Elsewhere", -5.0, 1.0, "out")
    assert resolved(spark.createDataFrame(rows, SCHEMA)) == venues(rows)


def test_two_crowds_of_one_name_around_the_radius(spark):
    """Boxes alone can't tell whether any two points of these crowds are close enough."""
    rng = random.Random(2)
    one = [(k, "Plaza", "", rng.random() * 0.0006, rng.random() * 0.0006) for k in range(40)]
    for gap in (0.00175, 0.0018, 0.0019):
        two = [(100 + k, "Plaza", "", r[3] + 0.0006 + gap, r[4]) for k, r in enumerate(one)]
        assert resolved(spark.createDataFrame(one + two, SCHEMA)) == venues(one + two)


def test_given_records(spark, data_root):
    folder = data_root + "/sf0.001"
    found = {(r["source"], r["seq"]): (r["venue_source"], r["venue_seq"], r["members"]) for r in venue_resolution(spark, folder).collect()}
    places = {r["seq"]: r for r in clean_place_locations(spark, folder).collect()}
    listings = duckdb.sql(f"select seq, restaurant_name, try_cast(latitude as double), try_cast(longitude as double) from '{folder}/raw_listings.parquet'").fetchall()
    listings = {r[0]: r for r in listings if ("listing", r[0]) in found}
    assert set(found) == {("place", s) for s in places} | {("listing", s) for s in listings}
    rows = [(s, r["name"], r["source_id"], r["latitude"], r["longitude"]) for s, r in places.items()]
    rows += [((1 << 40) + s, r[1].strip(), "", r[2], r[3]) for s, r in listings.items()]
    for record, (venue, members) in venues(rows).items():
        key, first = ((("listing", x - (1 << 40)) if x >= 1 << 40 else ("place", x)) for x in (record, venue))
        assert found[key] == (*first, members)


def test_components_of_a_star_and_a_path(spark):
    links = [(i, 7) for i in range(8, 400)] + [(i, i + 1) for i in range(500, 540)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 7 for i in range(7, 400)} | {i: 500 for i in range(500, 541)}
