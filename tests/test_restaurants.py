import datetime as dt

from forkline.operators import restaurants as rest

OWNER_SCHEMA = ("request_id long, seq long, requested_at timestamp_ntz, kind string, user_id long, user_email string, "
                "restaurant_id long, tier int, name string, latitude double, longitude double, address string, "
                "opening_time string, closing_time string, media_url string, max_slots int, owner_id long, "
                "owner_name string, categories array<string>")
REST_SCHEMA = ("id long, name string, latitude double, longitude double, address string, opening_time string, "
               "closing_time string, media_url string, max_slots int, owner_id long, owner_name string, sponsor_tier int")
T0 = dt.datetime(2026, 3, 1)


def create(rid, seq, name="Nori", lat=41.0, lon=-8.0, o="09:00:00", c="17:00:00", cats=("sushi", "japanese"), owner=7,
           slots=10):
    return (rid, seq, T0, "create", owner, "o@x", None, None, name, lat, lon, "Rua", o, c, None, slots, owner, "Owner",
            list(cats) if cats is not None else None)


def update(rid, seq, restaurant, user, name=None, slots=None, cats=None, lat=None):
    return (rid, seq, T0, "update", user, "o@x", restaurant, None, name, lat, None, None, None, None, None, slots, None,
            None, cats)


def test_create_validation_cases(spark):
    reqs = spark.createDataFrame([
        create(1, 1, o="09:10:01", c="17:01:59"),
        create(2, 2, lat=91.0),
        create(3, 3, lon=181.0),
        create(4, 4, o=None),
        create(5, 5, o="09:00"),
        create(6, 6, cats=["Sushi", " sushi "]),
        create(7, 7, o="10:00:00", c="10:00:00"),
        create(8, 8, o="09:30:00", c="09:40:00"),
        create(9, 9, o="09:00:00", c="23:30:00"),
        create(10, 10, owner=0),
        create(11, 11, name="  "),
        create(12, 12, slots=-1),
        create(13, 13, o="9:00:00", c=" 17:00:00 "),
        create(14, 14, o="09:0:00"),
    ], OWNER_SCHEMA)
    got = {r["request_id"]: (r["reason"], r["_open_txt"], r["_close_txt"]) for r in rest.validate_creates(reqs).collect()}
    assert got[1] == (None, "10:00:00", "18:00:00")
    assert [got[i][0] for i in range(2, 9)] == [
        "latitude", "longitude", "opening_time", "opening_time", "categories", "time_order", "time_order"]
    assert got[9] == (None, "09:00:00", "00:00:00")
    assert [got[i][0] for i in range(10, 13)] == ["owner", "name", "max_slots"]
    assert got[13] == (None, "09:00:00", "17:00:00") and got[14][0] == "opening_time"


def test_creates_names_and_ids(spark):
    restaurants = spark.createDataFrame([(100, "Casa Azul", 1.0, 2.0, "a", "09:00:00", "17:00:00", None, 5, 7, "o", 0)],
                                        REST_SCHEMA)
    cats = spark.createDataFrame([(50, 100, "Bar")], "id long, restaurant_id long, category string")
    reqs = spark.createDataFrame([
        create(1, 1, name="casa azul"), create(2, 2, name="Nori", cats=[" a ", "", "b"]), create(3, 3, name="NORI"),
        create(4, 4, name="Zen", lat=99.0), create(5, 5, name="Zen"),
    ], OWNER_SCHEMA)
    outcomes, new_rest, new_cats = rest.create_restaurants(restaurants, cats, reqs)
    got = {r["request_id"]: (r["status"], r["id"]) for r in outcomes.collect()}
    assert got == {1: ("already_exists", None), 2: ("ok", 101), 3: ("already_exists", None), 4: ("invalid", None),
                   5: ("ok", 102)}
    rows = sorted((r["id"], r["restaurant_id"], r["category"]) for r in new_cats.collect())
    assert rows == [(50, 100, "Bar"), (51, 101, "a"), (52, 101, "b"), (53, 102, "sushi"), (54, 102, "japanese")]
    assert new_rest.count() == 3


def test_patches_and_category_replacement(spark):
    restaurants = spark.createDataFrame([
        (1, "Alpha", 1.0, 2.0, "a", "09:00:00", "17:00:00", None, 5, 7, "o", 0),
        (2, "Beta", 1.0, 2.0, "a", "09:00:00", "17:00:00", None, 5, 8, "o", 0),
        (3, "Gamma", 1.0, 2.0, "a", "09:00:00", "17:00:00", None, 5, 9, "o", 0),
    ], REST_SCHEMA)
    cats = spark.createDataFrame([(1, 1, "Bar"), (2, 1, "Pub"), (3, 2, "Cafe")], "id long, restaurant_id long, category string")
    reqs = spark.createDataFrame([
        update(1, 1, 1, 7, name="beta"),
        update(2, 2, 1, 8, name="New"),
        update(3, 3, 99, 7),
        update(4, 4, 1, 7, slots=-1),
        update(5, 5, 1, 7, name="Delta", cats=["viscus", "viscus"], lat=0.0),
        update(6, 6, 2, 8, name="delta"),
        update(7, 7, 3, 9, cats=["  ", ""]),
        update(8, 8, 1, 7, name="", slots=12),
    ], OWNER_SCHEMA)
    decided, new = rest.patch_restaurants(restaurants, reqs, cats)
    got = {r["request_id"]: r["status"] for r in decided.collect()}
    assert got == {1: "already_exists", 2: "forbidden", 3: "not_found", 4: "invalid", 5: "ok", 6: "already_exists",
                   7: "ok", 8: "ok"}
    rows = {r["id"]: r for r in new.collect()}
    assert rows[1]["name"] == "Delta" and rows[1]["max_slots"] == 12 and rows[1]["latitude"] == 1.0
    assert rows[2]["name"] == "Beta"
    positions = sorted((r["restaurant_id"], r["position"], r["category"])
                       for r in rest.replace_categories(cats, decided.where("status = 'ok'")).collect())
    assert positions == [(1, 1, "viscus"), (1, 2, "viscus"), (2, 1, "Cafe")]


def test_name_lookup(spark):
    restaurants = spark.createDataFrame([
        (5, "Café Lua", 1.0, 2.0, "a", "09:00:00", "17:00:00", None, 5, 7, "o", 0),
        (3, "café lua", 1.0, 2.0, "a", "09:00:00", "17:00:00", None, 5, 7, "o", 0),
        (4, "Trail ", 1.0, 2.0, "a", "09:00:00", "17:00:00", None, 5, 7, "o", 0),
    ], REST_SCHEMA)
    names = spark.createDataFrame([("  CAFÉ LUA\t",), ("Trail",), ("none",)], "name string")
    got = {r["name"]: r["id"] for r in rest.lookup_by_name(names, restaurants).collect()}
    assert got == {"  CAFÉ LUA\t": 3, "Trail": None, "none": None}
