import datetime as dt

from pyspark.sql import functions as F
from forkline.functions.keys import fnv1a63, sha63, wrap_int32
from forkline.functions.numbers import fixed6, mean_hundredths, shortest_decimal
from forkline.functions.text import clean_id, clean_text, name_key, split_tags
from forkline.functions.times import floor_half_hour, go_add_month, hour_token_seconds, minute_text


def one(spark, expr, schema="s string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_sha63_keys(spark):
    df = spark.createDataFrame([("abc",), ("123",), ("123.0",), (" 123.0 ",)], "s string")
    got = [r["k"] for r in df.select(sha63(clean_id(F.col("s"))).alias("k")).collect()]
    assert got == [4213142463398924266, 2766798248789290909, 2766798248789290909, 2766798248789290909]


def test_fnv_user_ids(spark):
    df = spark.createDataFrame([("",), ("a",), ("foobar",), ("ação",)], "s string")
    got = [r["k"] for r in df.select(fnv1a63(F.col("s")).alias("k")).collect()]
    assert got[:3] == [5472609002491880229, 3414815163700866188, 402018224477661160]
    h = 14695981039346656037
    for b in "ação".encode():
        h = ((h ^ b) * 1099511628211) % (1 << 64)
    assert got[3] == h & ((1 << 63) - 1)


def test_clean_id_and_text(spark):
    df = spark.createDataFrame([("123.0",), ("1.5.0",), (None,), ("　 x\t",)], "s string")
    got = [r["r"] for r in df.select(clean_id(F.col("s")).alias("r")).collect()]
    assert got == ["123", "1.5.0", "", "x"]
    assert one(spark, clean_text(F.col("s"), 3), value="  abcdef ") == "abc"
    assert one(spark, name_key(F.col("s")), value="Cafe \t  A") == "cafe a"


def test_split_tags(spark):
    assert one(spark, split_tags(F.col("s")), value="Bar - Pub; Tex-Mex/ bar") == ["Bar", "Pub", "Tex-Mex"]
    assert one(spark, split_tags(F.col("s")), value=None) == []
    assert one(spark, split_tags(F.col("s")), value="a|b , c") == ["a", "b", "c"]


def test_hour_tokens(spark):
    df = spark.createDataFrame([("6:30 am",), ("6 pm",), ("12 am",), ("18:00",), ("12",), ("13 pm",), ("24",), ("6:60",)],
                               "s string")
    got = [r["r"] for r in df.select(hour_token_seconds(F.col("s")).alias("r")).collect()]
    assert got == [6 * 3600 + 1800, 18 * 3600, 0, 18 * 3600, 12 * 3600, None, None, None]


def test_mean_rounding(spark):
    df = spark.createDataFrame([(805, 201), (33, 8), (9, 2)], "s long, c long")
    got = [str(r["r"]) for r in df.select(mean_hundredths(F.col("s"), F.col("c")).alias("r")).collect()]
    assert got == ["4.00", "4.13", "4.50"]


def test_amount_formats(spark):
    df = spark.createDataFrame([("20",), ("12.5",)], "a string")
    rows = df.select(fixed6(F.col("a").cast("decimal(12,2)")).alias("f"),
                     shortest_decimal(F.col("a").cast("decimal(12,2)")).alias("s")).collect()
    assert [(r["f"], r["s"]) for r in rows] == [("20.000000", "20"), ("12.500000", "12.5")]


def test_month_overflow_and_half_hours(spark):
    assert one(spark, go_add_month(F.col("s")), "s date", dt.date(2026, 1, 31)) == dt.date(2026, 3, 3)
    assert one(spark, floor_half_hour(F.col("s")), "s timestamp_ntz", dt.datetime(2026, 3, 27, 17, 45, 12)) == \
        dt.datetime(2026, 3, 27, 17, 30)


def test_wrap_int32(spark):
    assert one(spark, wrap_int32(F.col("s")), "s long", (1 << 32) + 5) == 5
    assert one(spark, wrap_int32(F.col("s")), "s long", (1 << 31)) == -(1 << 31)


def test_minute_text_ignores_the_session_zone(spark):
    """02:30 on this day does not exist in New York, and seconds are left out."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:59.5' AS t").select(minute_text(F.col("t")), minute_text(F.col("t"), "T")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-03-08 02:30", "2026-03-08T02:30")
