"""Opening hours that change over time, and the bookings that no longer fit them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.times import parse_hms
from forkline.operators.bookings import opening_interval
from forkline.operators.ordering import running, time_bucket
from forkline.session import written

NOTICE_DAYS = 7
#: Seconds of one restaurant's changes and bookings that one task orders.
CHUNK = 7 * 86400
HOURS = ("opening_time", "closing_time")
FULL_TIME = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def hours_in_force(bookings: DataFrame, restaurants: DataFrame, changes: DataFrame, notice_days: int = NOTICE_DAYS,
                   chunk: int = CHUNK) -> DataFrame:
    """``bookings`` of known restaurants with the ``opening_time`` and ``closing_time`` valid at their ``time_start``.

    A change comes into force ``notice_days`` after its ``requested_at``. Of those in force, the one with the highest
    ``seq`` that sets a column counts, else the stored value. Null and anything but HH:mm:ss sets nothing. Changes and
    bookings are put in one time order, in which the newest change so far runs along; long ones are ordered in chunks.
    """
    def sets(c: str) -> Column:
        return F.when(F.col(c).rlike(FULL_TIME), F.struct("seq", F.col(c).alias("value")))

    force = F.timestamp_add("DAY", F.lit(notice_days), F.col("requested_at"))
    nothing = "struct<seq: bigint, value: string>"
    told = changes.select("restaurant_id", force.alias("at"), F.lit(0).alias("kind"), F.col("seq").alias("number"),
                          *(sets(c).cast(nothing).alias(c) for c in HOURS), F.lit(None).cast("long").alias("booking_id"))
    asked = bookings.select("restaurant_id", F.col("time_start").alias("at"), F.lit(1).alias("kind"), F.col("booking_id").alias("number"),
                            *(F.lit(None).cast(nothing).alias(c) for c in HOURS), "booking_id")
    line = written(told.where(" or ".join(f"{c} is not null" for c in HOURS)).unionByName(asked), "hours-line")
    for c in HOURS:
        line = running(line, ["restaurant_id"], ["at", "kind", "number"], time_bucket("at", chunk), F.col(c), f"new_{c}")
        line = written(line, "hours-line")
    valid = line.where("booking_id is not null").select("booking_id", *(F.col(f"new_{c}.value").alias(f"new_{c}") for c in HOURS))
    stored = restaurants.select(F.col("id").alias("restaurant_id"), *HOURS)
    rows = bookings.join(stored, "restaurant_id").join(valid, "booking_id")
    return rows.withColumns({c: F.coalesce(f"new_{c}", c) for c in HOURS}).drop(*(f"new_{c}" for c in HOURS))


def outside_hours(bookings: DataFrame) -> DataFrame:
    """Bookings that start before opening or after closing on the day of their start."""
    open_at, close_at = opening_interval(F.col("time_start"), parse_hms(F.col("opening_time")), parse_hms(F.col("closing_time")))
    return bookings.where((F.col("time_start") < open_at) | (F.col("time_start") > close_at))
