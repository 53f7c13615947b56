"""Reservations: working hours, half-hour scheduling, per-slot admission and cancellation.

A slot is (restaurant_id, start) with ``start`` the request time floored to the
half hour. Admission depends on earlier outcomes in the same slot (a rejected
party takes no seats). Without cancellations a slot only fills, so admission
settles hopeless requests with joins and folds only bounded prefixes per slot
(``admit``). With cancellations seats come back, so the request log runs as an
ordered fold per slot whose state is at most ``capacity`` live bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from forkline.functions.keys import fnv1a63
from forkline.functions.numbers import fixed6
from forkline.functions.times import at_time_of_day, floor_half_hour, midnight, minute_text, parse_hms
from forkline.operators.ordering import ordered_fold

SLOT_CAPACITY = 50
MAX_PARTY = 15
BOOKING_LENGTH_MINUTES = 60
PRICE_PER_PERSON = 10


def subject_keys(requests: DataFrame) -> DataFrame:
    """user_id = FNV-1a 64 of the subject's UTF-8 bytes with the top bit cleared."""
    return requests.withColumn("user_id", fnv1a63(F.col("subject")))


def _hours(restaurants: DataFrame) -> DataFrame:
    return restaurants.select(
        F.col("id").alias("restaurant_id"),
        parse_hms(F.col("opening_time")).alias("_open_s"),
        parse_hms(F.col("closing_time")).alias("_close_s"),
        F.col("max_slots").alias("_max_slots"),
        F.lit(True).alias("_known"),
    )


def opening_interval(day_ts: Column, open_s: Column, close_s: Column) -> tuple[Column, Column]:
    """Opening and closing moments on a day, from seconds past midnight; closing moves a day on when not after opening."""
    open_at = at_time_of_day(day_ts, open_s)
    close_at = at_time_of_day(day_ts, close_s)
    close_at = F.when(close_at <= open_at, F.timestamp_add("HOUR", F.lit(24), close_at)).otherwise(close_at)
    return open_at, close_at


def _interval(day_ts: Column) -> tuple[Column, Column]:
    return opening_interval(day_ts, F.col("_open_s"), F.col("_close_s"))


def working_hours(books: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Opening interval on the request's date (close moves a day on when not after open)."""
    j = books.join(_hours(restaurants), "restaurant_id", "left")
    open_at, close_at = _interval(F.col("time_start"))
    ok = F.col("_known").isNotNull()
    return j.select(
        "request_id", "restaurant_id",
        F.when(ok, "ok").otherwise("not_found").alias("status"),
        F.when(ok, open_at).alias("open_at"),
        F.when(ok, close_at).alias("close_at"),
        F.when(ok, F.col("_max_slots")).alias("max_slots"),
    )


def schedule(books: DataFrame, restaurants: DataFrame, max_party: int = MAX_PARTY) -> DataFrame:
    """Party-size and opening-hours checks; places each book request on a half-hour slot.

    Adds status, start and time_end (null unless ok). A start equal to closing is
    accepted with a zero-length booking.
    """
    j = books.join(_hours(restaurants), "restaurant_id", "left")
    start = floor_half_hour(F.col("time_start"))
    j = j.withColumn("_start", start)
    open_at, close_at = _interval(F.col("_start"))
    j = j.withColumn("_open_at", open_at).withColumn("_close_at", close_at)
    p = F.col("people_count")
    status = (
        F.when(p.isNull() | (p < 1) | (p > max_party), "invalid")
        .when(F.col("_known").isNull(), "not_found")
        .when((F.col("_start") < F.col("_open_at")) | (F.col("_start") > F.col("_close_at")), "invalid")
        .otherwise("ok")
    )
    j = j.withColumn("status", status)
    ok = F.col("status") == "ok"
    end = F.least(F.timestamp_add("MINUTE", F.lit(BOOKING_LENGTH_MINUTES), F.col("_start")), F.col("_close_at"))
    return j.withColumn("start", F.when(ok, F.col("_start"))).withColumn("time_end", F.when(ok, end)).drop(
        "_open_s", "_close_s", "_max_slots", "_known", "_start", "_open_at", "_close_at")


# ---------------------------------------------------------------- per-slot folds

_ADMIT_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("status", StringType()),
    StructField("seats_after", IntegerType()),
])


class _Slot:
    __slots__ = ("seats", "by_user", "live")

    def __init__(self):
        self.seats = 0
        self.by_user = {}
        self.live = {}


def _admit_step(capacity: int):
    def step(slot: _Slot, row: dict) -> dict:
        user, party = int(row["user_id"]), int(row["people_count"])
        if user in slot.by_user:
            status = "already_exists"
        elif slot.seats + party > capacity:
            status = "invalid"
        else:
            status = "ok"
            slot.seats += party
            slot.by_user[user] = int(row["request_id"])
        return {"request_id": int(row["request_id"]), "status": status, "seats_after": slot.seats}
    return step


def admit_sequential(scheduled: DataFrame, capacity: int = SLOT_CAPACITY) -> DataFrame:
    """Admission by one ordered fold per slot (a slot's rows stream through one task)."""
    cand = scheduled.where(F.col("status") == "ok").select(
        "request_id", "seq", "restaurant_id", "start", "user_id", "people_count")
    folded = ordered_fold(cand, ["restaurant_id", "start"], ["seq"], _Slot, _admit_step(capacity), _ADMIT_SCHEMA)
    return folded.join(cand.select("request_id", "restaurant_id", "start"), "request_id")


def admit(scheduled: DataFrame, capacity: int = SLOT_CAPACITY) -> DataFrame:
    """Admission of ok-scheduled book requests per slot in seq order (no cancellations).

    A slot only fills, so once a party of some size does not fit, none of that size fits later. An admitted request
    is therefore its user's first of that size in the slot, and fewer than ``capacity`` other users asked for that
    size before it. Only these candidates are folded in order, a bounded number per slot; every other request is
    rejected and labelled from the admitted ones before it, however many requests a slot gets.

    Columns: request_id, status, seats_after, restaurant_id, start.
    """
    slot = ["restaurant_id", "start"]
    asked = scheduled.where(F.col("status") == "ok").select("request_id", "seq", *slot, "user_id", "people_count")
    first = asked.groupBy(*slot, "people_count", "user_id").agg(F.min(F.struct("seq", "request_id")).alias("_first"))
    first = first.select("_first.*", *slot, "people_count", "user_id")
    among = Window.partitionBy(*slot, "people_count").orderBy("seq")
    candidates = first.withColumn("_rank", F.row_number().over(among)).where(F.col("_rank") <= capacity).drop("_rank")
    folded = ordered_fold(candidates, slot, ["seq"], _Slot, _admit_step(capacity), _ADMIT_SCHEMA)
    admitted = folded.where(F.col("status") == "ok").select("request_id").join(candidates, "request_id")
    holders = admitted.groupBy(*slot).agg(F.collect_list(F.struct("seq", "people_count", "user_id")).alias("_holders"))
    before = F.filter(F.coalesce("_holders", F.array()), lambda h: h["seq"] <= F.col("seq"))
    own = F.filter("_before", lambda h: h["user_id"] == F.col("user_id"))
    status = (F.when(F.exists("_own", lambda h: h["seq"] == F.col("seq")), "ok")
              .when(F.size("_own") > 0, "already_exists").otherwise("invalid"))
    seats = F.aggregate("_before", F.lit(0), lambda total, h: total + h["people_count"].cast("int"))
    told = asked.join(holders, slot, "left").withColumn("_before", before).withColumn("_own", own)
    return told.select("request_id", status.alias("status"), seats.alias("seats_after"), *slot)


_LOG_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("status", StringType()),
    StructField("booking_id", LongType()),
    StructField("seats_taken", IntegerType()),
])


def _log_step(capacity: int):
    def step(slot: _Slot, row: dict) -> dict:
        rid = int(row["request_id"])
        if row["kind"] == "book":
            user, party = int(row["user_id"]), int(row["people_count"])
            if user in slot.by_user:
                return {"request_id": rid, "status": "already_exists", "booking_id": None, "seats_taken": None}
            if slot.seats + party > capacity:
                return {"request_id": rid, "status": "invalid", "booking_id": None, "seats_taken": None}
            slot.seats += party
            slot.by_user[user] = rid
            slot.live[rid] = (user, party)
            return {"request_id": rid, "status": "ok", "booking_id": rid, "seats_taken": slot.seats}
        bid = int(row["booking_id"])
        held = slot.live.get(bid)
        if held is None or held[0] != int(row["user_id"]):
            return {"request_id": rid, "status": "not_found", "booking_id": None, "seats_taken": None}
        del slot.live[bid]
        del slot.by_user[held[0]]
        slot.seats -= held[1]
        return {"request_id": rid, "status": "ok", "booking_id": bid, "seats_taken": slot.seats}
    return step


def apply_booking_log(requests: DataFrame, restaurants: DataFrame, capacity: int = SLOT_CAPACITY,
                      max_party: int = MAX_PARTY) -> DataFrame:
    """Books and cancels in seq order, per slot; one outcome row per request.

    A cancel is routed to the slot of the book request it names, so it only
    meets the bookings it could free. Columns: request_id, kind, status, user_id,
    booking_id, time_start, time_end, seats_taken (null unless ok).
    """
    keyed = subject_keys(requests)
    books = schedule(keyed.where(F.col("kind") == "book"), restaurants, max_party)
    cancels = keyed.where(F.col("kind") == "cancel")
    slots = books.where(F.col("status") == "ok").select(
        F.col("request_id").alias("booking_id"), F.col("restaurant_id").alias("_r"), F.col("start").alias("_s"),
        F.col("time_end").alias("_e"))
    routed = cancels.join(slots, "booking_id", "left")
    cancel_events = routed.where(F.col("_r").isNotNull()).select(
        "request_id", "seq", F.lit("cancel").alias("kind"), F.col("_r").alias("restaurant_id"), F.col("_s").alias("start"),
        "user_id", F.lit(None).cast("int").alias("people_count"), "booking_id")
    book_events = books.where(F.col("status") == "ok").select(
        "request_id", "seq", F.lit("book").alias("kind"), "restaurant_id", "start", "user_id", "people_count",
        F.lit(None).cast("long").alias("booking_id"))
    folded = ordered_fold(book_events.unionByName(cancel_events), ["restaurant_id", "start"], ["seq"], _Slot,
                          _log_step(capacity), _LOG_SCHEMA)
    slot_of = slots.select(F.col("booking_id").alias("_bid"), F.col("_s").alias("time_start"), F.col("_e").alias("time_end"))
    decided = folded.join(slot_of, folded["booking_id"] == slot_of["_bid"], "left").drop("_bid")
    base = keyed.select("request_id", "kind", "user_id")
    decided = decided.join(base, "request_id")
    fixed_books = books.where(F.col("status") != "ok").select("request_id", "status")
    fixed_cancels = routed.where(F.col("_r").isNull()).select("request_id", F.lit("not_found").alias("status"))
    fixed = fixed_books.unionByName(fixed_cancels).join(base, "request_id").select(
        "request_id", "kind", "status", "user_id", F.lit(None).cast("long").alias("booking_id"),
        F.lit(None).cast("timestamp_ntz").alias("time_start"), F.lit(None).cast("timestamp_ntz").alias("time_end"),
        F.lit(None).cast("int").alias("seats_taken"))
    return decided.select(*fixed.columns).unionByName(fixed)


def cancel_admitted(admitted: DataFrame, cancels: DataFrame) -> DataFrame:
    """Cancels against the admitted bookings regardless of seq: the first by the holder wins."""
    c = cancels.join(admitted.select(F.col("request_id").alias("booking_id"), F.col("user_id").alias("_holder")),
                     "booking_id", "left")
    cand = F.col("_holder").isNotNull() & (F.col("_holder") == F.col("user_id"))
    first = c.where(cand).groupBy("booking_id").agg(F.min_by("request_id", "seq").alias("_winner"))
    c = c.join(first, "booking_id", "left")
    return c.select("request_id", "booking_id",
                    F.when(F.col("request_id") == F.col("_winner"), "ok").otherwise("not_found").alias("status"))


def occupancy(live: DataFrame, capacity: int = SLOT_CAPACITY) -> DataFrame:
    """Seats taken and left per slot with live bookings; the slot end is that of its lowest-seq booking."""
    g = live.groupBy("restaurant_id", F.col("start").alias("time_start")).agg(
        F.sum("people_count").cast("int").alias("seats_taken"),
        F.min_by("time_end", "seq").alias("time_end"),
    )
    return g.select("restaurant_id", "time_start", "time_end", "seats_taken",
                    (F.lit(capacity) - F.col("seats_taken")).cast("int").alias("seats_left"))


def free_seats(restaurants: DataFrame, occupied: DataFrame, day: str, capacity: int = SLOT_CAPACITY) -> DataFrame:
    """Free seats per half-hour slot of each restaurant's opening interval on ``day``."""
    h = _hours(restaurants).where(F.col("_open_s").isNotNull() & F.col("_close_s").isNotNull())
    day_ts = F.lit(day).cast("timestamp_ntz")
    open_at, close_at = _interval(day_ts)
    h = h.withColumn("_o", open_at).withColumn("_c", close_at)
    mins = (F.col("_open_s") + F.lit(1799)) / F.lit(1800)
    first = F.timestamp_add("MINUTE", F.floor(mins).cast("int") * 30, midnight(day_ts))
    h = h.withColumn("_first", first)
    slots = h.where(F.col("_first") <= F.col("_c")).select(
        "restaurant_id", F.explode(F.sequence(F.col("_first"), F.col("_c"), F.expr("INTERVAL 30 MINUTES"))).alias("slot_start"))
    occ = occupied.select("restaurant_id", F.col("time_start").alias("slot_start"), "seats_taken")
    j = slots.join(occ, ["restaurant_id", "slot_start"], "left")
    return j.select("restaurant_id", "slot_start",
                    (F.lit(capacity) - F.coalesce("seats_taken", F.lit(0))).cast("int").alias("free"))


def booking_payments(admitted: DataFrame) -> DataFrame:
    """One payment request per admitted booking: 10 per person, type B, description and key."""
    amount = (F.col("people_count") * F.lit(PRICE_PER_PERSON)).cast("decimal(12,2)")
    desc = F.format_string(
        "BOOKING %d FOR USER %d IN RESTAURANT %d FROM %s TO %s",
        F.col("request_id"), F.col("user_id"), F.col("restaurant_id"),
        minute_text(floor_half_hour(F.col("start")), "T"), minute_text(floor_half_hour(F.col("time_end")), "T"))
    key_text = F.concat_ws(":", F.col("user_id").cast("string"), fixed6(amount), F.col("request_id").cast("string"), F.lit("B"))
    return admitted.select(
        "request_id", "user_id", "user_email", amount.alias("amount"), F.lit("B").alias("payment_type"),
        desc.alias("description"), F.sha2(key_text, 256).alias("idempotency_key"), "requested_at", "seq")
