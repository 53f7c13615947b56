"""Reservation jobs over the booking request log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.operators import bookings as bk
from forkline.operators import payments as pay
from forkline.operators.hours_changes import NOTICE_DAYS, hours_in_force, outside_hours
from forkline.operators.monthly_report import booking_counts, monthly_report
from forkline.operators.restaurants import patch_restaurants
from forkline.operators.search import filter_nearby, with_location
from forkline.plans.sponsorship import charged_sponsorships
from forkline.session import new_work_dir, written
from forkline.sources.tables import read_table


# Opening interval of each book request's restaurant on the request's date.
WORKING_HOURS_SQL = """
WITH b AS (
  SELECT q.request_id, q.restaurant_id, r.id AS rid, r.max_slots,
         CAST(q.time_start AS DATE) + CAST(r.opening_time AS TIME) AS open_at,
         CAST(q.time_start AS DATE) + CAST(r.closing_time AS TIME) AS close_raw
  FROM booking_requests q LEFT JOIN restaurants r ON r.id = q.restaurant_id
  WHERE q.kind = 'book')
SELECT request_id, restaurant_id, CASE WHEN rid IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CAST(open_at AS TIMESTAMP) AS open_at,
       CAST(CASE WHEN close_raw <= open_at THEN close_raw + INTERVAL 1 DAY ELSE close_raw END AS TIMESTAMP) AS close_at,
       max_slots
FROM b
"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_requests")


def _restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurants")


def booking_subject_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking requests re-keyed from account subjects to numeric user ids (FNV-1a)."""
    return bk.subject_keys(_requests(spark, data_dir)).select("request_id", "subject", "user_id")


def booking_working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening interval and seat setting of the requested restaurant on the requested date."""
    books = _requests(spark, data_dir).where(F.col("kind") == "book")
    return bk.working_hours(books, _restaurants(spark, data_dir))


def scheduled_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book requests with user ids, checked and placed on half-hour slots."""
    books = bk.subject_keys(_requests(spark, data_dir).where(F.col("kind") == "book"))
    return bk.schedule(books, _restaurants(spark, data_dir))


def booking_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, slot start and end of every book request."""
    return scheduled_books(spark, data_dir).select("request_id", "status", "start", "time_end")


def admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """booking_admission outcomes joined back to their scheduled request."""
    sched = scheduled_books(spark, data_dir)
    decided = bk.admit(sched)
    return decided.join(sched.drop("status", "restaurant_id", "start"), "request_id")


def booking_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission of scheduled book requests per slot in arrival order (cancellations ignored)."""
    return bk.admit(scheduled_books(spark, data_dir)).select("request_id", "restaurant_id", "start", "status", "seats_after")


def _cancellations(spark: SparkSession, data_dir: str, adm: DataFrame) -> DataFrame:
    cancels = bk.subject_keys(_requests(spark, data_dir).where(F.col("kind") == "cancel"))
    return bk.cancel_admitted(adm.where(F.col("status") == "ok"), cancels)


def booking_cancellations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holder-only cancellations of admitted bookings; the live bookings are written as a table."""
    adm = admitted(spark, data_dir)
    outcome = _cancellations(spark, data_dir, adm)
    live = adm.where(F.col("status") == "ok").join(
        outcome.where(F.col("status") == "ok").select(F.col("booking_id").alias("request_id")), "request_id", "left_anti")
    live.select(F.col("request_id").alias("id"), "user_id", "user_email", "restaurant_id", F.col("start").alias("time_start"),
                "time_end", "people_count").write.parquet(
        os.path.join(out_dir or new_work_dir(spark, "booking_cancellations"), "bookings"))
    return outcome


def _live_after_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    adm = admitted(spark, data_dir)
    outcome = _cancellations(spark, data_dir, adm)
    return adm.where(F.col("status") == "ok").join(
        outcome.where(F.col("status") == "ok").select(F.col("booking_id").alias("request_id")), "request_id", "left_anti")


def slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats taken and left per slot over the bookings still live after cancellations."""
    return bk.occupancy(_live_after_cancellations(spark, data_dir))


def free_seats_by_slot(spark: SparkSession, data_dir: str, day: str = "2026-05-01") -> DataFrame:
    """Free seats in every half-hour slot of every restaurant's opening hours on ``day``."""
    return bk.free_seats(_restaurants(spark, data_dir), bk.occupancy(_live_after_cancellations(spark, data_dir)), day)


PAYMENT_REQUEST_COLUMNS = ["request_id", "user_id", "user_email", "amount", "payment_type", "description",
                           "idempotency_key"]


def slots_for_party(spark: SparkSession, data_dir: str, day: str = "2026-05-01", party: int = 4) -> DataFrame:
    """Half-hour slots of ``day`` that still seat a party of ``party``, per restaurant, with free seats.

    The free seats are those of ``free_seats_by_slot``; a slot fits when free >= party.
    """
    free = bk.free_seats(_restaurants(spark, data_dir), bk.occupancy(_live_after_cancellations(spark, data_dir)), day)
    return free.where(F.col("free") >= F.lit(party))


def nearest_available_slots(
    spark: SparkSession, data_dir: str, latitude: float = 38.7101, longitude: float = -9.1420,
    radius_meters: float = 5000.0, day: str = "2026-05-01", party: int = 4, k: int = 10,
) -> DataFrame:
    """The ``k`` nearest restaurants within the radius that still seat ``party`` on ``day``, with those slots.

    Restaurants are ranked by distance, then id, among those with at least one
    fitting slot; every fitting slot of a ranked restaurant is listed.
    """
    near = filter_nearby(with_location(_restaurants(spark, data_dir)), latitude, longitude, radius_meters).select(
        F.col("id").alias("restaurant_id"), "name", "distance_m")
    fits = slots_for_party(spark, data_dir, day, party).join(near.select("restaurant_id"), "restaurant_id", "left_semi")
    ranked = near.join(fits.select("restaurant_id").distinct(), "restaurant_id", "left_semi")
    w = Window.orderBy(F.col("distance_m").asc(), F.col("restaurant_id").asc())
    top = ranked.orderBy("distance_m", "restaurant_id").limit(k).withColumn("rank", F.row_number().over(w).cast("int"))
    return top.join(fits, "restaurant_id").select("rank", "restaurant_id", "name", "distance_m", "slot_start", "free")


def booking_payments_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment requests of admitted bookings, with the originating request's time and seq."""
    adm = admitted(spark, data_dir).where(F.col("status") == "ok")
    return bk.booking_payments(adm)


def booking_payment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One payment request per admitted booking: ten per person, with description and key."""
    return booking_payments_with_times(spark, data_dir).select(*PAYMENT_REQUEST_COLUMNS)


def reservation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every booking request when books and cancels apply together in seq order."""
    return bk.apply_booking_log(_requests(spark, data_dir), _restaurants(spark, data_dir))


def reservation_payment_requests(spark: SparkSession, data_dir: str, outcomes: DataFrame) -> DataFrame:
    """Payment requests of the bookings admitted by the ordered log."""
    ok_books = outcomes.where((F.col("kind") == "book") & (F.col("status") == "ok")).select(
        "request_id", F.col("time_start").alias("start"), "time_end")
    reqs = bk.subject_keys(_requests(spark, data_dir)).select(
        "request_id", "user_id", "user_email", "restaurant_id", "people_count", "requested_at", "seq")
    return bk.booking_payments(ok_books.join(reqs, "request_id"))


def reservation_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the booking log; write live bookings, occupancy, payment requests and receipts."""
    out_dir = out_dir or new_work_dir(spark, "reservations")
    outcomes_path = os.path.join(out_dir, "outcomes")
    reservation_outcomes(spark, data_dir).write.parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    books = outcomes.where((F.col("kind") == "book") & (F.col("status") == "ok"))
    cancelled = outcomes.where((F.col("kind") == "cancel") & (F.col("status") == "ok")).select(
        F.col("booking_id").alias("request_id"))
    reqs = _requests(spark, data_dir).select("request_id", "seq", "user_email", "restaurant_id", "people_count")
    live = books.join(cancelled, "request_id", "left_anti").join(reqs, "request_id")
    live.select(F.col("request_id").alias("id"), "user_id", "user_email", "restaurant_id", "time_start", "time_end",
                "people_count").write.parquet(os.path.join(out_dir, "bookings"))
    bk.occupancy(live.withColumnRenamed("time_start", "start")).write.parquet(
        os.path.join(out_dir, "restaurant_slots"))
    payments = reservation_payment_requests(spark, data_dir, outcomes)
    recorded = pay.record_receipts(pay.fingerprint(payments))
    pay.receipts_table(recorded).write.parquet(os.path.join(out_dir, "receipts"))
    return outcomes


def reservation_commission(
    spark: SparkSession, data_dir: str, rate: float = 0.05, discount_threshold: int = 3,
) -> DataFrame:
    """Monthly commission per restaurant on the bookings admitted by the log, with discount notices.

    Each admitted booking is worth 10 per person; the restaurant owes ``rate`` of
    that per month. Users with at least ``discount_threshold`` admitted bookings
    in a month at one restaurant are flagged for a discount notice
    (``notified_users``).
    """
    outcomes = reservation_outcomes(spark, data_dir)
    books = outcomes.where((F.col("kind") == "book") & (F.col("status") == "ok"))
    reqs = _requests(spark, data_dir).select("request_id", "people_count", "restaurant_id")
    b = books.join(reqs, "request_id").withColumn("month", F.trunc(F.to_date("time_start"), "month"))
    per_user = b.groupBy("restaurant_id", "month", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    notices = per_user.where(F.col("_n") >= discount_threshold).groupBy("restaurant_id", "month").agg(
        F.count(F.lit(1)).cast("int").alias("notified_users"))
    value = (F.col("people_count") * F.lit(bk.PRICE_PER_PERSON)).cast("decimal(20,2)")
    g = b.groupBy("restaurant_id", "month").agg(
        F.count(F.lit(1)).cast("int").alias("bookings"),
        F.sum("people_count").cast("int").alias("seats"),
        F.sum(value).cast("decimal(20,2)").alias("booking_value"),
    )
    g = g.withColumn("commission", (F.col("booking_value") * F.lit(rate)).cast("decimal(20,2)"))
    return g.join(notices, ["restaurant_id", "month"], "left").withColumn(
        "notified_users", F.coalesce("notified_users", F.lit(0)))

def restaurant_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's bookings, guests, refusals, cancellations, guest payments and sponsorship costs by month."""
    outcomes = written(reservation_outcomes(spark, data_dir), "outcomes")
    return monthly_report(_restaurants(spark, data_dir), booking_counts(outcomes, _requests(spark, data_dir)),
                          charged_sponsorships(spark, data_dir))


def hours_change_conflicts(spark: SparkSession, data_dir: str, notice_days: int = NOTICE_DAYS) -> DataFrame:
    """Live bookings that no longer fit once owners' changes of opening hours are in force, with the valid hours."""
    restaurants = _restaurants(spark, data_dir)
    requests = _requests(spark, data_dir)
    live = live_bookings(written(bk.apply_booking_log(requests, restaurants), "outcomes")).join(
        requests.select(F.col("request_id").alias("booking_id"), "restaurant_id"), "booking_id")
    decided, _ = patch_restaurants(restaurants, read_table(spark, data_dir, "owner_requests"), read_table(spark, data_dir, "restaurant_categories"))
    current = hours_in_force(written(live, "live-bookings"), restaurants, decided.where(F.col("status") == "ok"), notice_days)
    return outside_hours(current).select("booking_id", "restaurant_id", "user_id", "time_start", "opening_time", "closing_time")


def live_bookings(outcomes: DataFrame) -> DataFrame:
    """Bookings of the ordered log that no later request cancelled."""
    done = outcomes.where(F.col("status") == "ok")
    cancelled = done.where(F.col("kind") == "cancel").select("booking_id")
    return done.where(F.col("kind") == "book").join(cancelled, "booking_id", "left_anti").select("booking_id", "user_id", "time_start", "time_end")
