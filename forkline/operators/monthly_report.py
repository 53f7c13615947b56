"""What each restaurant did in a month: bookings, guests, cancellations, refusals and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.bookings import PRICE_PER_PERSON

COUNTS = ["bookings", "guests", "refused", "cancellations"]


def booking_counts(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """``COUNTS`` per restaurant and month of request, from the booking log's outcomes and its requests.

    A cancellation counts for the restaurant of the booking that it ends, in the month in which it was asked for.
    Refused cancellations count nowhere.
    """
    asked = requests.select("request_id", "restaurant_id", "people_count", F.trunc(F.to_date("requested_at"), "month").alias("month"))
    told = outcomes.select("request_id", "kind", "status", "booking_id").join(asked, "request_id")
    ok = F.col("status") == "ok"
    books = told.where(F.col("kind") == "book").groupBy("restaurant_id", "month").agg(
        F.count_if(ok).alias("bookings"),
        F.coalesce(F.sum(F.when(ok, F.col("people_count"))), F.lit(0)).alias("guests"),
        F.count_if(~ok).alias("refused"))
    booked_at = asked.select(F.col("request_id").alias("booking_id"), "restaurant_id")
    cancels = told.where((F.col("kind") == "cancel") & ok).select("booking_id", "month").join(booked_at, "booking_id")
    cancels = cancels.groupBy("restaurant_id", "month").agg(F.count(F.lit(1)).alias("cancellations"))
    return books.unionByName(cancels, allowMissingColumns=True)


def monthly_report(restaurants: DataFrame, booking_months: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per known restaurant and month with any activity; whatever did not happen is 0.

    ``booking_months`` is what ``booking_counts`` returns, ``purchases`` has restaurant_id, requested_at and amount of each
    sponsorship charged. Guests pay a fixed price each, which a later cancellation does not give back.
    """
    paid = purchases.groupBy("restaurant_id", F.trunc(F.to_date("requested_at"), "month").alias("month")).agg(
        F.sum("amount").alias("sponsor_payments"))
    activity = booking_months.unionByName(paid, allowMissingColumns=True)
    known = restaurants.select(F.col("id").alias("restaurant_id"))
    report = activity.join(known, "restaurant_id", "left_semi").groupBy("restaurant_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce(F.sum("sponsor_payments"), F.lit(0)).cast("decimal(12,2)").alias("sponsor_payments"))
    guest_payments = (F.col("guests") * F.lit(PRICE_PER_PERSON)).cast("decimal(12,2)")
    return report.select("restaurant_id", "month", *COUNTS, guest_payments.alias("guest_payments"), "sponsor_payments")
