"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_hundredths(total: Column, count: Column) -> Column:
    """Mean of non-negative integers as decimal(3,2), rounded half away from zero.

    Computed as (200 * sum + count) div (2 * count) hundredths, so there is no
    intermediate rounding (Spark's decimal avg would round to four places first).
    """
    num = F.lit(200) * total.cast("long") + count.cast("long")
    den = F.lit(2) * count.cast("long")
    exact = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return (exact.cast("long").cast("decimal(20,0)") / F.lit(100)).cast("decimal(3,2)")


def fixed6(amount: Column) -> Column:
    """A decimal amount written with exactly six decimals ('20.000000')."""
    return amount.cast("decimal(20,6)").cast("string")


def shortest_decimal(amount: Column) -> Column:
    """A decimal amount in shortest form: 20.00 -> '20', 12.50 -> '12.5'."""
    s = amount.cast("decimal(20,2)").cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")
