"""Stable key derivations: SHA-256 based 63-bit keys and FNV-1a user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW63 = 0x7FFFFFFFFFFFFFFF
_LOW32 = 0xFFFFFFFF

# FNV-1a 64-bit parameters: offset basis 14695981039346656037 split into
# 32-bit limbs, and the prime 1099511628211 = 2**40 + 435.
_FNV_BASIS_HI = 0xCBF29CE4
_FNV_BASIS_LO = 0x84222325
_FNV_PRIME_LOW = 435


def sha63(c: Column) -> Column:
    """First 8 bytes of SHA-256 of the UTF-8 text, big-endian, top bit cleared, 0 -> 1.

    ``conv(.., 16, -10)`` yields the signed two's-complement reading of the 64-bit
    value, which casts to a long without overflow and can then be masked.
    """
    hex16 = F.substring(F.sha2(c, 256), 1, 16)
    signed = F.conv(hex16, 16, -10).cast("long")
    masked = signed.bitwiseAND(F.lit(_LOW63))
    return F.when(masked == 0, F.lit(1).cast("long")).otherwise(masked)


def source_key(clean_source_id: Column) -> Column:
    """Key of a cleaned source id; null when the id is empty."""
    return F.when(clean_source_id != "", sha63(clean_source_id))


def fnv1a63(c: Column) -> Column:
    """64-bit FNV-1a of the UTF-8 bytes with the top bit cleared.

    The 64-bit multiply is done on two 32-bit limbs so that it never overflows a
    long under ANSI arithmetic: with h = hi*2^32 + lo and p = 2^40 + 435,
    h*p mod 2^64 = lo*435 + ((lo << 8) + hi*435) * 2^32 (mod 2^64).
    """
    byte_hex = F.regexp_extract_all(F.hex(F.encode(c, "UTF-8")), F.lit("([0-9A-F]{2})"), 1)
    byte_vals = F.transform(byte_hex, lambda h: F.conv(h, 16, 10).cast("long"))
    init = F.struct(F.lit(_FNV_BASIS_HI).cast("long").alias("hi"), F.lit(_FNV_BASIS_LO).cast("long").alias("lo"))

    def step(acc: Column, b: Column) -> Column:
        lo = acc["lo"].bitwiseXOR(b)
        lo_full = lo * F.lit(_FNV_PRIME_LOW)
        new_lo = lo_full.bitwiseAND(F.lit(_LOW32))
        carry = F.shiftright(lo_full, 32)
        new_hi = (F.shiftleft(lo, 8) + acc["hi"] * F.lit(_FNV_PRIME_LOW) + carry).bitwiseAND(F.lit(_LOW32))
        return F.struct(new_hi.alias("hi"), new_lo.alias("lo"))

    res = F.aggregate(byte_vals, init, step)
    return F.shiftleft(res["hi"].bitwiseAND(F.lit(0x7FFFFFFF)), 32).bitwiseOR(res["lo"])


def wrap_int32(c: Column) -> Column:
    """Low 32 bits of a long, read as a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(c.cast("long"), 32), 32)
