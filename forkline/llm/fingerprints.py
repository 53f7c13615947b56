"""Document fingerprints from the terms of a middle band of inverse document frequency.

Each text keeps its distinct terms within the band, in order, and hashes them once for every one of many random
subsets of the lexicon. Subsets come at several densities: dense ones tell short texts apart, sparse ones still
agree when part of a long text has changed.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = re.compile(r"\w+")
#: Terms share document frequencies by hash slot; unrelated terms add about (terms a text) / SLOTS of all texts.
SLOTS = 1 << 18
#: Natural logarithm of (texts / texts with the term). The upper end is out of reach, so that rare terms all count.
IDF_BAND = (3.0, 30.0)
#: Shares of the lexicon in a subset, and subsets of each share.
DENSITIES, SUBSETS = (4, 16, 64, 256, 1024, 4096), 24
HEX = 4


def _terms(text: str | None) -> np.ndarray:
    words = set(TERM.findall(text.lower())) if text else ()
    return np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))


def slots_outside_band(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Hash slots whose terms are too common or too rare, counted over all texts.

    The result has at most ``SLOTS`` entries whatever the number of texts; slots that no text uses are not in it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(SLOTS + 1, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                seen[np.unique(_terms(text) % np.uint64(SLOTS)).astype(np.int64)] += 1
        seen[SLOTS] = rows
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": used, "n": seen[used]})

    counts = docs.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    total = docs.count()
    low, high = total / math.exp(band[1]), total / math.exp(band[0])
    outside = counts.where((F.col("slot") < SLOTS) & ~F.col("n").between(low, max(high, 1)))
    return np.array([r["slot"] for r in outside.select("slot").collect()], np.int64)


def _fingerprint(text: str | None, outside: np.ndarray, factors: np.ndarray, limits: np.ndarray) -> str:
    terms = _terms(text)
    inside = terms[~outside[(terms % np.uint64(SLOTS)).astype(np.int64)]]
    terms = np.sort(inside if len(inside) else terms)
    mixed = (terms[None, :] + np.uint64(1)) * factors[:, None]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    member = mixed < limits[:, None]
    sums = (mixed * np.uint64(0x94D049BB133111EB) * member).sum(axis=1, dtype=np.uint64) >> np.uint64(48)
    return np.where(member.any(axis=1), np.maximum(sums, 1), 0).astype(">u2").tobytes().hex()


def fingerprint(text: Column | str, outside: np.ndarray) -> Column:
    """Fingerprint of a text column, as hexadecimal groups of four digits, one for each lexicon subset.

    ``outside`` comes from ``slots_outside_band``. A subset without any of the text's terms gives ``0000``; so do
    all subsets for an empty or null text. A text without a term in the band uses all of its terms.
    """
    flags = np.zeros(SLOTS, bool)
    flags[outside] = True
    packed = np.packbits(flags).tobytes()

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        table = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        factors = np.random.default_rng(7).integers(1, 1 << 63, len(DENSITIES) * SUBSETS, np.uint64) | np.uint64(1)
        limits = np.repeat(np.array([(1 << 64) // d for d in DENSITIES], np.uint64), SUBSETS)
        return pd.Series([_fingerprint(t, table, factors, limits) for t in texts], dtype=object)

    return of(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of terms that two fingerprinted texts have in common, 0 to 1.

    A subset of density p has none of n terms with the chance exp(-p n). So the subsets that neither text uses tell
    how many terms the two have together, and the subsets whose hashes agree tell how many only one has. Densities
    at which nearly all or none of the subsets are used tell nothing and are left out. Equal fingerprints give 1.
    """

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=float)
        x, y = (np.frombuffer(bytes.fromhex("".join(s)), ">u2").reshape(len(s), len(DENSITIES), SUBSETS) for s in (left, right))
        unused, agree = ((x == 0) & (y == 0)).sum(axis=2), (x == y).sum(axis=2)
        tells = (unused > 1) & (unused < SUBSETS)
        either, one = (-(np.log((n + 0.5) / (SUBSETS + 0.5)) * tells).sum(axis=1) for n in (unused, agree))
        share = np.where(either > 0, 1 - one / np.maximum(either, 1e-9), 0)
        return pd.Series(np.where((x == y).all(axis=(1, 2)), 1.0, np.clip(share, 0, 1)))

    return compare(a, b)
