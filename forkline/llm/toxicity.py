"""Toxicity scores from weak supervision.

Lexicons, patterns and human labels vote on a bounded sample of texts. A generative model of the votes estimates how often each
voter is right and how far voters repeat each other, and turns votes into posterior labels. A linear classifier
over words and word beginnings learns those posteriors and scores all texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.sources.tables import read_table

#: Texts the classifier is fitted on, drawn by a hash of their content, half of them labelled toxic where there are enough.
SAMPLE = 4000
#: Texts that are Python strings at once while they are scored, which bounds the memory of a worker.
TEXTS = 200
#: Common terms of abuse. Terms that a corpus uses besides are learned from its labels.
INSULTS = frozenset(
    "bastard bitch clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic pig retard "
    "scum stupid trash ugly vermin worthless".split()
)
PATTERNS = (
    re.compile(r"\b(?:this|you|such an?|what an?) (?:%s)\b" % "|".join(sorted(INSULTS))),
    re.compile(r"\b(?:shut up|go to hell|get lost|drop dead|kill yourself|hate you)\b"),
)
WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)
VOTERS = 6
#: Least share of common features between copies of a text.
COPY = 0.8
#: Bands of least hashes, and hashes in a band: copies agree in one with a chance of at least 0.998.
BANDS, BAND = 12, 4


def features(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, and their beginnings, which are marked by a final ``*``."""
    words = set(WORD.findall(text.lower())) if text else set()
    return words | {w[:n] + "*" for n in BEGINNINGS for w in words if len(w) > n}


def without_copies(texts: list[Collection[str]], labels: np.ndarray) -> list[int]:
    """Positions of texts, given as distinct features, to learn terms from: one of each group that shares at least ``COPY`` of its features.

    Else the words of a text that was copied many times would look as telling as the abuse in it. Toxic texts come
    first, so none gives way to a clean one. Texts are compared where they agree in a band of least hashes.
    """
    factors = np.random.default_rng(5).integers(1, 1 << 63, BANDS * BAND, np.uint64) | np.uint64(1)
    kept, bands = [], defaultdict(list)
    for k in np.argsort(-labels, kind="stable").tolist():
        own = set(texts[k])
        ids = np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) + 1 for t in own), np.uint64, len(own))
        mixed = ids[None, :] * factors[:, None]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        least = mixed.min(axis=1, initial=np.iinfo(np.uint64).max).reshape(BANDS, BAND)
        keys = [(n, band.tobytes()) for n, band in enumerate(least)]
        near = {j for key in keys for j in bands.get(key, ())}
        if any(len(own.intersection(texts[j])) >= COPY * len(own.union(texts[j])) for j in near):
            continue
        kept.append(k)
        for key in keys:
            bands[key].append(k)
    return sorted(kept)


def telling_terms(texts: list[Collection[str]], labels: np.ndarray) -> list[str]:
    """Features found in more toxic texts than chance explains, the most telling first."""
    toxic = Counter(chain.from_iterable(compress(texts, labels)))
    clean = Counter(t for t in chain.from_iterable(compress(texts, labels == 0)) if t in toxic)
    share, found = labels.mean() if len(labels) else 0.0, {}
    needed = math.log(len(toxic) + 1) + 2
    for term, n in toxic.items():
        expected = (n + clean[term]) * share
        surplus = n * math.log(n / expected) - (n - expected)
        if n > 4 * max(clean[term], 0.5) * share / max(1 - share, 1e-9) and surplus > needed:
            found[term] = surplus
    return sorted(found, key=lambda t: (-found[t], t))


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior chance that each text is toxic, from a 0/1 matrix of texts by voters.

    Expectation maximisation estimates how often a voter fires on toxic and on clean texts. Voters that still agree
    within the estimated classes are correlated, and the weight of each is divided among those it repeats.
    """
    posterior = np.clip(votes.mean(axis=1) * 2 if votes.size else np.zeros(len(votes)), 0.02, 0.98)
    weight = np.ones(votes.shape[1])
    for k in range(rounds):
        fires = [(votes.T @ p + 0.1) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        fires = [np.clip(f, 1e-4, 1 - 1e-4) for f in fires]
        if k == rounds // 2:
            rest = votes - posterior[:, None] * fires[0] - (1 - posterior[:, None]) * fires[1]
            norm = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            weight = 1 / np.maximum(np.clip(rest.T @ rest / np.outer(norm, norm), 0, 1).sum(axis=1), 1)
        odds = votes @ (weight * np.log(fires[0] / fires[1])) + (1 - votes) @ (weight * np.log((1 - fires[0]) / (1 - fires[1])))
        prior = np.clip(posterior.mean(), 1e-3, 0.5)
        posterior = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def fit_linear(texts: list[Collection[str]], target: np.ndarray, terms: list[str], steps: int = 400) -> dict[str, float]:
    """Logistic regression of posterior labels on the presence of terms; the intercept has the key ""."""
    index = {t: i for i, t in enumerate(terms)}
    pairs = [(row, index[t]) for row, own in enumerate(texts) for t in own if t in index]
    row, col = np.array(pairs, np.int64).reshape(-1, 2).T
    w, b, n = np.zeros(len(terms)), -2.0, max(len(texts), 1)
    size, speed = np.full(len(terms) + 1, 1e-8), 0.3
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(np.bincount(row, w[col], len(texts)) + b))) - target
        slope = np.append(np.bincount(col, error[row], len(terms)) / n + 1e-5 * w, error.mean())
        size += slope**2
        move = speed * slope / np.sqrt(size)
        w, b = np.maximum(w - move[:-1], 0), b - move[-1]
    return {"": float(b)} | {t: float(x) for t, x in zip(terms, w, strict=True) if x > 0.01}


def fit(texts: Iterable[str | None], labels: np.ndarray) -> dict[str, float]:
    """Weights of the classifier from texts and their labels (0, 1, or NaN where unknown).

    Without any text the terms in ``INSULTS`` decide, two of which make a text toxic.
    """
    raw = [(t or "").lower() for t in texts]
    shared: dict[str, str] = {}  # one copy of each feature in memory
    own = [tuple(shared.setdefault(f, f) for f in features(t)) for t in raw]  # a set takes several times as much
    if not own:
        return {"": -4.0} | dict.fromkeys(INSULTS, 3.0)
    known = ~np.isnan(labels)
    learn = np.flatnonzero(known)[without_copies([f for f, k in zip(own, known, strict=True) if k], labels[known])]
    terms = telling_terms([own[k] for k in learn], labels[learn])
    part = -(-len(terms) // VOTERS) or 1
    lexicons = [INSULTS, *(frozenset(terms[k : k + part]) for k in range(0, len(terms), part))]
    votes = [[not x.isdisjoint(f) for x in lexicons] + [bool(p.search(t)) for p in PATTERNS] + [label == 1]
             for f, t, label in zip(own, raw, labels, strict=True)]
    votes = np.array(votes, float).reshape(len(own), -1)
    return fit_linear(own, label_model(votes), sorted(INSULTS.union(terms)))


def scores(texts: pa.Array, weights: dict[str, float]) -> np.ndarray:
    """Chance from 0 to 1 that each text is toxic; a null text is empty."""
    terms, base = {t: w for t, w in weights.items() if t}, weights[""]
    few = (texts.slice(at, TEXTS).to_pylist() for at in range(0, len(texts), TEXTS))
    odds = np.array([base + sum(terms[t] for t in features(x).intersection(terms)) for part in few for x in part], float)
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def toxicity_score(text: Column | str, weights: dict[str, float]) -> Column:
    """Chance from 0 to 1 that a text is toxic; a null text is empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, weights))

    return score(text)


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Fit on at most ``sample`` labelled documents whose ``doc_id`` is not in the held-out fifth.

    Rows without a label are left out. A repeated ``doc_id`` counts as toxic if one of its labels says so. The fit
    runs in one task, whose size the sample bounds; only the weights come back.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        # Rows arrive in any order, and which copy of a text is learned from depends on it.
        rows = rows.iloc[np.lexsort((rows["toxic"], [zlib.crc32((t or "").encode("utf-8", "replace")) for t in rows["text"]]))]
        yield pd.DataFrame(fit(rows["text"], rows["toxic"].to_numpy(float)).items(), columns=["term", "weight"])

    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    halves = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(halves[0].unionByName(halves[1]), "doc_id")
    weights = texts.select("text", "toxic").repartition(1).mapInPandas(learn, "term string, weight double").collect()
    return dict(map(tuple, weights)) or fit([], np.empty(0))


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their columns unchanged; null and empty texts hold no toxic word and stay."""
    weights = fit_on(docs, labels)
    return docs.select(F.struct("*").alias("_doc"), "text").where(toxicity_score("text", weights) < limit).select("_doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit_on(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
