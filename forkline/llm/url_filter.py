"""URL screening by host rules and a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.sources.tables import read_table

#: One of these terms is enough to reject a URL.
STRICT_TERMS = (
    "casino", "cialis", "escort", "hentai", "jackpot", "keygen", "malware", "phishing", "porn", "porno", "slots",
    "spam", "viagra", "warez", "xxx",
)
#: A URL is rejected when it holds several different terms of these.
SOFT_TERMS = (
    "adult", "bet", "bonus", "buy", "cheap", "crack", "dating", "deals", "discount", "farm", "free", "loan", "lottery",
    "nude", "payday", "pharmacy", "pills", "poker", "replica", "serial", "sex", "torrent", "win",
)
#: (action, host and path prefix); a rule covers its host and all subdomains.
HOST_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = HOST_RULES,
    strict_terms: Iterable[str] = STRICT_TERMS,
    soft_terms: Iterable[str] = SOFT_TERMS,
    min_soft: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits`` and ``verdict`` to rows with a ``url``.

    The longest rule that fits decides. Without one, the whole URL is searched once for all terms; a hit counts
    only between characters that are not letters or digits, and the URL is blocked on one strict term or on
    ``min_soft`` different soft terms. A null URL has an empty host and path and is allowed. Columns of these
    names in the input are replaced.
    """
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for action, rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, action))
    words = {t: True for t in soft_terms} | {t: False for t in strict_terms}

    @F.pandas_udf("rule string, verdict string, strict_hits int, soft_hits int")
    def judge(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.DataFrame:
        terms = ahocorasick.Automaton()
        for term, soft in words.items():
            terms.add_word(term, (len(term), term, soft))
        terms.make_automaton()
        return pd.DataFrame(
            [_judge(u or "", h, p, by_host, terms, min_soft) for u, h, p in zip(url, host, path, strict=True)],
            columns=["rule", "verdict", "strict_hits", "soft_hits"],
        )

    out = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    out = out.withColumn("judged", judge("url", "host", "path"))
    return out.withColumns({c: F.col(f"judged.{c}") for c in ("rule", "verdict", "strict_hits", "soft_hits")}).drop("judged")


def _judge(url, host, path, by_host, terms, min_soft):
    labels = host.split(".")
    fits = [
        (len(rule), rule, action)
        for k in range(len(labels))
        for prefix, rule, action in by_host.get(".".join(labels[k:]), ())
        if path.startswith(prefix)
    ]
    text, strict, soft = url.lower(), set(), set()
    for end, (size, term, is_soft) in terms.iter(text) if text else ():
        start = end - size + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
            (soft if is_soft else strict).add(term)
    if fits:
        _, rule, action = max(fits)
        return rule, action, len(strict), len(soft)
    return None, "block" if strict or len(soft) >= min_soft else "allow", len(strict), len(soft)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")
