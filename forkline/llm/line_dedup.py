"""Removal of line runs that already occurred in the corpus.

The corpus is read as one sequence of line ids, where document ends and lines without a second copy break it.
Distributed prefix doubling sorts the suffixes of that sequence into classes that agree on their first 1, 2, 4, ...
lines. A class that agrees on n lines is a longest-common-prefix interval of the suffix array: all copies of one run
of n lines. The intervals of just enough lines for ``min_words`` words, from every line onwards and back from every
line, cover exactly the maximal repeated runs with that many words. All copies but the first are deleted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import written
from forkline.sources.tables import read_table

#: Fewest words of a repeated run.
MIN_WORDS = 50


def _lines(text: str | None, min_words: int) -> tuple[list[int], list[int], list[int]]:
    """Ids of a text's lines that hold a word, and how many lines on (and back) from each hold ``min_words`` words.

    0 stands for a line with too few words after (or before) it.
    """
    lines = [x for x in (text or "").split("\n") if x and not x.isspace()]
    words = np.cumsum([0, *(len(x.split()) for x in lines)])
    at = np.arange(len(lines))
    on = np.searchsorted(words, words[:-1] + min_words)
    back = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    ids = [xxhash.xxh3_64_intdigest(x.encode("utf-8", "replace")) - (1 << 63) for x in lines]
    return ids, np.where(on <= len(lines), on - at, 0).tolist(), np.where(back >= 0, at - back + 1, 0).tolist()


def _repeated(rows: DataFrame, name: str) -> DataFrame:
    """Rows whose ``name`` occurs at least twice."""
    twice = rows.groupBy(name).agg(F.count("*").alias("_n")).where("_n > 1").select(name)
    return rows.join(twice, name)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated line runs: ``doc_id``, ``_hash`` of the text, and the indexes of lines to delete.

    Lines are counted from 0 and only where they hold a word.
    """

    @F.pandas_udf("struct<id: array<long>, on: array<int>, back: array<int>>")
    def lines(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_lines(t, min_words) for t in texts], columns=["id", "on", "back"])

    found = docs.select("doc_id", F.xxhash64("text").alias("_hash"), lines("text").alias("x"))
    found = found.select("doc_id", "_hash", F.posexplode(F.arrays_zip("x.id", "x.on", "x.back")).alias("at", "x"))
    nothing = F.lit("0").try_cast(docs.schema["doc_id"].dataType)
    found = found.select(F.struct(F.coalesce("doc_id", nothing).alias("id"), F.col("doc_id").isNull().alias("none"), "_hash").alias("doc"),
                         "at", F.col("x.id").alias("name"), F.col("x.on").alias("on"), F.col("x.back").alias("back"))
    # Equal rows share a ``doc``; each of its lines may be there once, or every doubling would square their number.
    level = written(_repeated(found, "name").dropDuplicates(["doc", "at"]), "line-runs")
    ends = F.explode(F.array(F.struct(F.col("at").alias("at"), F.col("on").alias("n")),
                             F.struct((F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("n"))))
    runs = level.select("doc", ends.alias("run")).select("doc", "run.at", "run.n").where("n > 0").distinct()
    later, size = None, 1
    while size <= min_words:
        head = level.select("doc", "at", F.col("name").alias("head"))
        tail = level.select("doc", F.col("at").alias("tail_at"), F.col("name").alias("tail"))
        own = runs.where(F.col("n").between(size, 2 * size - 1)).join(head, ["doc", "at"])
        own = own.withColumn("tail_at", F.col("at") + F.col("n") - size).join(tail, ["doc", "tail_at"])
        first = own.groupBy("n", "head", "tail").agg(F.min(F.struct("doc", "at")).alias("first"))
        copies = own.join(first, ["n", "head", "tail"]).where(F.struct("doc", "at") > F.col("first"))
        # A copy that overlaps the first one gives up only the lines after it.
        start = F.when(F.col("doc") == F.col("first.doc"), F.greatest("at", F.col("first.at") + F.col("n"))).otherwise(F.col("at"))
        gone = copies.select("doc", start.alias("start"), (F.col("at") + F.col("n") - 1).alias("end"))
        # Written at each size, so that no plan holds the joins of all sizes.
        gone = written(gone.where("start <= end"), "line-runs")
        later = gone if later is None else later.unionByName(gone)
        if 2 * size <= min_words:
            pairs = head.withColumn("tail_at", F.col("at") + size)
            pairs = pairs.join(tail, ["doc", "tail_at"]).select("doc", "at", F.xxhash64("head", "tail").alias("name"))
            level = written(_repeated(pairs, "name"), "line-runs")
        size *= 2
    at = later.select("doc", F.explode(F.sequence("start", "end")).alias("at"))
    gone = at.groupBy("doc").agg(F.collect_set("at").alias("_gone"))
    return gone.select(F.when(~F.col("doc.none"), F.col("doc.id")).alias("doc_id"), "doc._hash", "_gone")


def _without(text: str, gone: np.ndarray) -> str:
    """The text without the numbered lines and the blank lines that follow them."""
    drop, kept, at, last = set(gone.tolist()), [], -1, False
    for line in text.split("\n"):
        if line and not line.isspace():
            at += 1
            last = at in drop
        if not last:
            kept.append(line)
    return "\n".join(kept)


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of line runs with at least ``min_words`` words from ``text``.

    Copies are ordered by ``doc_id`` (null first as 0), then place; the first stays whole. All other columns stay,
    and ``removed_lines`` counts deleted lines that held a word (an input column of that name is replaced). Null
    and empty texts are left as they are. Rows that repeat a doc_id with the same text are treated alike.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([None if g is None else _without(t, g) for t, g in zip(texts, gone, strict=True)], dtype=object)

    # Else Spark pushes filters on the new text below this step, and each task cuts its texts twice in twice the workers.
    cut = cut.asNondeterministic()
    gone = repeated_runs(docs, min_words)
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("_hash").alias("_text"), "_gone")
    rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64("text").alias("_key"))
    rows = rows.join(gone, F.col("_doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text")), "left")
    loses = F.col("_gone").isNotNull()
    text: Column = F.when(loses, cut(F.when(loses, F.col("_doc.text")), "_gone")).otherwise(F.col("_doc.text"))
    columns = [text.alias("text") if c == "text" else F.col(f"_doc.`{c}`") for c in docs.columns if c != "removed_lines"]
    return rows.select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without line runs that occurred before it."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))
