"""Best-fit packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so documents and gaps are handled by size class. Going from
the longest class down, all documents of one length are matched at once: their successor among the gap classes is
the smallest gap that holds them, ranks decide which document gets which sequence, and the gaps shrink before the
next sweep. Only the number of pieces per length goes into the sweeps, whatever the corpus size; the pieces
themselves stay distributed and find their place by length and rank.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forkline.llm.tables import written
from forkline.llm.word_table import WordTable
from forkline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Texts handled at once, which bounds the memory of a worker.
TEXTS = 50
#: Whole words to remember where their parts are remembered too, from which they are put together at little cost.
JOINED_WORDS = 150_000
#: A run of Latin letters and the marks after it.
LETTERS_AND_MARKS = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?%&#*$]*)")
#: Control characters that Python takes for white space and tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and never joins what stands on both sides of it.

    Most new words are a known run of letters in another case or before another punctuation mark. If the tokenizer
    ignores case, keeps letters and marks apart and marks the ends of words, both parts are looked up on their own.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.closing = np.array([bool(end) and (p or "").endswith(end) for p in pieces])
        self.parts = WordTable(self._part_ids)
        probe = ["Stra\u00dfe.,", "\u00c9COLE!!", "it;", "A", "don#*", "queasuemi\u00f1?", "x<y"]
        joins = end and self._join(probe) == list(self._ids(probe))
        self.words = WordTable(self._join, JOINED_WORDS) if joins else WordTable(self._ids)

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (array("i", e.ids).tobytes() for e in encoded)

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that the tokenizer would neither change nor divide, found in one call."""
        ids = np.array(self.bare.encode_batch_fast([parts], is_pretokenized=True, add_special_tokens=False)[0].ids, np.int32)
        ends = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist()
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]

    def _join(self, words: list[str]) -> list[bytes]:
        found = list(map(LETTERS_AND_MARKS.fullmatch, words))
        letters = [m[1].lower() if m else "" for m in found]
        marks = [m[2] if m else "" for m in found]
        ids = self.parts.learn({*letters, *marks} - {""})
        others = iter(self._ids([w for w, m in zip(words, found, strict=True) if not m]))
        return [(ids[a] + ids[b] if b else ids[a]) if a else next(others) for a, b in zip(letters, marks, strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers; a null text has none."""
        return self.words.encode([(re.split("[ \\n]+", t) if any(c in t for c in SEPARATORS) else t.split()) if t else [] for t in texts])


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``text`` and cut each document, closed by an end id, into pieces of at most ``size`` tokens.

    Only the last piece of a document may be shorter. ``start`` counts the document's tokens before the piece and
    ``ids_crc32`` is the checksum of its little-endian 32-bit ids. A null text is empty and gives one end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, width = np.array([END_ID], np.int32).tobytes(), 4 * size
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)  # only these texts become Python strings
                rows = []
                for doc, ids in enumerate(_encoder(tokenizer_file).encode(part["text"].to_pylist())):
                    ids += end
                    rows += [(doc, k // width, k // 4, len(b := ids[k : k + width]) // 4, zlib.crc32(b)) for k in range(0, len(ids), width)]
                doc, piece, *others = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), *(pa.array(o, pa.int64()) for o in others)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name, kind in (("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids_crc32", LongType())):
        schema.add(name, kind)
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are of each.

    Each row says that the pieces of ``length`` with a rank from ``rank`` on fill sequences from ``sequence`` on,
    ``each`` pieces to a sequence, from ``offset`` on. Sequences with the same gap are kept as ranges, so the plan
    depends on the lengths that occur and not on the number of pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for gap in [*sorted(g for g in gaps if g >= length), size]:
            each = gap // length
            while left and (gaps[gap] or gap == size):
                if gaps[gap]:
                    first, n = gaps[gap].pop()
                else:
                    first, n = sequences, -(-left // each)
                    sequences += n
                plan.append((length, rank, first, each, size - gap))
                full = min(n, left // each)
                rest = left - full * each if full < n else 0
                gaps[gap - each * length].append((first, full)) if full else None
                if rest:
                    gaps[gap - rest * length].append((first + full, 1))
                if full + bool(rest) < n:
                    gaps[gap].append((first + full + bool(rest), n - full - bool(rest)))
                rank, left = rank + full * each + rest, left - full * each - rest
        gaps.pop(0, None)
    return pd.DataFrame(plan, columns=["length", "rank", "sequence", "each", "offset"], dtype="int64")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``.

    Pieces of one length are ranked within hash buckets, so no length lands in a single task. Sequences are filled
    without gaps from offset 0 and hold at most ``size`` tokens. Input columns of these names are replaced.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = written(pieces.select(F.struct(*names).alias("row"), F.col("length").cast("long").alias("_length"),
                                 F.xxhash64(*names).alias("_key")), "packing")
    buckets = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = kept.withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    sizes = kept.groupBy("_length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    counts = {r["_length"]: r["n"] for r in kept.groupBy("_length").agg(F.count("*").alias("n")).collect()}
    plan = plan_best_fit(counts, size)
    keys = np.rec.fromarrays([plan["length"], plan["rank"]], names="length,rank")
    order = np.argsort(keys, order=("length", "rank"))
    plan = plan.iloc[order].reset_index(drop=True)
    starts = plan.groupby("length").indices

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), np.int64)
        for n, rows in length.groupby(length).indices.items():
            own = starts[n]
            at[rows] = own[np.searchsorted(plan["rank"].to_numpy()[own], rank.to_numpy()[rows], side="right") - 1]
        hit = plan.iloc[at].reset_index(drop=True)
        past = rank.to_numpy() - hit["rank"]
        return pd.DataFrame({"sequence_id": hit["sequence"] + past // hit["each"],
                             "offset": hit["offset"] + past % hit["each"] * length.to_numpy()})

    within = Window.partitionBy("_length", "_bucket").orderBy("_key")
    ranked = kept.join(first, ["_length", "_bucket"]).withColumn("_rank", F.col("_first") + F.row_number().over(within) - 1)
    return ranked.withColumn("_place", place("_length", "_rank")).select("row.*", "_place.*")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of the documents with their place in the training sequences."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer_file))
