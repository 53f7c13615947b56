"""SentencePiece encoding and decoding through a table of distinct marked words.

A model whose pieces never continue past a white-space marker segments every marked word (its leading markers and
the characters up to the next marker) on its own. So each task keeps a table from marked word to ids, segments
only words that the table lacks, and joins a text's ids back by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.word_table import WordTable
from forkline.sources.tables import read_table

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: Texts handled at once, which bounds the memory of a worker.
TEXTS = 500


class PieceEncoder:
    """Ids of texts by one model, equal to the library's own for every text."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.splits = not any(MARKER in p.lstrip(MARKER) for p in pieces) and self._keeps_spaces()
        self.table = WordTable(self._segment)

    def _keeps_spaces(self) -> bool:
        """Whether the model leaves texts as they are, but for the marker it puts first."""
        odd = " a  \ufb01  A\te\u0301 "
        return self.model.decode(self.model.encode(odd)) == odd

    def _segment(self, marked: list[str]) -> Iterator[bytes]:
        """The library puts the first marker itself, except before an empty text."""
        ids = self.model.encode([w[1:] for w in marked], num_threads=1)
        return (array("i", x or [self.model.piece_to_id(MARKER)]).tobytes() for x in ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.splits:
            return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        marked = [MARKED_WORD.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        return [np.frombuffer(ids, np.int32) for ids in self.table.encode(marked)]


@cache
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(text: Column | str, model_file: str) -> Column:
    """Piece ids of a text column as ``array<int>``, without begin or end ids; a null text is empty."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = texts.fillna("").tolist()
            ids = [x for k in range(0, len(rows), TEXTS) for x in _encoder(model_file).encode(rows[k : k + TEXTS])]
            yield pd.Series(ids, dtype=object)

    return encode(text)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Text of a column of piece ids; null or no ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([_encoder(model_file).model.decode(r.tolist()) if r is not None and len(r) else "" for r in rows], dtype=object)

    return decode(ids)


def piece_round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both show whether two runs or models agree."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    # Both ways in one step: ids of whole batches never go back to the JVM, and a task needs one worker.
    def round_trip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at : at + TEXTS]
                ids = [x.tolist() for x in encoder.encode(part["text"].fillna("").tolist())]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "n_tokens": [len(x) for x in ids],
                    "ids_sha256": [digest(",".join(map(str, x))) for x in ids],
                    "decoded_sha256": [digest(encoder.model.decode(x) if x else "") for x in ids],
                })

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInPandas(round_trip, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
