"""A bounded table from distinct words to their token ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

#: Words that one Python worker remembers; the table is emptied when it is full.
TABLE_WORDS = 500_000


class WordTable:
    """Token ids of word sequences, where each word's ids do not depend on its neighbours.

    ``segment`` turns a list of words into the ids of each, as the bytes of 32-bit integers, and sees every word once,
    as long as the table has room for ``size`` words.
    """

    def __init__(self, segment: Callable[[list[str]], Iterable[bytes]], size: int = TABLE_WORDS):
        self.segment = segment
        self.size = size
        self.ids: dict[str, bytes] = {}

    def learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """The table with the ids of at least these words."""
        if len(self.ids) > self.size:
            self.ids = {}
        new = list(set(words).difference(self.ids))
        self.ids.update(zip(new, self.segment(new), strict=True))
        return self.ids

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each word list, joined by position, as 32-bit integers."""
        ids = self.learn(chain.from_iterable(texts))
        return [b"".join(map(ids.__getitem__, words)) for words in texts]
