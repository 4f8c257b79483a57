"""Greedy longest-match piece counts of whole texts in one pass per word, without building the pieces."""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_START = "▁"
_KEPT_WORDS = 400_000
_KEPT_LENGTH = 64


class PieceCounter(dict):
    """Pieces per word by a vocabulary trie with failure links; recent words are remembered.

    A node's link leads to where matching goes on after the longest piece in its string
    was taken, and ``popped`` has the number of pieces taken by that step, so each
    character is read once. A character without a piece of its own counts as its bytes.
    """

    def __init__(self, pieces: tuple[str, ...]):
        super().__init__()
        cost = {c: len(c.encode()) for piece in pieces for c in piece} | dict.fromkeys(pieces, 1)
        self.children: list[dict[str, int]] = [{}]
        ends = [0]
        for piece, n in cost.items():
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    ends.append(0)
                node = self.children[node][c]
            ends[node] = n
        self.link, self.popped = [0] * len(ends), [0] * len(ends)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for c, node in self.children[parent].items():
                waiting.append(node)
                if ends[node]:
                    self.popped[node] = ends[node]
                    continue
                at, n = self.link[parent], self.popped[parent]
                while c not in self.children[at]:
                    n += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.children[at][c], n

    def __missing__(self, word: str) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = n = 0
        for c in WORD_START + word:
            while (below := children[node].get(c)) is None:
                if not node:
                    n += len(c.encode())
                    below = 0
                    break
                n += popped[node]
                node = link[node]
            node = below
        while node:
            n += popped[node]
            node = link[node]
        if len(word) <= _KEPT_LENGTH:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[word] = n
        return n


@lru_cache(maxsize=2)
def counter(pieces: tuple[str, ...]) -> PieceCounter:
    return PieceCounter(pieces)


def piece_counts(text: Column, pieces: list[str]) -> Column:
    """Struct of ``n_words`` and ``n_pieces`` of each whole text.

    Words are runs between white space; each is matched with a leading word-start mark,
    as in the vocabulary ``pieces``. NULL and empty texts have 0 of both. Equal texts
    have equal counts, in whatever row they stand.
    """
    vocabulary = tuple(p for p in pieces if p)

    @F.arrow_udf("n_words long, n_pieces long")
    def count(texts: pa.Array) -> pa.Array:
        pieces_of = counter(vocabulary)
        n_words, n_pieces = [], []
        for text in texts:
            found = (text.as_py() or "").split()
            n_words.append(len(found))
            n_pieces.append(sum(map(pieces_of.__getitem__, found)))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())], ["n_words", "n_pieces"])

    return count(text)
