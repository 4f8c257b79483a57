"""Toxicity of whole texts: disguised words are restored first, then searched for learned word beginnings.

Restoring treats a disguised word as a clean one sent through a noisy channel that swaps
letters for look-alikes, repeats them or puts separators between them. A character
language model counted over the whole corpus tells which clean word is likeliest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import training_rows

#: Letters that each symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiouy", "€": "e"}
_SYMBOLS = re.escape("".join(LOOKALIKES))
#: Words with symbols before a letter, words with a letter three times in a row, and single letters in a row.
DISGUISED = re.compile(
    rf"(?<![\w{_SYMBOLS}])(?:[^\W\d_]*+[{_SYMBOLS}]++[^\W\d_][\w{_SYMBOLS}]*+|[^\W\d_]*?([^\W\d_])\1\1\w*+|[\w{_SYMBOLS}](?:[ ._*-][\w{_SYMBOLS}]){{3,}}+(?![\w{_SYMBOLS}]))"
)
WORD = re.compile(r"[^\W\d_]+")
#: Letters a to z are 1 to 26, other letters 27, everything between words 0.
N_CLASSES = 28
_BEGINNINGS = (3, 4, 5, 6)
_KEPT_WORDS = 100_000


def _classes() -> np.ndarray:
    table = np.full(0x110000, 27, np.uint8)
    table[:128] = 0
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    return table


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each letter after the two before it, over all texts; at most 28^3 counts are gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = _classes(), np.zeros(N_CLASSES**3, np.int64)
        for batch in batches:
            for t in batch.column(0):
                c = classes[np.frombuffer((" " + (t.as_py() or "") + " ").encode("utf-32-le"), np.uint32)].astype(np.int32)
                first = np.append(0, c[:-2])
                first[c[:-1] == 0] = 0
                total += np.bincount((first * N_CLASSES + c[:-1]) * N_CLASSES + c[1:], minlength=N_CLASSES**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["place", "n"])

    counts = np.full(N_CLASSES**3, 0.1)
    for row in docs.select(F.col(text)).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row["place"]] += row["n"]
    counts = counts.reshape(N_CLASSES, N_CLASSES, N_CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer(dict):
    """Likeliest clean word for each disguised one; recent words are remembered."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model.tolist()

    def __missing__(self, disguised: str) -> str:
        plain = re.sub(r"[ ._-]|(?<=\w)\*(?=\w\*|\w$)", "", disguised) if re.fullmatch(r".(?:[ ._*-].)+", disguised) else disguised
        # The best way to each pair of last letters: its log probability, and its letters as a chain back to the start.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for run in re.finditer(r"(.)\1*", plain, re.DOTALL):
            choices = []
            for letter in LOOKALIKES.get(run[1], run[1]):
                cost = -1.0 if run[1] in LOOKALIKES else 0.0
                choices.append((cost - (len(run[0]) > 1), letter))
                if len(run[0]) > 1:
                    choices.append((cost - (len(run[0]) > 2), letter * 2))
            following: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (log, chain) in paths.items():
                for cost, letters in choices:
                    total, x, y = log + cost, a, b
                    for letter in letters:
                        c = ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0
                        total += self.model[x][y][c]
                        x, y = y, c
                    if (x, y) not in following or total > following[x, y][0]:
                        following[x, y] = total, (letters, chain)
            paths = following
        last = max(paths, key=lambda pair: (paths[pair][0] + self.model[pair[0]][pair[1]][0], pair))
        chain, found = paths[last][1], []
        while chain:
            letters, chain = chain
            found.append(letters)
        word = "".join(reversed(found))
        if len(disguised) <= 64:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[disguised] = word
        return word


def word_set(text: str | None, restore: Restorer) -> set[str]:
    """Distinct lower-cased words of a text, and the words behind its disguised ones."""
    text = (text or "").lower()
    found = set(WORD.findall(text))
    for match in DISGUISED.finditer(text):
        found.update(WORD.findall(restore[match[0]]))
    return found


def beginnings(words: set[str]) -> set[str]:
    """The words, each with an end mark, and their first 3 to 6 letters.

    Beginnings that two, or three, distinct words share are there once more with that number.
    """
    found = {f"{w}$" for w in words}
    for n in _BEGINNINGS:
        shared = Counter(w[:n] for w in words if len(w) >= n)
        found.update(shared)
        found.update(f"{x}{least}" for x, times in shared.items() if times > 1 for least in (2, 3) if times >= least)
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Character model for restoring, and the share of toxic texts among those with each learned word beginning."""

    letters: np.ndarray
    shares: dict[str, float] = field(default_factory=dict)
    base: float = 0.01

    @cached_property
    def starts(self) -> set[str]:
        return {x.rstrip("$23")[:3] for x in self.shares}

    def score(self, restore: Restorer, text: str | None) -> float:
        clean = 1 - self.base
        words = {w for w in word_set(text, restore) if w[:3] in self.starts}
        for found in self.shares.keys() & beginnings(words):
            clean *= 1 - self.shares[found]
        return 1 - clean


def fit(docs: DataFrame, labels: DataFrame, folds: int, fold: int, rows: int = 20_000, least: int = 3) -> ToxicityModel:
    """Learn from about ``rows`` labelled documents at most outside the held-out fold.

    Word beginnings that stand in at least ``least`` toxic texts, nine in ten of all texts
    that have them, are taken one after another as long as each explains ``least`` more
    toxic texts. A text with several labels counts as toxic if one of them says so. Without toxic labels the model knows none and gives every text the base score.
    """
    letters = character_model(docs)
    train = training_rows(docs, labels, "toxic", folds, fold, rows).groupBy("text").agg(F.max("label").alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, seen = Restorer(letters), (Counter(), Counter())
        for batch in batches:
            for t, toxic in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                seen[toxic > 0].update(beginnings(word_set(t.as_py(), restore)))
        found = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([seen[i][x] for x in found], pa.int64()) for i in (1, 0))], ["beginning", "toxic", "clean"])

    counted = train.mapInArrow(count, "beginning string, toxic long, clean long").groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sure = counted.where((F.col("toxic") >= least) & (F.col("toxic") >= 9 * F.col("clean")))
    candidates = {r["beginning"]: (r["toxic"], r["clean"]) for r in sure.collect()}

    @F.arrow_udf("array<string>")
    def among(texts: pa.Array) -> pa.Array:
        restore = Restorer(letters)
        return pa.array([sorted(candidates.keys() & beginnings(word_set(t.as_py(), restore))) for t in texts], pa.list_(pa.string()))

    open_texts = [set(r[0]) for r in train.where("label > 0").select(among("text")).collect()]
    shares: dict[str, float] = {}
    while True:
        gains = Counter(x for found in open_texts for x in found)
        best = max(gains, key=lambda x: (gains[x], len(x), x), default=None)
        if best is None or gains[best] < least:
            return ToxicityModel(letters, shares)
        toxic, clean = candidates[best]
        shares[best] = toxic / (toxic + clean + 1)
        open_texts = [found for found in open_texts if best not in found]


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; NULL and empty texts have the base score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        restore = Restorer(model.letters)
        return pa.array([model.score(restore, t.as_py()) for t in texts], pa.float64())

    return score(text)
