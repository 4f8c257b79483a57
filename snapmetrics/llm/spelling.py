"""Spelling variants: the words of a corpus that are one letter apart, each led to its most frequent form.

One inserted, removed or replaced letter changes the letter counts of a word by two at most,
so near words lie close together in the space of letter counts. K-d trees find them there,
one pair of word lengths at a time; the order of the letters decides in the end. The space of
a frequent length is cut into cells, so that no task holds all its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .text import LOWER

#: Runs of the letters a-z and U+00C0 to U+00FF, as UTF-8 bytes.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Letters with the same last five bits share a count, which never makes two words look farther apart.
COUNTS = 32
#: Words that one cell may hold, as estimated from a sample of at most SAMPLE words.
CELL = 50_000
SAMPLE = 200_000
#: Lower and upper corner of the box around all letter counts.
SPACE = np.zeros(2, np.uint64), ~np.zeros(2, np.uint64)
_STEPS = 2**30
_LEAF = 64
_BLOCK = 32_768
_PAIR_BYTES = 2**24


def word_counts(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3) -> DataFrame:
    """``word`` and ``n`` for each word of at least ``letters`` letters that occurs ``times`` or more.

    Words are runs of the letters a-z and U+00C0 to U+00FF after A-Z became lower case. NULL texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for t in batch.column(0):
                if t.is_valid:
                    found.update(RUN.findall(t.as_py().encode().translate(LOWER)))
            words = [w.decode() for w in found]
            keep = [i for i, w in enumerate(words) if len(w) >= letters]
            numbers = list(found.values())
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in keep], pa.string()), pa.array([numbers[i] for i in keep], pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def letters_of(words: list[str], length: int) -> np.ndarray:
    """One row of letters per word; all words have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each kind of letter occurs in each word, up to 4 times, as 128 bits.

    A count of 3 is written 1110, so the steps between two rows of counts are the bits in which they differ.
    """
    rows = np.arange(len(letters))[:, None] * COUNTS
    counts = np.bincount((rows + (letters & 31)).ravel(), minlength=len(letters) * COUNTS).reshape(-1, COUNTS, 1)
    return np.packbits((counts > np.arange(4)).reshape(-1, 4 * COUNTS), axis=1).view(np.uint64)


def bits_set(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes[..., 0]) + np.bitwise_count(codes[..., 1])


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Steps from each point to the box between ``low`` and ``high``."""
    return bits_set((low & ~points) | (points & ~high))


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The count that cuts the points most evenly, as one bit, and which points reach it. None if all are equal."""
    bits = np.unpackbits(points.view(np.uint8), axis=1)
    uneven = np.abs(bits.mean(axis=0, dtype=np.float32) - 0.5)
    best = int(uneven.argmin())
    upper = bits[:, best].astype(bool)
    if upper.all() or not upper.any():
        return None
    return np.packbits(np.arange(4 * COUNTS) == best).view(np.uint64), upper


class CountTree:
    """K-d tree over letter counts. Each node knows the box that its words fill."""

    def __init__(self, points: np.ndarray):
        self.points, self.nodes = points, []
        grow = [(np.arange(len(points)), None)]
        while grow:
            own, parent = grow.pop()
            inside = points[own]
            if parent is not None:
                self.nodes[parent][3].append(len(self.nodes))
            self.nodes.append((np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside), own, []))
            if len(own) > _LEAF and (found := halves(inside)):
                upper = found[1]
                grow += [(own[~upper], len(self.nodes) - 1), (own[upper], len(self.nodes) - 1)]

    def within(self, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of all points of ``asked`` and of the tree that are ``radius`` steps apart at most, in parts."""
        visits = [(0, np.arange(len(asked)))]
        while visits:
            node, who = visits.pop()
            low, high, own, children = self.nodes[node]
            who = who[box_distance(asked[who], low, high) <= radius]
            if children:
                visits += [(child, who) for child in children]
            elif len(who):
                left, right = np.nonzero(bits_set(asked[who][:, None] ^ self.points[own]) <= radius)
                yield who[left], own[right]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one inserted, removed or replaced letter separates the words in each row of ``a`` and ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] < b.shape[1]:
        a, b = b, a
    start = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return start + end >= b.shape[1]


def near_pairs(asked: np.ndarray, words: np.ndarray, tree: CountTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the rows of ``asked`` and ``words`` that are one edit apart, in parts."""
    radius = 2 if asked.shape[1] == words.shape[1] else 1
    at_once = max(1, _PAIR_BYTES // words.shape[1])
    for first in range(0, len(asked), _BLOCK):
        block = asked[first : first + _BLOCK]
        for left, right in tree.within(letter_counts(block), radius):
            for i in range(0, len(left), at_once):
                x, y = left[i : i + at_once], right[i : i + at_once]
                near = one_edit(block[x], words[y])
                yield x[near] + first, y[near]


def cells(sample: list[str], share: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each word length in the sample, the lower and upper corners of boxes that fill the space.

    A box is halved while ``share`` says that it has more than ``CELL`` words of the whole vocabulary.
    """
    plan = {}
    for length in sorted({len(w) for w in sample}):
        points = letter_counts(letters_of([w for w in sample if len(w) == length], length))
        done, grow = [], [(points, *SPACE)]
        while grow:
            own, low, high = grow.pop()
            found = halves(own) if len(own) > CELL * share else None
            if found is None:
                done.append((low, high))
                continue
            bit, upper = found
            grow += [(own[~upper], low, high & ~bit), (own[upper], low | bit, high)]
        plan[length] = np.array([low for low, _ in done]), np.array([high for _, high in done])
    return plan


def cells_of(word: Column, plan: dict[int, tuple[np.ndarray, np.ndarray]]) -> Column:
    """Struct of the cell that holds a word (``own``) and of all cells that may hold near words (``search``)."""
    @F.arrow_udf("own long, search array<long>")
    def place(words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        own, search = [0] * len(texts), [[] for _ in texts]
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(texts):
            by_length.setdefault(len(w), []).append(i)
        for length, who in by_length.items():
            points = letter_counts(letters_of([texts[i] for i in who], length))
            for other in (length - 1, length, length + 1):
                for number, (low, high) in enumerate(zip(*plan.get(other, ([SPACE[0]], [SPACE[1]])), strict=True)):
                    steps, cell = box_distance(points, low, high), other << 32 | number
                    for i in np.flatnonzero(steps <= (2 if other == length else 1)).tolist():
                        search[who[i]].append(cell)
                    if other == length:
                        for i in np.flatnonzero(steps == 0).tolist():
                            own[who[i]] = cell
        return pa.StructArray.from_arrays([pa.array(own, pa.int64()), pa.array(search, pa.list_(pa.int64()))], ["own", "search"])

    return place(word)


def _near_in_cell(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    """For each word that looks into a cell: how many near words it finds there, and the most frequent."""
    length = key[0].as_py() >> 32
    held = rows.filter(rows["held"])
    asking = rows.filter(pa.compute.invert(rows["held"]))
    names, times = held["word"].to_pylist(), held["n"].to_numpy()
    found: dict[str, list] = {"word": [], "n_near": [], "form": [], "form_n": []}
    if names:
        # The most frequent words come first, those of equal frequency in the order of their letters.
        order = sorted(range(len(names)), key=lambda i: (-times[i], names[i]))
        names, times = [names[i] for i in order], times[order]
        letters = letters_of(names, length)
        tree = CountTree(letter_counts(letters))
        words = asking["word"].to_pylist()
        for size in {len(w) for w in words}:
            own = [w for w in words if len(w) == size]
            n_near, best = np.zeros(len(own), np.int64), np.full(len(own), len(names))
            for who, near in near_pairs(letters_of(own, size), letters, tree):
                n_near += np.bincount(who, minlength=len(own))
                np.minimum.at(best, who, near)
            for i in np.flatnonzero(n_near).tolist():
                for column, value in zip(found.values(), (own[i], int(n_near[i]), names[best[i]], int(times[best[i]])), strict=True):
                    column.append(value)
    return pa.table(found, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with near words among ``words``: their number ``n_near``, and the most frequent as ``form``, ``form_n``.

    ``words`` has distinct words with their frequency ``n``. Near words differ by exactly one inserted, removed
    or replaced letter. Of equally frequent ones the first in code-point order is taken.
    """
    share = min(1.0, SAMPLE / max(1, words.count()))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(_STEPS)) < int(share * _STEPS)).select("word")
    plan = cells([r["word"] for r in sample.collect()], share)
    placed = words.select("word", "n", cells_of(F.col("word"), plan).alias("c"))
    held = F.array(F.struct(F.col("c.own").alias("cell"), F.lit(True).alias("held")))
    asking = F.transform("c.search", lambda cell: F.struct(cell.alias("cell"), F.lit(False).alias("held")))
    rows = placed.select("word", "n", F.inline(F.concat(held, asking)))
    # The work per cell is large and its rows are few, so the number of tasks follows the cells, not the bytes.
    tasks = sum(len(low) for low, _ in plan.values()) + 1
    found = rows.repartition(tasks, "cell").groupBy("cell").applyInArrow(_near_in_cell, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rare"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.rare")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for the words of ``forms`` (``word``, ``form``): where the forms lead in the end.

    Each round doubles the steps taken, and forms never lead in circles, as each is more frequent than its word.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "spelling-roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_groups(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the texts with its frequency ``n``, the number of near words ``n_near`` and its ``form`` and ``root``.

    See :func:`word_counts` for the words. A word's ``form`` is its most frequent near word, if that is at least
    ``ratio`` times as frequent (``form_n``); else both are NULL. ``root`` is the last form that forms lead to,
    the word itself if it has none: words with one root are spellings of one word. NULL and empty
    texts and empty tables have no words.
    """
    words = stored(word_counts(docs, text, letters, times), "spelling-words")
    near = words.join(near_words(words), "word", "left")
    better = F.col("form_n") >= ratio * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(better, F.col(c)).alias(c) for c in ("form", "form_n")))
    near = stored(near, "spelling-forms")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
