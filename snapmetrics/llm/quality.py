"""Text quality by a generalised additive model: one lookup table per measure, and some per pair of measures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import training_rows

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+<=>@\\^_`{}~"
STOPS = b".,;:?"
MEASURES = ("length", "upper", "digits", "symbols", "stops", "shouts", "bars", "word_length", "distinct_words", "distinct_lines", "line_length", "beyond_ascii")
BINS = 32
COARSE = 8


def measures(text: str | None) -> list[float]:
    """Shares and mean lengths that describe a whole text; all zero for NULL and empty texts."""
    data = (text or "").encode()
    if not data:
        return [0.0] * len(MEASURES)
    size, tokens, lines = len(data), data.split(), data.split(b"\n")
    share = lambda kind: (size - len(data.translate(None, kind))) / size
    return [
        math.log(size),
        share(UPPER),
        share(DIGITS),
        share(SYMBOLS),
        share(STOPS),
        data.count(b"!") / size,
        data.count(b"|") / size,
        size / (len(tokens) + 1),
        len(set(tokens)) / (len(tokens) + 1),
        len(set(lines)) / len(lines),
        size / len(lines),
        1 - len(text) / size,
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """``edges`` cut each measure into bins; the tables have what each bin, or pair of coarse bins, adds."""

    edges: list[np.ndarray]
    start: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)], 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        found = self.bins(rows)
        total = self.start + self.tables[np.arange(len(self.edges)), found].sum(axis=1)
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[found[:, a] * COARSE // BINS, found[:, b] * COARSE // BINS]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree of ``depth`` splits along the bins adds to each, from the sums of gradients and curvatures."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
    if not depth or len(g) < 2 or gains.max() <= _gain(g.sum(), h.sum()) + 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    cut = int(gains.argmax()) + 1
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a grid into four: its gain, and what each cell gets."""
    best = (0.0, np.zeros_like(g))
    for i in range(1, len(g)):
        for j in range(1, len(g)):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            sums = [(g[p].sum(), h[p].sum()) for p in parts]
            gain = sum(_gain(*s) for s in sums)
            if gain > best[0]:
                values = np.zeros_like(g)
                for p, (x, y) in zip(parts, sums, strict=True):
                    values[p] = x / (y + 1)
                best = gain, values
    return best


def boost(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, n_pairs: int = 4, rate: float = 0.2) -> AdditiveModel:
    """Fit the tables in turn, one shallow tree each time; then those of the pairs that explain most of the rest.

    With no rows, or labels of one kind only, every text gets the share of ones (0.5 without rows).
    """
    width = len(MEASURES)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(rows[:, i], np.arange(1, BINS) / BINS)) if len(rows) else np.zeros(1) for i in range(width)]
    model = AdditiveModel(edges, math.log(share / (1 - share)), np.zeros((width, BINS)), [], np.zeros((0, COARSE, COARSE)))
    if len(set(labels.tolist())) < 2:
        return model
    found = model.bins(rows)
    total = np.full(len(rows), model.start)

    def slopes(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for i in range(width):
            step = rate * _tree(*slopes(found[:, i], BINS))
            model.tables[i] += step
            total += step[found[:, i]]
    coarse = found * COARSE // BINS
    cells = {(a, b): coarse[:, a] * COARSE + coarse[:, b] for a, b in combinations(range(width), 2)}
    grid = lambda pair: (x.reshape(COARSE, COARSE) for x in slopes(cells[pair], COARSE**2))
    pairs = sorted(cells, key=lambda pair: -_quarters(*grid(pair))[0])[:n_pairs]
    tables = np.zeros((len(pairs), COARSE, COARSE))
    for _ in range(rounds // 5):
        for table, pair in zip(tables, pairs, strict=True):
            step = rate * _quarters(*grid(pair))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return AdditiveModel(edges, model.start, model.tables, pairs, tables)


def fit(docs: DataFrame, labels: DataFrame, folds: int, fold: int, rows: int = 20_000) -> AdditiveModel:
    """Fit to the measures of about ``rows`` labelled documents at most, outside the held-out fold."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    train = training_rows(docs, labels, "quality", folds, fold, rows).select(measure("text").alias("x"), "label").collect()
    train.sort()
    return boost(np.array([r["x"] for r in train]).reshape(-1, len(MEASURES)), np.array([r["label"] for r in train], float))


def quality(text: Column, model: AdditiveModel) -> Column:
    """Score of each whole text from 0 to 1. NULL and empty texts are measured as zeros."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([measures(t.as_py()) for t in texts]).reshape(-1, len(MEASURES))), pa.float64())

    return score(text)
