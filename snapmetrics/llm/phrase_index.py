"""Positional inverted index of a corpus, and the phrases of other texts that it contains.

The index is split by document: each row holds the postings of one block of documents,
so no term's list ever comes together in one place, however frequent the term is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .text import alnum_words

#: Words after which a block of documents is closed.
_BLOCK_WORDS = 1_000_000
#: Blocks that a task holds in memory while it writes or reads the stored index.
_BLOCKS_AT_ONCE = 4


def term_ids(found: Iterable[bytes]) -> np.ndarray:
    """64-bit hashes that stand for words in the index and in searches."""
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64).view(np.int64)


@dataclass(frozen=True)
class Phrases:
    """Windows of ``size`` words of the searched items: number of the item and ids of the words."""

    keys: pa.Array
    windows: list[tuple[int, tuple[int, ...]]]

    @classmethod
    def of(cls, keys: pa.Array, texts: Iterable[str | None], size: int) -> Phrases:
        """A text with fewer words is one window; a text without words has none."""
        windows: dict[tuple[int, tuple[int, ...]], None] = {}
        for number, text in enumerate(texts):
            found = term_ids(alnum_words(text)).tolist()
            for start in range(max(1, len(found) - size + 1) if found else 0):
                windows[number, tuple(found[start : start + size])] = None
        return cls(keys, list(windows))

    @property
    def terms(self) -> np.ndarray:
        return np.unique(np.array([t for _, window in self.windows for t in window], np.int64))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of every word of every whole text, one row per block of documents.

    ``doc_keys`` and ``n_words`` describe the documents, ``begins`` where each starts in
    the block's word positions; ``term`` lists the words' ids, ``until`` where the list
    of each ends in ``places``. NULL and empty texts are documents without words. One
    position is left free between documents, so no phrase reaches over it. The index knows
    nothing of later searches, so one serves them all.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"doc_keys array<{key_type}>, n_words array<int>, begins array<long>, term array<long>, until array<int>, places array<int>"

    def block(keys: list, ids: list[np.ndarray], words: Iterable[bytes]) -> dict[str, list]:
        n_words = np.array([len(x) for x in ids], np.int64)
        begins = np.cumsum(n_words + 1) - n_words - 1
        flat, term = np.concatenate(ids), term_ids(words)
        places = np.arange(len(flat)) + np.repeat(np.arange(len(ids)), n_words)
        order = np.argsort(flat.astype(np.uint16) if len(term) < 2**16 else flat, kind="stable")
        return {"doc_keys": [keys], "n_words": [n_words], "begins": [begins], "term": [term], "until": [np.cumsum(np.bincount(flat, minlength=len(term)))], "places": [places[order]]}

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, total, numbers = [], [], 0, defaultdict(count().__next__)
        to_schema = None
        for batch in batches:
            to_schema = to_schema or pa.schema(
                [("doc_keys", pa.list_(batch.schema.field("key").type)), ("n_words", pa.list_(pa.int32())), ("begins", pa.list_(pa.int64())), ("term", pa.list_(pa.int64())), ("until", pa.list_(pa.int32())), ("places", pa.list_(pa.int32()))]
            )
            for k, t in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                found = alnum_words(t.as_py())
                keys.append(k)
                ids.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                total += len(found) + 1
                if total >= _BLOCK_WORDS:
                    yield pa.RecordBatch.from_pydict(block(keys, ids, numbers), to_schema)
                    keys, ids, total, numbers = [], [], 0, defaultdict(count().__next__)
        if keys:
            yield pa.RecordBatch.from_pydict(block(keys, ids, numbers), to_schema)

    return rows.mapInArrow(post, schema)


def term_counts(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """Occurrences of each of ``terms`` in the whole corpus."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for term, until in zip(batch["term"], batch["until"], strict=True):
                ids, n = term.values.to_numpy(), np.diff(until.values.to_numpy(), prepend=0)
                wanted = np.isin(ids, terms)
                yield pa.RecordBatch.from_arrays([pa.array(ids[wanted]), pa.array(n[wanted].astype(np.int64))], ["term", "n"])

    found = index.select("term", "until").mapInArrow(lengths, "term long, n long")
    return {row.term: row.n for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def search(index: DataFrame, phrases: Phrases, item_type: str, reach: int = 20, near_terms: int = 4) -> DataFrame:
    """Where the phrases stand: ``doc_key``, ``item_key``, ``kind``, ``start`` and ``stop`` in words.

    ``exact``: runs of words covered by whole windows of the item; the lists of a window's
    terms are shifted by their offset in the window and intersected, the rarest first.
    ``near``: the ``near_terms`` rarest terms of a window lie within ``reach`` words of the
    rarest one in any order and in the same document, outside every exact match; a window
    with fewer distinct terms has no such matches.
    """
    key_type = index.schema["doc_keys"].dataType.elementType.simpleString()
    wanted = phrases.terms
    counts = term_counts(index, wanted)
    plans = []
    for item, window in phrases.windows:
        order = sorted(range(len(window)), key=lambda i: (counts.get(window[i], 0), i))
        if all(counts.get(t) for t in window):
            plans.append((item, len(window), [(window[i], i) for i in order]))
        elif len({t for t in window if counts.get(t)}) >= near_terms:
            plans.append((item, 0, [(window[i], i) for i in order if counts.get(window[i])]))

    def inside(x: np.ndarray, places: np.ndarray) -> np.ndarray:
        at = np.searchsorted(places, x)
        return places[np.minimum(at, len(places) - 1)] == x

    def find(postings: dict[int, np.ndarray], begins: np.ndarray, n_words: np.ndarray) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
        exact: dict[int, list[tuple[np.ndarray, int]]] = {}
        near: dict[int, list[np.ndarray]] = {}
        for item, length, terms in plans:
            if length and all(t in postings for t, _ in terms):
                starts = postings[terms[0][0]] - terms[0][1]
                for t, offset in terms[1:]:
                    if not len(starts):
                        break
                    starts = starts[inside(starts + offset, postings[t])]
                if len(starts):
                    exact.setdefault(item, []).append((starts, length))
            rarest = list(dict.fromkeys(t for t, _ in terms))[:near_terms]
            if len(rarest) == near_terms and all(t in postings for t in rarest):
                at = postings[rarest[0]]
                for t in rarest[1:]:
                    other = postings[t]
                    at = at[np.searchsorted(other, at + reach, side="right") > np.searchsorted(other, at - reach)]
                # The few places left are looked at again within the borders of their documents.
                doc = np.searchsorted(begins, at, side="right") - 1
                low, high = np.maximum(at - reach, begins[doc]), np.minimum(at + reach, begins[doc] + n_words[doc] - 1)
                together = np.ones(len(at), bool)
                for t in rarest[1:]:
                    together &= np.searchsorted(postings[t], high, side="right") > np.searchsorted(postings[t], low)
                at = at[together]
                if len(at):
                    near.setdefault(item, []).append(at)
        for item in sorted({*exact, *near}):
            start = stop = np.empty(0, np.int64)
            if item in exact:
                pairs = np.unique(np.concatenate([np.stack([s, s + n], 1) for s, n in exact[item]]), axis=0)
                ends = np.maximum.accumulate(pairs[:, 1])
                new = np.append(True, pairs[1:, 0] > ends[:-1])
                start, stop = pairs[new, 0], ends[np.append(new[1:], True)]
                yield item, "exact", start, stop
            if item in near:
                at = np.unique(np.concatenate(near[item]))
                free = np.searchsorted(start, at, side="right") == np.searchsorted(stop, at, side="right")
                yield item, "near", at[free], at[free] + 1

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = {name: batch[name][row].values for name in batch.schema.names}
                begins = values["begins"].to_numpy()
                term, until, places = (values[name].to_numpy() for name in ("term", "until", "places"))
                postings = {int(term[i]): places[until[i - 1] if i else 0 : until[i]] for i in np.flatnonzero(np.isin(term, wanted))}
                for item, kind, start, stop in find(postings, begins, values["n_words"].to_numpy()):
                    doc = np.searchsorted(begins, start, side="right") - 1
                    columns = [values["doc_keys"].take(pa.array(doc)), phrases.keys.take(pa.array(np.full(len(doc), item))), pa.array([kind] * len(doc), pa.string()), pa.array(start - begins[doc], pa.int64()), pa.array(stop - begins[doc], pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_key", "item_key", "kind", "start", "stop"])

    return index.mapInArrow(match, f"doc_key {key_type}, item_key {item_type}, kind string, start long, stop long")


def phrase_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", size: int = 10, words_at_once: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """Documents with their number of words, and every match of an item in them.

    The first frame has ``doc_key`` and ``n_words`` for each row of ``docs``; the second
    ``doc_key``, ``item_key``, ``kind``, ``start`` and ``stop`` (see :func:`search`).
    Windows have ``size`` words. The searched items are held in memory in parts of about
    ``words_at_once`` words, one part after the other, each searched in the same stored index;
    so their number is not limited.
    Items with a NULL or empty text, or without words, match nothing.
    """
    items = items.select(F.col(item_key).alias("item_key"), F.col(item_text).alias("item_text"))
    chars = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    parts = 1 + chars // (6 * words_at_once)
    item_type = items.schema["item_key"].dataType.simpleString()
    index = stored(build_index(docs, key, text), "phrase-index", _BLOCKS_AT_ONCE)
    found = []
    for part in range(parts):
        here = items.where(F.pmod(F.xxhash64("item_key", "item_text"), F.lit(parts)) == part).toArrow()
        phrases = Phrases.of(here["item_key"].combine_chunks(), here["item_text"].to_pylist(), size)
        matches = search(index, phrases, item_type)
        found.append(matches if parts == 1 else stored(matches, "phrase-matches"))
    documents = index.select(F.explode(F.arrays_zip("doc_keys", "n_words")).alias("x")).select(F.col("x.doc_keys").alias("doc_key"), F.col("x.n_words").cast("long").alias("n_words"))
    return documents, reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document is benchmark text, one row per ``doc_id``.

    ``n_hit`` counts the document's words inside any occurrence of a window, ``items`` has
    the sorted ids of the items with such windows, ``n_near`` the number of places where
    only a window's rarest words stand close together. Documents without words or matches
    have zeros and an empty list. Rows that share a ``doc_id`` are counted as one document.
    """
    documents, found = phrase_matches(docs, items, size=size)
    span = F.struct("start", "stop")
    each = found.groupBy("doc_key").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "exact", span))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "exact", F.col("item_key").cast("string")))).alias("items"),
        F.count_if(F.col("kind") == "near").alias("n_near"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], s["stop"]).alias("upto"),
        ),
    )["n"]
    each = each.select("doc_key", covered.alias("n_hit"), "items", "n_near")
    documents = documents.groupBy("doc_key").agg(F.sum("n_words").alias("n_words"))
    return documents.join(each, documents["doc_key"].eqNullSafe(each["doc_key"]), "left").select(
        documents["doc_key"].alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
    )
