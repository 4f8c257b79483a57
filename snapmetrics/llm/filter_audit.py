"""What each document filter removes, alone and after others, in every order of the filters.

Each text is read once by a table-driven automaton. Then only counts are kept of documents that
fail the same filters; all orders follow from how many documents survive each set of filters.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: A: few words. B: few different words. C: many capitals. D: symbols. E: copy of an earlier text.
FILTERS = "ABCDE"
ALL = 2 ** len(FILTERS) - 1
#: Orders of the other filters in which so many (0 to 4) of them come before a filter.
ORDERS_AFTER = (24, 6, 4, 6, 24)

WORD_STARTS, WORD_ENDS, CAPITAL, SYMBOL, CHARACTER = 1, 2, 4, 8, 16


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """State after each byte (0 between words, 1 inside one), and signals sent for each state before and byte."""
    byte = np.arange(256)
    after = (~np.isin(byte, list(b" \t\n\r\x0b\x0c"))).astype(np.uint8)
    signs = CAPITAL * ((byte >= 65) & (byte <= 90)) + SYMBOL * np.isin(byte, list(b"#$%&*|")) + CHARACTER * (byte >> 6 != 2)
    return after, np.concatenate([signs + WORD_STARTS * after, signs + WORD_ENDS * (1 - after)]).astype(np.uint8)


AFTER, SIGNALS = _tables()
_HAS = (np.arange(32)[:, None] >> np.arange(5)) & 1


def scan(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, different words, capitals A-Z, code points and symbols of a whole text, in one pass over its UTF-8 bytes.

    The state before a byte depends on the byte before it only, so the tables are applied to
    all bytes at once. The words go into a hash set, which compares whole words where hashes are equal.
    """
    data = (text or "").encode()
    code = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(code) + 1, np.uint16)
    inside[1:] = AFTER[code]
    sent = SIGNALS[(inside[:-1] << 8) + code]
    starts, _, capitals, symbols, characters = (np.bincount(sent, minlength=32) @ _HAS).tolist()
    first, last = np.flatnonzero(sent & WORD_STARTS).tolist(), np.flatnonzero(sent & WORD_ENDS).tolist()
    if inside[-1]:
        last.append(len(data))
    different = {data[a:b] for a, b in zip(first, last, strict=True)}
    return starts, len(different), capitals, characters, symbols


def scanned(text: Column) -> Column:
    """Struct of what :func:`scan` counts in each text."""

    @F.arrow_udf("words long, different long, capitals long, characters long, symbols long")
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([scan(t.as_py()) for t in texts], np.int64).reshape(-1, 5)
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["words", "different", "capitals", "characters", "symbols"])

    return counts(text)


def _bits(conditions: dict[str, Column]) -> Column:
    """The filters whose condition holds, as bits of one number."""
    return sum((F.when(c, 1 << FILTERS.index(name)).otherwise(0) for name, c in conditions.items()), F.lit(0))


def failures(docs: DataFrame, labels: DataFrame, part: str, key: str, text: str) -> DataFrame:
    """``docs``, ``good`` and ``toxic`` documents for each ``part`` and set of filters that they fail (``failed``)."""
    whole = F.coalesce(text, F.lit(""))
    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), F.col(key).alias("doc_id"), F.unhex(F.sha2(whole, 256)).alias("body"), scanned(F.col(text)).alias("s"))
    alone = {
        "A": F.col("s.words") < 200,
        "B": 100 * F.col("s.different") < 50 * F.col("s.words"),
        "C": 100 * F.col("s.capitals") > 2 * F.col("s.characters"),
        "D": F.col("s.symbols") > 0,
    }
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = rows.select("part", "doc_id", "body", _bits(alone).alias("failed")).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    same = ["body", "failed", "part", "good", "toxic"]
    rows = rows.groupBy("doc_id", *same).agg(F.count("*").alias("docs"))
    copies = rows.groupBy(same).agg(F.sum("docs").alias("docs"), F.min(F.struct(F.isnull("doc_id").alias("keyless"), "doc_id", "docs")).alias("first"))
    copies = stored(copies, "text-copies")
    # All rows of a text count as copies; those of its smallest key are then taken off and counted as originals.
    firsts = copies.groupBy("body", "failed").agg(F.min(F.struct("first", "part", "good", "toxic")).alias("o")).select("failed", "o.part", "o.good", "o.toxic", F.col("o.first.docs").alias("docs"))
    copied = F.col("failed").bitwiseOR(F.lit(1 << FILTERS.index("E"))).alias("failed")
    counted = [copies.select("part", copied, "good", "toxic", "docs"), firsts.select("part", copied, "good", "toxic", (-F.col("docs")).alias("docs")), firsts.select("part", "failed", "good", "toxic", "docs")]
    both = counted[0].unionByName(counted[1]).unionByName(counted[2])
    return both.groupBy("part", "failed").agg(F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.col(c)).alias(c) for c in ("good", "toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``: what the filter at that step removes there.

    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant`` ones fail its filter but went
    earlier, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are removed documents that any of their
    labels calls so. ``shapley`` has the documents that the filter removes in all orders together.
    NULL texts are empty and a NULL part is the empty string. Rows that share the smallest key of a text are no copies; if they
    lie in several parts, those outside the first part are. Rows with a NULL key are copies of any row with a key. No documents, no rows.
    """
    counts = failures(docs, labels, part, key, text)
    # Documents that survive each set of filters (a number from 0 to 31), whatever their order.
    passes = F.col("failed").bitwiseAND(F.col("tried")) == 0
    survivors = counts.withColumn("tried", F.explode(F.sequence(F.lit(0), F.lit(ALL)))).groupBy("part", "tried")
    survivors = survivors.agg(*(F.sum(F.when(passes, F.col(c)).otherwise(0)).alias(c) for c in ("docs", "good", "toxic")))
    parts = survivors.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("tried", "docs", "good", "toxic"))).alias("left"))

    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = parts.select("part", "left", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    steps = steps.withColumns({"before": _bits({f: F.contains(earlier, F.lit(f)) for f in FILTERS}), "own": _bits({f: letter == f for f in FILTERS})})

    def left(tried: Column, what: str = "docs") -> Column:
        return F.get("left", tried)[what]

    before, own = F.col("before"), F.col("own")
    after, others = before.bitwiseOR(own), own.bitwiseXOR(F.lit(ALL))
    removed = left(before) - left(after)
    weights = F.array(*map(F.lit, ORDERS_AFTER))
    in_all_orders = F.aggregate(
        F.filter("left", lambda s: s["tried"].bitwiseAND(own) == 0),
        F.lit(0).cast("long"),
        lambda total, s: total + F.get(weights, F.bit_count(s["tried"])) * (s["docs"] - left(s["tried"].bitwiseOR(own))),
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        left(after).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(own) - removed).alias("redundant"),
        (left(others) - left(F.lit(ALL))).alias("unique_fails"),
        (left(before, "good") - left(after, "good")).alias("good_lost"),
        (left(before, "toxic") - left(after, "toxic")).alias("toxic_lost"),
        in_all_orders.alias("shapley"),
    )
