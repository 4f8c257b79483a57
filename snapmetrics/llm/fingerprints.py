"""Context-triggered piecewise fingerprints of whole texts, and how alike two of them are.

A rolling hash over seven bytes ends a piece wherever it hits a multiple of the block
size, so an edit changes the pieces around it only. Each piece gives one character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARACTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WIDTH = 7
LONGEST = 64


def _signature(rolled: np.ndarray, bits: int) -> str:
    mask = np.uint32((1 << bits) - 1)
    starts = np.flatnonzero((rolled & mask) == 0) + 1
    starts = np.append(0, starts[starts < len(rolled)])
    summed = np.add.reduceat((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D), starts, dtype=np.uint32)
    return CHARACTERS[(summed * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the block size`` of a text; NULL counts as empty.

    The block size is the smallest power of two with which the text has at most 64 pieces.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return "1::"
    rolled = np.zeros(len(data), np.uint32)
    wide = data.astype(np.uint32) + np.uint32(1)
    for back in range(min(WIDTH, len(data))):
        rolled[back:] += wide[: len(data) - back] * np.uint32(pow(0x01000193, back + 1, 2**32))
    rolled ^= rolled >> np.uint32(16)
    rolled *= np.uint32(0x7FEB352D)
    rolled ^= rolled >> np.uint32(15)
    bits = 0
    left = rolled
    while len(left) >= LONGEST and bits < 31:
        bits += 1
        left = left[(left & np.uint32((1 << bits) - 1)) == 0]
    return f"{1 << bits}:{_signature(rolled, bits)}:{_signature(rolled, bits + 1)}"


def _edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Edit distance of each pair of strings of at most 64 characters, one bit per character of ``left``."""
    a = np.array([s.encode() for s in left], f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
    b = np.array([s.encode() for s in right], f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
    n, m = (np.array([len(s) for s in x], np.int64) for x in (left, right))
    one = np.uint64(1)
    last = one << np.maximum(n - 1, 0).astype(np.uint64)
    up, down = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), np.uint64)
    score = n.copy()
    for j in range(int(m.max(initial=0))):
        same = np.packbits(a == b[:, j : j + 1], axis=1, bitorder="little").view("<u8")[:, 0]
        diagonal = (((same & up) + up) ^ up) | same | down
        plus, minus = down | ~(diagonal | up), up & diagonal
        score += np.where(j < m, ((plus & last) != 0).astype(np.int64) - ((minus & last) != 0), 0)
        plus, minus = (plus << one) | one, minus << one
        up, down = minus | ~(diagonal | plus), plus & diagonal
    return np.where(n == 0, m, score)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """From 0 to 1: 1 less the edit distance over the longer signature, at a block size both prints have.

    Prints without a common block size have 0, equal prints 1.
    """
    best = np.array([float(x == y) for x, y in zip(left, right, strict=True)])
    row, a, b = [], [], []
    for i, (x, y) in enumerate(zip(left, right, strict=True)):
        if x != y:
            size, *own = x.split(":")
            other_size, *other = y.split(":")
            mine = dict(zip((int(size), 2 * int(size)), own, strict=True))
            for at, signature in zip((int(other_size), 2 * int(other_size)), other, strict=True):
                if at in mine and (mine[at] or signature):
                    row.append(i)
                    a.append(mine[at])
                    b.append(signature)
    if row:
        longer = np.maximum([len(s) for s in a], [len(s) for s in b])
        np.maximum.at(best, row, 1 - _edit_distances(a, b) / longer)
    return best


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (a number), ``text`` and ``next_text``, the text of the row with the next larger key.

    NULL keys come first, rows with equal keys are ordered by text, and after the last row
    follows the first. Each partition holds a range of keys and a copy of the row that
    comes after it.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) or []) if parts > 1 else np.empty(0)

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        found = np.searchsorted(cuts, keys.fill_null(0).to_numpy(zero_copy_only=False), side="right")
        return pa.array(np.where(keys.is_null().to_numpy(zero_copy_only=False), 0, found), pa.int32())

    placed = rows.withColumn("part", part_of("doc_id"))
    firsts = placed.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).getField("doc_id").alias("first")).orderBy("part").collect()
    before = F.lit(None).cast("int")
    for i, row in enumerate(firsts):
        before = F.when(F.col("doc_id").eqNullSafe(F.lit(row["first"])), F.lit(firsts[i - 1]["part"])).otherwise(before)
    copies = F.explode(F.filter(F.array(F.struct(F.col("part").alias("at"), F.lit(False).alias("after")), F.struct(before.alias("at"), F.lit(True).alias("after"))), lambda x: x["at"].isNotNull()))
    spread = placed.select("doc_id", "text", copies.alias("to")).select("doc_id", "text", "to.*")
    ordered = spread.repartitionById(parts, F.col("at")).sortWithinPartitions("after", "doc_id", "text")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        done = False
        for batch in batches:
            keys, texts, after = (batch[c].to_pylist() for c in ("doc_id", "text", "after"))
            out = []
            for row in zip(keys, texts, after, strict=True):
                if done:
                    break
                if held:
                    out.append((held[0], held[1], row[1]))
                held, done = row, row[2]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], batch.schema.field("doc_id").type), pa.array([r[1] for r in out], pa.string()), pa.array([r[2] for r in out], pa.string())], ["doc_id", "text", "next_text"])

    return ordered.mapInArrow(follow, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, next_text string")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def edit_survey(docs: DataFrame) -> DataFrame:
    """Fingerprint of every whole text, and how well it recognises the text after a large edit.

    One row per document: its length, its print, the SHA-256 and the print of the text with
    its last quarter replaced by the next document's beginning, and the likeness of the
    text's print to that one and to the next document's own. NULL texts count as empty.
    """

    @F.arrow_udf("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def survey(texts: pa.Array, following: pa.Array) -> pa.Array:
        texts, following = texts.to_pylist(), following.to_pylist()
        own = [fingerprint(t) for t in texts]
        changed = [edited(t, f) for t, f in zip(texts, following, strict=True)]
        after = [fingerprint(t) for t in changed]
        then = [own[i + 1] if i + 1 < len(own) and texts[i + 1] == f else fingerprint(f) for i, f in enumerate(following)]
        columns = {
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": pa.array((hashlib.sha256(t.encode()).hexdigest() for t in changed), pa.string()),
            "fingerprint": pa.array(own, pa.string()),
            "edited_fingerprint": pa.array(after, pa.string()),
            "near_edited": pa.array(likeness(own, after), pa.float64()),
            "near_next": pa.array(likeness(own, then), pa.float64()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return with_next_text(docs).select("doc_id", survey("text", "next_text").alias("found")).select("doc_id", "found.*")
