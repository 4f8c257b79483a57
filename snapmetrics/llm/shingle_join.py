"""Exact Jaccard self-join of documents on word shingles, and the groups that its links form.

Every set's shingles are put in one random order, the same for all sets. Sets that are
similar enough share part of what comes first: rare shingles are indexed one by one there,
frequent ones together with their successor, which far fewer unrelated sets share.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .stored import only_marked, stored
from .text import mix64, shingles, words

#: Shingles in a key of a frequent one.
COMBINED = 2
#: A shingle is frequent if more than FEW sets have it, or another one with the same remainder, among their first.
FEW = 20
BUCKETS = 2**23
SKETCH = 1024
#: Sets of at least LONG shingles differ in too many for that sketch and have a finer one besides.
LONG = 1000
FINE_SKETCH = 16384


def most_different(size, percent: int):
    """Shingles in only one of two similar sets, at most, if one of the sets has ``size``."""
    return size * (100 - percent) // percent


def parities(own: np.ndarray, bits: int) -> np.ndarray:
    """One bit per remainder of the hashes: whether an odd number of shingles has it."""
    odd = np.bincount((own >> np.uint64(8)) % np.uint64(bits), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def describe(text: Column, size: int, percent: int) -> Column:
    """Struct of a text's shingle set: ``n``, an id of its content, a parity sketch and the shingles that come first."""

    @F.arrow_udf("n long, set_id binary, sketch array<long>, fine array<long>, first array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        n, ids, sketches, fine, first = [], [], [], [], []
        for t in texts:
            own = shingles(words(t.as_py()), size)
            n.append(len(own))
            ids.append(xxhash.xxh3_128_digest(own.tobytes()))
            sketches.append(parities(own, SKETCH))
            fine.append(parities(own, FINE_SKETCH) if len(own) >= LONG else [])
            order = np.sort(mix64(own + np.uint64(1)))
            first.append(order[: COMBINED * (most_different(len(own), percent) + 1)].view(np.int64) if len(own) else [])
        columns = [pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(sketches, pa.list_(pa.int64())), pa.array(fine, pa.list_(pa.int64())), pa.array(first, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n", "set_id", "sketch", "fine", "first"])

    return sets(text)


def frequent_buckets(first: DataFrame) -> bytes:
    """One bit for each of ``BUCKETS`` remainders of the shingles in ``first``: whether more than ``FEW`` sets have one there.

    The bits take the same room for every corpus. In a very large one most shingles count as frequent, which
    costs longer keys and no links.
    """
    spot = F.pmod("shingle", F.lit(BUCKETS)) + 1
    often = first.select(F.explode("first").alias("shingle")).groupBy(spot.alias("spot")).agg(F.count("*").alias("n")).where(F.col("n") > FEW)
    maps = often.groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()
    found = np.zeros(BUCKETS // 8, np.uint8)
    for row in maps:
        bits = np.frombuffer(row["bits"], np.uint8)
        found[(row["part"] - 1) * len(bits) :][: len(bits)] = bits
    return found.tobytes()


def index_keys(first: Column, size: Column, frequent: bytes, percent: int) -> Column:
    """Keys of which two similar sets share at least one.

    A rare shingle is a key by itself, a frequent one together with the next shingle of the set. Texts that only
    share a passage mostly go on differently after each of its shingles, so they rarely share such a key.
    A shingle that only one of two sets has spoils one key, and one more if it follows a frequent shingle. The
    keys go on until two similar sets cannot differ in enough shingles to spoil them all. Below 75 hundredths,
    small sets would run out of keys, so each shingle is one by itself.
    """

    @F.arrow_udf("array<long>")
    def keys(lists: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        flat = lists.flatten().to_numpy().view(np.uint64)
        bucket = np.mod(flat.view(np.int64), BUCKETS)
        bits = np.frombuffer(frequent, np.uint8)
        known = (bits[bucket >> 3] >> (bucket & 7).astype(np.uint8)) & 1 > 0 if percent >= 75 else np.zeros(len(flat), bool)
        joined = mix64(flat + mix64(np.append(flat[1:], np.uint64(0))))
        stop = 0
        for length, n in zip(pa.compute.list_value_length(lists).to_pylist(), sizes.to_pylist(), strict=True):
            start, stop = stop, stop + length
            own, often = flat[start:stop], known[start:stop]
            together = joined[start:stop]
            if length == n and n:
                together = np.append(together[:-1], mix64(own[-1:]))
            most = most_different(n, percent)
            spoiled = most + np.minimum(most, np.cumsum(often))
            enough = int(np.argmax(np.arange(1, length + 1) > spoiled)) + 1 if length else 0
            out.append(np.where(often[:enough], together[:enough], own[:enough]).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return keys(first, size)


def _alike(percent: int, bits: int = SKETCH) -> Column:
    """What any two similar sets ``x`` and ``y`` fulfil: near sizes, and sketches that differ in few bits."""
    differing = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(bits // 64)), F.lit(0))
    smaller, larger = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    return (100 * smaller >= percent * larger) & (differing <= F.floor(smaller * (100 - percent) / percent))


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose whole sets are similar."""
    fine = sets.select("set_id", F.struct("n", "fine").alias("about"))
    x, y = (fine.select(F.col("set_id").alias(side), F.col("about").alias(name)) for side, name in (("a", "x"), ("b", "y")))
    differing = F.aggregate(F.zip_with("x.fine", "y.fine", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, bits: total + bits)
    unsure = (F.size("x.fine") != F.size("y.fine")) | (differing <= F.floor(F.least("x.n", "y.n") * (100 - percent) / percent))
    pairs = stored(pairs.join(x, "a").join(y, "b").where(unsure).select("a", "b"), "likely-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "least_id", "body"), "set_id")
    wanted = stored(wanted, "wanted-sets")

    @F.arrow_udf("array<long>")
    def whole(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(words(t.as_py()), size).view(np.int64) for t in texts], pa.list_(pa.int64()))

    texts = only_marked(docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("body"), F.col(text).alias("text")), wanted, "body")
    texts = texts.join(wanted, (texts["body"] == wanted["body"]) & texts["doc_id"].eqNullSafe(wanted["least_id"]))
    full = stored(texts.select("set_id", whole("text").alias("shingles")), "shingle-sets")
    both = pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a").join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts link if their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths; ``component_id`` is the smallest key that links lead to. A text
    with fewer words has one shingle; NULL and empty texts have none, link with nothing and
    keep their own key. Rows with a NULL key join their group but do not name it.

    Equal sets are joined first and stand for one. In each index entry, all sets are then
    compared with the smallest one; only sets that this leaves in different groups are
    compared with each other, so large groups of copies never meet pair by pair.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("body"), describe(F.col(text), size, percent).alias("s")).select("doc_id", "body", "s.*")
    rows = stored(rows, "shingle-rows")
    # Different texts may have one set, so its key and text must come from one row; NULL keys come last, as they name no group.
    least = F.min(F.struct(F.isnull("doc_id").alias("keyless"), "doc_id", "body")).alias("least")
    sets = rows.where("n > 0").groupBy("set_id").agg(least, *(F.any_value(c).alias(c) for c in ("n", "sketch", "fine")))
    sets = stored(sets.select("set_id", F.col("least.doc_id").alias("least_id"), "least.body", "n", "sketch", "fine"), "distinct-sets")
    large = rows.where(F.lit(100 - percent) * F.col("n") >= percent)
    frequent = frequent_buckets(large)

    keys = large.select("set_id", F.explode(index_keys(F.col("first"), F.col("n"), frequent, percent)).alias("entry")).repartition("entry")
    entries = keys.groupBy("entry").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a != last")
    postings = stored(keys.join(entries, "entry").select("entry", "a", F.col("set_id").alias("b")).distinct(), "postings")
    light = sets.select("set_id", F.struct("n", "sketch").alias("about"))
    x, y = light.select(F.col("set_id").alias("a"), F.col("about").alias("x")), light.select(F.col("set_id").alias("b"), F.col("about").alias("y"))
    stars = stored(postings.where("a != b").select("a", "b").distinct().join(x, "a").join(y, "b").where(_alike(percent)).select("a", "b"), "star-pairs")
    links = stored(_links(stars, sets, docs, key, text, size, percent), "links")
    groups = connected_components(links)

    # All pairs with the smallest set of an entry are compared already; most entries have no others.
    placed = postings.where("a != b").select("entry", F.col("b").alias("node")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_entries = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("entry")
    # Similar sizes differ by one step at most, so they share one of two overlapping bands of two steps.
    steps = F.log("n") / np.log(100 / percent)
    bands = F.array(F.floor(steps / 2) * 2, F.floor((steps + 1) / 2) * 2 + 1)
    folded = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: reduce(Column.bitwiseXOR, (F.get("sketch", i + 4 * k) for k in range(SKETCH // 256))))
    small = sets.select(F.col("set_id").alias("node"), bands.alias("bands"), F.struct("n", folded.alias("sketch")).alias("about"))
    members = placed.join(open_entries, "entry").join(small, "node").select("entry", F.explode("bands").alias("band"), "node", "component", "about").repartition("entry", "band")
    left = members.select("entry", "band", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("about").alias("x"))
    right = members.select("entry", "band", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("about").alias("y"))
    rest = left.join(right, ["entry", "band"]).where((F.col("ca") != F.col("cb")) & (F.col("a") < F.col("b")) & _alike(percent, 256)).select("a", "b").distinct()
    rest = rest.join(x, "a").join(y, "b").where(_alike(percent))
    rest = stored(rest.select("a", "b"), "rest-pairs")
    groups = connected_components(links.unionByName(_links(rest, sets, docs, key, text, size, percent)))

    named = sets.select("set_id", "least_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "component").select(F.col("set_id").alias("own_set"), "component_id")
    result = rows.join(named, (rows["set_id"] == named["own_set"]) & (rows["n"] > 0), "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
