"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


#: Nodes that a task follows at a time, which bounds its memory.
HELD_NODES = 200_000


def _shortened(edges: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that lead to the same nodes, with the paths within each partition cut to one step."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead: dict = {}

        def smallest(node):
            while (up := lead[node]) != node:
                lead[node] = lead[up]
                node = lead[node]
            return node

        def found(schema: pa.Schema) -> pa.RecordBatch:
            steps = [(node, low) for node in lead if (low := smallest(node)) != node]
            lead.clear()
            return pa.RecordBatch.from_arrays([pa.array([s[i] for s in steps], schema.field(i).type) for i in (0, 1)], schema=schema)

        schema = None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lead.setdefault(a, a)
                lead.setdefault(b, b)
                low, high = sorted((smallest(a), smallest(b)))
                lead[high] = low
            if len(lead) >= HELD_NODES:
                yield found(schema)
        if schema and lead:
            yield found(schema)

    return edges.mapInArrow(shorten, edges.schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of the edges ``a``, ``b``.

    Each round points the larger neighbours of every node, then the smaller ones, at the
    smallest node around it, until nothing moves. Paths within a partition are cut short
    beforehand, so that rounds grow with the logarithm of the longest path between partitions.
    Each round is stored, so a lost executor costs one round at most.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(_shortened(edges), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = now
        edges = _shortened(edges)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        edges = stored(smaller.where("a != b").distinct(), "edges")
