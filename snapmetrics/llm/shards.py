"""Random shards of a table by a two-pass shuffle: scatter the rows into small buckets, then shuffle each bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

BUCKET_BYTES = 16 * 2**20
#: Tasks of the second pass at most; each shuffles its buckets one after the other.
MOST_TASKS = 20_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash for the key, so one more shard takes rows from the others only for itself."""
    return F.array_max(F.array(*(F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)), F.lit(s).alias("shard")) for s in range(shards))))["shard"]


def shuffled_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with its ``shard`` and its ``slot`` there (from 0, without gaps).

    The key alone decides the shard. Within a shard, seeded hashes of key and text scatter
    the rows into buckets of about ``bucket_bytes`` of text, each small enough for one
    task's memory, and a Fisher-Yates shuffle puts each bucket in random order. Equal texts
    under different keys spread like any others; exact copies of a row share a bucket. NULL keys
    and texts are hashed as such. The same rows and seed give the same order whatever the session's settings.
    """
    width = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("body"))
    total = docs.agg(F.sum(width.cast("long"))).first()[0] or 0
    buckets = 1 + total // (shards * bucket_bytes)
    rows = rows.select("row", "key", shard_of(F.col("key"), shards, seed).alias("shard"), F.pmod(F.xxhash64("key", "body", F.lit(seed + 1)), F.lit(buckets)).alias("bucket"), F.xxhash64("body").alias("tie"))
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # Spark seeds each task's shuffles by the task's number, so the number of tasks follows from the rows alone.
    scattered = rows.repartition(min(shards * buckets, MOST_TASKS), "shard", "bucket").sortWithinPartitions("shard", "bucket", "key", "tie")
    mixed = scattered.groupBy("shard", "bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
    return mixed.join(starts, ["shard", "bucket"]).select("shard", "start", F.posexplode("rows").alias("at", "row")).select("row", "shard", (F.col("start") + F.col("at")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write the rows of each shard, in the order of their slots, below ``path/shard=N``.

    If the rows have a column of that name, the folders' name gets underscores behind it until it is free.
    """
    folder, taken = "shard", {c.lower() for c in docs.columns}
    while folder in taken:
        folder += "_"
    placed = shuffled_shards(docs, shards, **options)
    ranges = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranges.select("row.*", placed["shard"].alias(folder)).write.partitionBy(folder).parquet(path)
