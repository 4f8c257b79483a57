"""Batch inserts: default times, surrogate ids, keyed merges, value rewrites, chunked loads."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmetrics.session import checkpoint
from snapmetrics.sources.store import ResultStore


def stamp_load_time(batch: DataFrame, load_time: dt.datetime, column: str = "created_at") -> DataFrame:
    """Give a batch that omits its time column one load time.

    A batch that carries the column, even all NULL, is returned unchanged: only an
    omitted column takes the default, as a column default does on insert.
    """
    if column in batch.columns:
        return batch
    return batch.withColumn(column, F.lit(load_time).cast("timestamp_ntz"))


def assign_ids(frame: DataFrame, order_by: Sequence[Column], id_column: str = "id", start: int = 1) -> DataFrame:
    """Consecutive surrogate ids ``start, start+1, ...`` following a total order.

    A row's id is ``start`` plus the number of rows before it, computed as a
    distributed count: the rows are sorted into range partitions and checkpointed, and
    each row adds its position in its partition to the sizes of the partitions before
    it. ``order_by`` must be a total order (end with a unique column) for ids to be
    reproducible.
    """
    # The low 33 bits of the generated number are the row's position, the rest its partition.
    number = F.monotonically_increasing_id()
    located = checkpoint(frame.orderBy(*order_by), in_order=True).withColumns({"_part": F.shiftright(number, 33), "_at": number.bitwiseAND(F.lit(2**33 - 1))})
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per partition: bounded by their number.
    placed = located.join(F.broadcast(offsets), "_part")
    return placed.select(*frame.columns, (F.col("_before") + F.col("_at") + F.lit(start)).cast("long").alias(id_column))


def replace_value(frame: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Set ``column`` to ``new`` where it equals ``old`` ignoring letter case.

    Values with surrounding white space or other text do not match; NULL stays NULL.
    Running it twice equals running it once.
    """
    match = F.lower(F.col(column)) == F.lit(old.lower())
    return frame.withColumn(column, F.when(match, F.lit(new)).otherwise(F.col(column)))


def merge_keyed_batch(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], time_column: str = "created_at"
) -> tuple[DataFrame, DataFrame]:
    """Insert a batch into a keyed table, rejecting rows whose key already exists.

    The existing table is first collapsed to one row per key (earliest time). Of the
    batch rows of a new key, the one with the earliest non-NULL time is inserted; all
    other batch rows are rejected. Returns (merged table, rejected batch rows).
    Merging the same batch again inserts nothing and leaves the table unchanged.
    """
    keys = list(key)
    # Most keys come once: grouping them before the shuffle would only fill the memory of the tasks that read files.
    current = existing.repartition(*keys).groupBy(*keys).agg(F.min(time_column).alias(time_column))
    fresh = batch.join(current.select(*keys), keys, "left_anti")
    inserted = fresh.groupBy(*keys).agg(F.min(time_column).alias(time_column))
    merged = current.unionByName(inserted)
    # Rejected = every batch row except one copy of each inserted row. Batch rows are
    # counted per distinct row, so a key replayed a million times is one row here.
    per_row = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("_copies"))
    chosen = inserted.select(*keys, F.col(time_column).alias("_chosen"), F.lit(True).alias("_new"))
    kept = F.when(F.col("_new") & F.col(time_column).eqNullSafe(F.col("_chosen")), 1).otherwise(0)
    rejected = (
        per_row.join(chosen, keys, "left")
        .withColumn("_n", F.col("_copies") - kept)
        .where(F.col("_n") > 0)
        .select(*batch.columns, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_one"))
        .drop("_one")
    )
    return merged, rejected


class LoadInterrupted(RuntimeError):
    """Raised by a chunked load that was asked to stop after a number of chunks."""


def chunk_filter(column: str, low: int | None, high: int | None) -> Column:
    """Rows of one chunk: from ``low`` up to below ``high``. The first chunk (no ``low``) also has the NULLs.

    The bounds are integers like the column itself, so the range reaches the file scan.
    """
    value = F.col(column)
    below = F.lit(True) if high is None else value < F.lit(high).cast("long")
    return below | value.isNull() if low is None else (value >= F.lit(low).cast("long")) & below


def chunked_load(
    source: DataFrame,
    target_root: str,
    order_column: str = "id",
    chunks: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Load ``source`` into ``target_root`` in chunks of ``order_column`` ranges, resumably.

    ``order_column`` holds integers. The chunk bounds are computed once and committed as the load's plan; each chunk is
    written to its own attempt folder and committed by a progress record. A restarted
    load reads the plan and the progress and continues with the first uncommitted
    chunk, so no row is lost or doubled, and an uncommitted chunk is never visible.
    ``stop_after`` stops the load after that many chunks of this call (for drills).
    Returns the loaded table.
    """
    spark: SparkSession = source.sparkSession
    store = ResultStore(spark, target_root)
    committed = store.latest()
    if "_plan" in committed:
        plan_path = committed["_plan"]["path"]
    else:
        probabilities = [i / chunks for i in range(1, chunks)]
        quantiles = source.approxQuantile(order_column, probabilities, 0.001) if chunks > 1 else []
        bounds = sorted({int(q) for q in quantiles})
        plan = spark.createDataFrame(list(enumerate(bounds)), "chunk int, bound long")
        plan_path = store.write("_plan", plan)["path"]
        committed = store.latest()
    bounds = [r.bound for r in spark.read.parquet(plan_path).orderBy("chunk").collect()]
    edges = [None, *bounds, None]
    done_now = 0
    for index in range(len(edges) - 1):
        name = f"chunk_{index:05d}"
        if name in committed:
            continue
        if stop_after is not None and done_now >= stop_after:
            raise LoadInterrupted(f"stopped after {done_now} chunks")
        store.write(name, source.where(chunk_filter(order_column, edges[index], edges[index + 1])))
        done_now += 1
    paths = [r["path"] for n, r in sorted(store.latest().items()) if n.startswith("chunk_")]
    return spark.read.schema(source.schema).parquet(*paths)


def fresh_run_id() -> str:
    return uuid.uuid4().hex
