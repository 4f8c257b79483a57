"""Ranks and global positions without moving every row to one task.

``rank()`` over a window with no partition, or with a handful of partitions such as
twelve months, sends all rows of a partition to a single task. Ranks only depend on
how many rows hold each score, so ranking first counts rows per distinct score (a
distributed aggregate) and then needs a running total over the distinct scores in
descending order:

* standard rank (ties share, gaps follow): ``1 + rows with a strictly higher score``
* dense rank (ties share, no gaps): the position of the score among distinct scores

That running total over distinct scores is split by score bins whose width grows
geometrically (eight bins per doubling of the score). The bin is a pure function of
the score, so every branch of the plan agrees on it without sampling or a checkpoint;
a bin holds only the distinct scores that fall into it, and a table with one row per
bin (at most a few hundred per group) gives each bin the total of all higher bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score bins per doubling of the score's magnitude: a bin spans about 9% of its scores.
BINS_PER_DOUBLING = 8


def score_bin(score: Column) -> Column:
    """A bin number that never decreases as ``score`` grows (negative scores included)."""
    magnitude = F.floor(F.log2(F.abs(score).cast("double") + F.lit(1.0)) * F.lit(BINS_PER_DOUBLING)).cast("long")
    return F.when(score >= 0, magnitude).otherwise(F.lit(-1) - magnitude)


def score_ranks(
    frame: DataFrame, score: str, partition_by: Sequence[str] = (), dense: bool = False, out: str = "rank"
) -> DataFrame:
    """Table of (partition columns, score, rank) for every distinct score of ``frame``.

    Partition columns may hold NULL; NULL forms its own partition as in a window.
    """
    parts = list(partition_by)
    counts = frame.groupBy(*parts, score).agg(F.count(F.lit(1)).alias("_rows"))
    weight = F.lit(1) if dense else F.col("_rows")
    binned = counts.select(*parts, score, weight.cast("long").alias("_w"), score_bin(F.col(score)).alias("_bin"))
    higher_bins = Window.partitionBy(*parts).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        binned.groupBy(*parts, "_bin")
        .agg(F.sum("_w").alias("_bin_w"))
        .select(*parts, "_bin", F.coalesce(F.sum("_bin_w").over(higher_bins), F.lit(0)).alias("_offset"))
    )
    higher_in_bin = Window.partitionBy(*parts, "_bin").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = binned.select(*parts, score, "_bin", F.coalesce(F.sum("_w").over(higher_in_bin), F.lit(0)).alias("_inside"))
    cond = [F.col(f"_i.{k}").eqNullSafe(F.col(f"_o.{k}")) for k in [*parts, "_bin"]]
    # One row per (group, bin): a few hundred bins per group at most.
    joined = within.alias("_i").join(offsets.alias("_o"), cond, "inner")
    rank = F.col("_o._offset") + F.col("_i._inside") + F.lit(1)
    return joined.select(*[F.col(f"_i.{c}").alias(c) for c in [*parts, score]], rank.cast("long").alias(out))


def with_rank(
    frame: DataFrame, score: str, partition_by: Sequence[str] = (), dense: bool = False, out: str = "rank"
) -> DataFrame:
    """Add a descending rank of the integer column ``score`` within ``partition_by``.

    Partition columns may hold NULL; NULL forms its own partition as in a window.
    """
    ranks = score_ranks(frame, score, partition_by, dense, out)
    keys = list(partition_by) + [score]
    left = frame.alias("_l")
    right = ranks.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return left.join(right, cond, "inner").select("_l.*", F.col(f"_r.{out}"))
