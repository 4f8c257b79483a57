"""Intermediate tables in the folder that all executors share, so that a lost executor costs no earlier work."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.session import shared_folder


def stored(frame: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``frame`` written once below the shared folder and read back.

    Writers and readers hold a row group in memory. By default one has 100 rows or more,
    so frames with rows of several megabytes set ``rows_at_once``, the most rows of a group.
    The files stay, as later reads of the result need them; clear the folder when the
    job's results are written.
    """
    path = f"{shared_folder(frame.sparkSession)}/{name}-{uuid4().hex}"
    writer = frame.write
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def only_marked(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose hash in ``column`` is not ``wanted``, before anything is shuffled.

    One bit of a bitmap of fixed size (1 MB, however many rows there are) stands for
    each wanted hash; a few other rows share a bit and pass.
    """
    spot = F.pmod(column, F.lit(2**23)) + 1
    at = F.bitmap_bit_position(spot)
    maps = wanted.groupBy(F.bitmap_bucket_number(spot).alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(maps), "_bucket")
    return marked.where(byte.bitwiseAND(F.pow(2, at % 8).cast("int")) != 0).drop("_bucket", "_bits")
