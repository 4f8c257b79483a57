"""Session settings and the shared storage folder.

Jobs that store results write below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors and survives the loss
of any of them. A local folder is chosen only when the setting is missing and the
session runs on one machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: Bytes of a file and of shuffled rows that one task reads. Rows of a few numbers take twenty times their
#: compressed size when they are grouped, sorted or joined, so Spark's 128 and 64 MB would need gigabytes a task.
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

#: Shuffle partitions to begin with. Spark joins small ones up to the size above, but splits no large ones, so with
#: few of them a task grows with the tables. These are enough for 8 GB in one shuffle.
_FIRST_PARTITIONS = 1000


def build_session(master: str | None = None, app_name: str = "snapmetrics", **conf: str) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on, and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_tasks_small(spark: SparkSession) -> None:
    """Bound the memory of a task, however large the tables are; sizes that the session sets itself stay."""
    for key, value in _TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(first, None) is None and int(spark.conf.get("spark.sql.shuffle.partitions")) < _FIRST_PARTITIONS:
        spark.conf.set(first, str(_FIRST_PARTITIONS))


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored results of this session.

    Read from ``spark.checkpoint.dir``. When it is unset, a session with a ``local``
    master gets a fresh local folder; on a cluster, whose executors could not read
    that folder, this raises a ``RuntimeError``.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        folder = tempfile.mkdtemp(prefix="snapmetrics-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(frame: DataFrame, in_order: bool = False) -> DataFrame:
    """Write ``frame`` to the shared folder and return it read back, with lineage cut.

    The rows are written once, as compressed columns, and read back in other partitions. ``in_order`` keeps partitions
    and their order; Spark's own checkpoint does that, but writes whole rows, which take several times the space.
    A lost executor costs nothing: the result is read from the shared folder.
    """
    folder = shared_folder(frame.sparkSession)
    if in_order:
        return frame.checkpoint(eager=True)
    path = f"{folder}/checkpoint-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
