"""Stored results with an append-only commit log.

Every write goes to a fresh attempt folder and becomes visible only when a commit
record naming that folder is appended to ``<root>/_commits``. Readers follow the
newest commit for a name, so a job that dies mid-write leaves nothing visible, a
rerun never sees a half-written result, and replacing a result never deletes the old
files (they stay until the owner of the folder expires them).

The commit log holds one small JSON record per committed result; it is the only
thing read on the driver, and its size is the number of stored results.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("run", T.StringType()),
    ]
)


FINISHED = "_finished"


class ResultStore:
    """A folder of named results, each replaced atomically by committing a new attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self, refresh: bool = False) -> list[dict]:
        """All commit records, oldest first.

        The log is read once per store object; commits made through this object are
        added as they happen. ``refresh`` rereads it (to see other writers).
        """
        if self._log is None or refresh:
            try:
                rows = self.spark.read.schema(_RECORD).json(self._commits_path()).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
        return list(self._log)

    def latest(self, run: str | None = None) -> dict[str, dict]:
        """Newest commit per name, optionally only those of one run."""
        out: dict[str, dict] = {}
        for record in self.commits():
            if run is None or record["run"] == run:
                out[record["name"]] = record
        return out

    def new_attempt_path(self, name: str) -> str:
        return f"{self.root}/{name}/attempt={uuid.uuid4().hex}"

    def commit(self, name: str, path: str, rows: int, run: str = "") -> dict:
        return self.commit_all([(name, path, rows)], run)[name]

    def commit_all(self, written: list[tuple[str, str, int]], run: str = "") -> dict[str, dict]:
        """Commit several written attempts with one record file, so they appear together."""
        first = max((r["seq"] for r in self.commits()), default=-1) + 1
        records = [
            {"name": name, "path": path, "rows": int(rows), "seq": first + i, "run": run}
            for i, (name, path, rows) in enumerate(written)
        ]
        self.spark.createDataFrame(records, _RECORD).coalesce(1).write.mode("append").json(self._commits_path())
        self._log.extend(records)
        return {r["name"]: r for r in records}

    def write_attempt(self, name: str, frame: DataFrame) -> tuple[str, str, int]:
        path = self.new_attempt_path(name)
        # The row count is observed while the rows are written, not by a second scan.
        written = Observation(f"rows_{uuid.uuid4().hex}")
        frame.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return name, path, written.get["rows"]

    def write(self, name: str, frame: DataFrame, run: str = "") -> dict:
        """Write ``frame`` as the new version of ``name`` and commit it; returns the record."""
        return self.commit_all([self.write_attempt(name, frame)], run)[name]

    def write_all(self, frames: dict[str, DataFrame], run: str = "") -> dict[str, dict]:
        """Write several results and commit them at once: all become visible or none."""
        return self.commit_all([self.write_attempt(name, frame) for name, frame in frames.items()], run)

    def open_run(self) -> int:
        """Number of the run that is not finished yet; a run that was stopped keeps its number."""
        return self.latest().get(FINISHED, {"rows": 0})["rows"] + 1

    def finish_run(self, number: int) -> None:
        self.commit(FINISHED, "", number)

    def read(self, name: str) -> DataFrame:
        record = self.latest().get(name)
        if record is None:
            raise KeyError(f"no committed result named {name!r} under {self.root}")
        return self.spark.read.parquet(record["path"])
