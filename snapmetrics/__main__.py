"""Run one report job from the command line and write its result.

    python -m snapmetrics --list
    python -m snapmetrics JOB TABLES_DIR OUTPUT [--format parquet] [--master local[8]]

``TABLES_DIR`` holds one table per name (``users.parquet``, ``photos.parquet``, ...).
The result is written to ``OUTPUT`` in the given format; the folder must not exist
yet. Without ``--master`` the session takes its master and settings from
``spark-submit``, as on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.plans import activity, approx, content, engagement, graph, marketing, model, pipeline, quality, streams
from snapmetrics.session import build_session

JOB_MODULES = (activity, engagement, content, graph, marketing, quality, approx, model, pipeline, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``name(spark, tables_dir) -> DataFrame`` of the plan modules."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "path"]:
                    found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m snapmetrics", description="Run one report job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder with one table per name")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, orc)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(args.master, app_name=f"snapmetrics-{args.job}")
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
