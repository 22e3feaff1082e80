"""Run a named report from the command line and write it as Parquet.

    python -m labflow out_of_range /data/tables /data/reports/out_of_range
    python -m labflow --list

The report is looked up by name among the report modules of
``labflow.plans``; the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from labflow.plans import (
    analytics,
    corrections,
    database,
    ingest,
    integrity,
    marts,
    nightly,
    primitives,
    registration,
    reports,
    research,
    results,
    sql_surface,
    streams,
    views,
)
from labflow.session import build_session

REPORT_MODULES = (
    views,
    results,
    primitives,
    integrity,
    ingest,
    registration,
    reports,
    research,
    corrections,
    database,
    marts,
    analytics,
    streams,
    sql_surface,
    nightly,
)


def _is_report(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    returns = sig.return_annotation
    return list(sig.parameters)[:2] == ["spark", "path"] and returns in ("DataFrame", DataFrame)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if fn is not None and _is_report(fn):
            return fn
    return None


def report_names() -> list[str]:
    names = set()
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if _is_report(fn) and fn.__module__ == module.__name__:
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m labflow", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name, for example out_of_range")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the report's Parquet files")
    parser.add_argument("--list", action="store_true", help="list the report names")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(report_names()))
        return 0
    if not (args.report and args.tables and args.output):
        parser.error("report, tables and output are required")
    fn = find_report(args.report)
    if fn is None:
        parser.error(f"unknown report {args.report!r}; see --list")
    spark = build_session(args.master)
    fn(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
