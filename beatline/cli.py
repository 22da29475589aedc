"""Run one analysis from the command line, e.g. with ``spark-submit``.

    spark-submit beatline/cli.py calendar.top_months_per_year /data/incidents --show 50
    spark-submit beatline/cli.py stations.nearest_distance_by_division /data/incidents --write /out/nearest

Parameters of a job are set by name:

    spark-submit beatline/cli.py report.crime_report /data/files --set year=2016 --set premise=SIDEWALK

The first argument names a job in ``beatline.plans`` (``module.function``)
or ``beatline.streaming.jobs`` (``streaming.function``); every job takes the
session and the folder of tables. The result is shown, or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from pathlib import Path


def resolve(name: str):
    module_name, _, func_name = name.rpartition(".")
    if not module_name or not func_name:
        raise SystemExit(f"expected module.function, got {name!r}")
    if module_name == "streaming":
        module = importlib.import_module("beatline.streaming.jobs")
    else:
        module = importlib.import_module(f"beatline.plans.{module_name}")
    job = getattr(module, func_name, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {func_name!r} in {module.__name__}")
    return job


def job_options(job, settings: list[str]) -> dict:
    """``name=value`` texts as keyword arguments, each of its default's type."""
    known = {n: p.default for n, p in inspect.signature(job).parameters.items() if isinstance(p.default, (str, int, float))}
    options = {}
    for name, _, value in (s.partition("=") for s in settings):
        if name not in known:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it has: {', '.join(known) or 'none'}")
        options[name] = type(known[name])(value)
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a beatline analysis over a folder of tables.")
    parser.add_argument("job", help="module.function, e.g. calendar.top_months_per_year")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    out.add_argument("--write", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    job = resolve(args.job)
    options = job_options(job, args.set)
    spark = SparkSession.builder.appName(f"beatline {args.job}").getOrCreate()
    result = job(spark, args.tables, **options)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
    sys.exit(main())
