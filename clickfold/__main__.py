"""Command line: run one report over a table folder and write or show its result.

    spark-submit --py-files clickfold.zip clickfold/__main__.py segment_kpis /data/shop --out /data/out/kpis
    python -m clickfold list
"""

from __future__ import annotations

import argparse
import inspect

from clickfold import jobs
from clickfold.session import build_session


def reports() -> dict:
    """Every public job of :mod:`clickfold.jobs`, by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickfold", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report name, or 'list' to print the available reports")
    parser.add_argument("tables", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (otherwise show 20 rows)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--fact", help="stored product fact to read instead of joining the entity tables")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)

    available = reports()
    if args.report == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.report not in available or not args.tables:
        parser.error(f"unknown report {args.report!r} or missing table folder; try 'list'")
    spark = build_session(master=args.master)
    if args.fact:
        spark.conf.set(jobs.STORED_FACT, args.fact)
    result = available[args.report](spark, args.tables)
    if args.explain:
        result.explain(mode="formatted")
    elif args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
