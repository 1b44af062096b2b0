"""Command line: run one job over a data folder.

    python -m tradeflow <job> <folder> [--out PATH] [--show N] [--explain] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (CSV downloads: ``export_*`` jobs with ``--out`` write the file
with its header line).  ``python -m tradeflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradeflow.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradeflow", description="Run one tradeflow job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master when no session is running")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    from tradeflow.session import get_session
    from tradeflow.sources.tables import Tables
    from tradeflow.operators import exports

    spark = get_session(master=args.master)
    if args.out and args.job in exports.EXPORTS:
        exports.export_to_csv(Tables.load(spark, args.folder), args.job, args.out)
        return 0
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.explain:
        df.explain(mode="formatted")
        return 0
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
