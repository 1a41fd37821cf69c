"""Run one job from the command line.

    python -m autoledger JOB BASE [--out PATH] [--format parquet|csv] [--show N]

JOB is a function name of ``autoledger.jobs`` (``python -m autoledger --list`` prints
them), BASE the folder holding the tables. With ``--out`` the result is written there,
otherwise the first rows are printed. Master and storage come from the ``spark-submit``
settings; ``--local`` runs on this machine with temporary storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from autoledger import jobs
from autoledger.session import local_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "base"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m autoledger", description="Run one autoledger job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--local", action="store_true", help="use a local session with temporary storage")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.base:
        parser.error(f"unknown job {args.job!r} or missing BASE; use --list")
    active = local_session() if args.local else SparkSession.builder.getOrCreate()
    df = getattr(jobs, args.job)(active, args.base)
    if args.out:
        writer = df.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
