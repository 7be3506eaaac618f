"""Command line: run one job against a store and show or save its result.

    python -m cvelens list
    python -m cvelens prioritized_vulnerabilities /data/store --show 20
    python -m cvelens build_scan_features /data/store --output /data/features --format parquet
    python -m cvelens score_new_scans /data/store --param out=/data/store
    python -m cvelens vulnerability_trends /data/store --param as_of=2025-06-30T00:00:00Z --param days=14
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from cvelens import jobs
from cvelens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def _parse_param(text: str) -> tuple[str, object]:
    key, _, raw = text.partition("=")
    try:
        value = json.loads(raw)
    except json.JSONDecodeError:
        value = raw
    return key, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cvelens", description="Run a cvelens job against a table store.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("store", nargs="?", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument for the job (JSON values are decoded)")
    parser.add_argument("--output", help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; the cluster's default otherwise")
    args = parser.parse_args(argv)

    names = job_names()
    if args.job == "list":
        for name in names:
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:34} {doc}")
        return 0
    if args.job not in names or not args.store:
        parser.error(f"unknown job {args.job!r} or missing store; run 'python -m cvelens list'")
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.store, **dict(_parse_param(p) for p in args.param))
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
