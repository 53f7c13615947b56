"""Run one job by name: ``python -m forkline <job> <data_dir> [--out PATH] [--show N] [--local]``.

Under ``spark-submit`` the cluster's session settings apply; ``--local`` starts
a local session instead. ``--out`` writes the result as Parquet; otherwise the
first ``--show`` rows are printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from forkline.plans import payments, reservations, restaurants, reviews, search, seed, sponsorship
from forkline.streaming import catalog as catalog_streams
from forkline.streaming import jobs as streams
from forkline.streaming import trending

_MODULES = (seed, search, restaurants, reviews, reservations, payments, sponsorship, streams, catalog_streams, trending)


def available_jobs() -> dict[str, object]:
    """Public functions of the job modules whose first parameters are (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forkline")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--local", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    if args.local:
        from forkline.session import local_session

        spark = local_session()
    else:
        spark = SparkSession.builder.appName(f"forkline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
