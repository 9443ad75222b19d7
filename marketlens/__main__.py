"""Run one job from the command line.

    python -m marketlens order_training /data/marketplace --output /lake/order_features
    python -m marketlens --list

The result is written as Parquet to ``--output`` (replacing it), or shown.
"""

from __future__ import annotations

import argparse
import inspect

from marketlens.plans import jobs
from marketlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "source_dir"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.source_dir:
        parser.error("source_dir is required")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
