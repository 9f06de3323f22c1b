"""Run one job over a folder of input tables and show or save its result.

    python -m encore <job> <data_dir> [--show N] [--out PATH] [--master URL] [--conf KEY=VALUE ...]
    python -m encore --list

Jobs that write tables or run streams keep their folders under
``spark.checkpoint.dir``; pass it with ``--conf spark.checkpoint.dir=<shared folder>``
when the cluster defaults do not set it.
"""

from __future__ import annotations

import argparse
import inspect

from encore import jobs
from encore.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name:32s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    if conf.get("spark.checkpoint.dir"):
        spark.sparkContext.setCheckpointDir(conf["spark.checkpoint.dir"])
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
