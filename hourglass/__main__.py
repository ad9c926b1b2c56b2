"""Run one job from the command line, for schedulers and spark-submit.

    spark-submit --conf hourglass.as_of=2026-10-15 -m hourglass daily_supervision_report /data/warehouse \\
        --out /data/out/daily.parquet

The job reads the warehouse tables from the given folder and its parameters
from the session configuration; with ``--out`` the result is written as
parquet, otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
import inspect

from hourglass import jobs
from hourglass.session import build_session


def job_table() -> dict:
    """Every public job function of :mod:`hourglass.jobs` taking ``(spark, root)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "root"]:
            out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    table = job_table()
    parser = argparse.ArgumentParser(prog="hourglass", description="Run one supervision-hours job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables", help="folder holding the warehouse tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--conf", action="append", default=[], help="key=value session setting")
    args = parser.parse_args(argv)
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"hourglass-{args.job}", **extra)
    result = table[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
