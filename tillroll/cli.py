"""Command-line runner: ``python -m tillroll <job> <tables_root> [--out DIR] [--show N]``.

Runs one job from :mod:`tillroll.plans` or :mod:`tillroll.streaming.jobs` and
either shows the first rows or writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import baskets, churn, customers, forecasting, loading, quality, sales
from tillroll.session import build_session
from tillroll.streaming import jobs as streams

MODULES = [sales, customers, churn, baskets, forecasting, loading, quality, streams]


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--out", default=None, help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
