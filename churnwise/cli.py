"""Command line: run any job over a data folder.

    python -m churnwise list
    python -m churnwise run risk_features --data /data/extract --out /data/out/features
    python -m churnwise run churn_by_segment --data /data/extract --show 20 --as-of 2026-10-01
"""

from __future__ import annotations

import argparse
import inspect

from churnwise.plans import (analytics, builders, calendar, contracts, loading, modelling, quality, reports, risk,
                             streaming)

MODULES = [analytics, risk, calendar, contracts, reports, quality, loading, modelling, streaming, builders]


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if names[:2] == ["spark", "data_dir"] and not extra_required:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run it."""
    parser = argparse.ArgumentParser(prog="churnwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with one Parquet table per name")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--as-of", help="snapshot date, YYYY-MM-DD")
    run.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return

    from churnwise.session import build_session

    conf = {"churnwise.as_of": args.as_of} if args.as_of else {}
    spark = build_session(f"churnwise-{args.job}", args.master, **conf)
    df = table[args.job](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
