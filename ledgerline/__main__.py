"""Run one job from the command line and write its result.

    python -m ledgerline <job> <tables_dir> <output_dir> [--format parquet|json|csv] [--master local[8]]

``<job>`` is a function name from ``ledgerline.plans`` or ``ledgerline.streaming.jobs``
(``python -m ledgerline --list`` prints them).  The session uses the recommended
settings; on a cluster, pass ``--conf spark.checkpoint.dir=<shared folder>``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable
from typing import get_type_hints

from .plans import accounts, journeys, messages, nightly, other, quality, risk, snapshots, store
from .session import build_session
from .streaming import jobs as streams

MODULES = [messages, accounts, journeys, nightly, snapshots, store, other, quality, risk, streams]


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, base_dir)``."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def job_settings(job: Callable, settings: list[str]) -> dict:
    """Arguments of ``job`` from texts ``name=value``, converted to the types that it declares."""
    kinds, given = get_type_hints(job), {}
    for name, value in (s.split("=", 1) for s in settings):
        if name not in inspect.signature(job).parameters or name in ("spark", "base_dir"):
            raise ValueError(f"{job.__name__} has no setting {name!r}")
        kind = kinds[name]
        if kind is dt.date:
            given[name] = dt.date.fromisoformat(value)
        elif kind is bool:
            given[name] = value.lower() == "true"
        else:
            given[name] = int(value) if kind in (int, int | None) else value
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value session setting")
    parser.add_argument("--set", action="append", default=[], dest="settings", metavar="NAME=VALUE",
                        help="setting of the job, such as day=2024-01-08 or period_s=600")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        settings = job_settings(jobs[args.job], args.settings)
    except ValueError as error:
        parser.error(str(error))
    extra = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, app_name=f"ledgerline-{args.job}", extra=extra)
    result = jobs[args.job](spark, args.tables_dir, **settings)
    result.write.mode("errorifexists").format(args.format).save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
