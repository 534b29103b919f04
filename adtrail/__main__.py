"""Command line: run one report over a tables folder and write it as Parquet.

    python -m adtrail daily_campaign_kpis --tables /data/exports --out /data/reports/kpis
    python -m adtrail channel_conversion_daily --set limit=all --tables /data/exports --out /data/reports/channels
    python -m adtrail --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from adtrail import jobs
from adtrail.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def options(report, settings: list[str]) -> dict:
    """The report's parameters from ``name=value`` texts; ``all`` lifts a limit or an end of a range."""
    known, out = inspect.signature(report).parameters, {}
    for name, value in (setting.split("=", 1) for setting in settings):
        default = known[name].default
        if value == "all":
            out[name] = "" if name == "prefix" else None
        elif isinstance(default, dt.date):
            out[name] = dt.date.fromisoformat(value)
        else:
            out[name] = int(value) if isinstance(default, int) else value
    return out


def main(argv: list[str] | None = None) -> int:
    reports = available()
    parser = argparse.ArgumentParser(prog="adtrail", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", choices=sorted(reports))
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder for the report")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the report, such as limit, top, start, end or prefix; 'all' lifts it")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        for name in sorted(reports):
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name}  {doc}")
        return 0
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    spark = build_session(args.master, f"adtrail-{args.report}")
    df = reports[args.report](spark, args.tables, **options(reports[args.report], args.set))
    df.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
