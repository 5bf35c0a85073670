"""Command line: run a staged or direct refresh, or any job over a folder.

    python -m pricelake staged --lake ROOT --downloads PATH --ticker NVDA --period max --interval 1d
    python -m pricelake direct --lake ROOT --downloads PATH --ticker NVDA
    python -m pricelake job gold_over_landed --tables DIR --out PATH

``--downloads`` is a Parquet folder of one request's raw rows (Date or
Datetime, Open, High, Low, Close, Volume, Dividends).  ``--mirror-url``
names a JDBC database for the SQL mirror.  ``job`` runs a function of
``pricelake.jobs`` over the raw tables in ``--tables`` and writes its result
to ``--out`` as Parquet.
"""

from __future__ import annotations

import argparse
import json

from pricelake import jobs
from pricelake.plans import flows
from pricelake.plans.lake import Lake
from pricelake.plans.mirror import SqlMirror
from pricelake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricelake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("staged", "direct"):
        p = sub.add_parser(name)
        p.add_argument("--lake", required=True)
        p.add_argument("--downloads", required=True)
        p.add_argument("--ticker", required=True)
        p.add_argument("--period", default="max")
        p.add_argument("--interval", default="1d")
        p.add_argument("--as-of")
        p.add_argument("--mirror-url")
        if name == "staged":
            p.add_argument("--mode", choices=["append", "overwrite"], default="append")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    spark = build_session(getattr(args, "master", "local[*]"))
    if args.command == "job":
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return
    lake = Lake(spark, args.lake)
    mirror = SqlMirror(args.mirror_url) if args.mirror_url else None
    downloads = spark.read.parquet(args.downloads)
    if args.command == "staged":
        _, report = flows.run_staged(lake, downloads, args.ticker, args.period, args.interval, args.as_of, mirror, args.mode)
    else:
        _, report = flows.run_direct(lake, downloads, args.ticker, args.period, args.interval, args.as_of, mirror)
    print(json.dumps([{"table": s.table, "mode": s.mode, "mirror_ok": None if s.mirror is None else s.mirror.ok} for s in report.steps]))


if __name__ == "__main__":
    main()
