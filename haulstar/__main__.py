"""Command line for schedulers.

    python -m haulstar nightly --lake ROOT --date 2026-03-16 [--full] [--table NAME]
    python -m haulstar query reprice_lanes --extracts FOLDER --out PATH

``nightly`` runs the control-driven load of one installation and prints its run-log rows;
``query`` runs one catalog query over a folder of landed extracts and writes the result as
Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from haulstar.session import build_session


def _nightly(args: argparse.Namespace) -> int:
    from haulstar.plans import load

    spark = build_session(app_name="haulstar-nightly")
    result = load.config_driven_load(spark, load.Lake(args.lake), dt.date.fromisoformat(args.date), args.full, args.table)
    for row in result.log_rows:
        print(json.dumps({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in row.items()}))
    return 0 if all(r["status"] == load.SUCCEEDED for r in result.log_rows) else 1


def _query(args: argparse.Namespace) -> int:
    from haulstar.plans import catalog

    fn = getattr(catalog, args.name, None)
    if fn is None or not callable(fn) or fn.__module__ != catalog.__name__:
        print(f"unknown query {args.name!r}", file=sys.stderr)
        return 2
    spark = build_session(app_name=f"haulstar-{args.name}")
    fn(spark, args.extracts).write.mode("errorifexists").parquet(args.out)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="haulstar")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="control-driven load of one installation")
    nightly.add_argument("--lake", required=True)
    nightly.add_argument("--date", required=True, help="load date, yyyy-MM-dd")
    nightly.add_argument("--full", action="store_true")
    nightly.add_argument("--table", default="*")
    nightly.set_defaults(run=_nightly)
    query = sub.add_parser("query", help="one catalog query over a folder of landed extracts")
    query.add_argument("name")
    query.add_argument("--extracts", required=True)
    query.add_argument("--out", required=True)
    query.set_defaults(run=_query)
    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
