"""Command line: refresh the stored tables from raw Parquet exports, and report on them.

    python -m rfmlens refresh --raw <folder> --out <folder> [--no-save] [--no-score] [--partition-by-month]
    python -m rfmlens report --tables <folder> --out <folder> [--segment ...] [--state ...] [--start <date>] [--end <date>]
    python -m rfmlens check --raw <folder>

``refresh`` writes customers_clean, payments_agg, items_agg, order_facts and rfm under
``--out`` and prints the row count of each. ``report`` reads the tables of such a refresh, prints the
dashboard's figures and writes its CSV exports. ``check`` prints which input columns are present.
The raw folder holds ``customer_records``, ``purchase_orders``, ``order_payments`` and
``order_lines`` as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import json
import sys

from rfmlens.filters import ReportFilter
from rfmlens.plans import refresh
from rfmlens.plans.dashboard import dashboard_of_refresh, export_dashboard, panel_measures
from rfmlens.session import build_session
from rfmlens.sources import input_schema_report, read_raw_parquet


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rfmlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="build order facts and scored persons")
    run.add_argument("--raw", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--no-save", action="store_true", help="do not keep the fact and side tables")
    run.add_argument("--no-score", action="store_true", help="skip scoring")
    run.add_argument("--partition-by-month", action="store_true", help="partition the fact table by purchase month")
    report = sub.add_parser("report", help="dashboard figures and exports of a finished refresh")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--segment", action="append", help="may be repeated; all segments without it")
    report.add_argument("--state", action="append", default=[], help="may be repeated; all states without it")
    report.add_argument("--start")
    report.add_argument("--end")
    check = sub.add_parser("check", help="report required and optional input columns")
    check.add_argument("--raw", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        panels = dashboard_of_refresh(spark, args.tables, args.out, ReportFilter(args.segment, args.state, args.start, args.end))
        export_dashboard(panels, args.out)
        print(json.dumps([r.asDict() for r in panel_measures(panels).collect()], indent=1))
        return 0
    raw = read_raw_parquet(spark, args.raw)
    if args.command == "check":
        rows = [r.asDict() for r in input_schema_report(spark, raw.as_dict()).collect()]
        print(json.dumps(rows, indent=1))
        return 0 if all(r["present"] for r in rows if r["required"]) else 1
    result = refresh.full_refresh(
        spark, raw, args.out, save=not args.no_save, score=not args.no_score, partition_by_month=args.partition_by_month
    )
    print(json.dumps({"folder": result.folder, "row_counts": result.row_counts}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
