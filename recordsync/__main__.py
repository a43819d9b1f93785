"""Command-line entry point for the scheduled jobs.

    spark-submit --py-files recordsync.zip recordsync/__main__.py sync \\
        --root /data/hr --previous /data/employee/v41 --target /data/employee/v42

Commands read the source tables as ``<root>/<table>.parquet``; ``sync`` can also
take them from the catalog and keep the collection in another file format.  Run
times default to the moment the command starts and are the same for every
row it writes.
"""

from __future__ import annotations

import argparse
import datetime
import json
import sys

from pyspark.sql import functions as F

from recordsync.plans import deliveries, employee, hr_lookups, sales
from recordsync.session import build_session
from recordsync.sinks.writers import write_overwrite
from recordsync.sources.readers import read_table, scan_documents
from recordsync.sources.schemas import EMPLOYEE_DOCUMENT


def _run_at(text: str | None) -> datetime.datetime:
    if text:
        return datetime.datetime.fromisoformat(text)
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and print what it wrote."""
    parser = argparse.ArgumentParser(prog="recordsync")
    sub = parser.add_subparsers(dest="command", required=True)

    sync = sub.add_parser("sync", help="write the next version of the employee collection")
    source = sync.add_mutually_exclusive_group(required=True)
    source.add_argument("--root", help="folder of the source tables")
    source.add_argument("--database", help="catalog database of the source tables, such as `stage` writes")
    sync.add_argument("--previous", help="previous version; omit for a first load")
    sync.add_argument("--previous-format", default="parquet")
    sync.add_argument("--target", required=True)
    sync.add_argument("--format", default="parquet", help="file format of the new version")
    sync.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that format")
    sync.add_argument("--history", help="version history to extend with this run")
    sync.add_argument("--run-at")
    sync.add_argument("--role-flags", choices=employee.ROLE_FLAG_RULES, default="self")

    refresh = sub.add_parser("refresh", help="replace the collection with refreshed profiles (no tombstones)")
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--previous", required=True)
    refresh.add_argument("--target", required=True)
    refresh.add_argument("--run-at")

    upsert = sub.add_parser("upsert", help="upsert stamped profiles into a new version of the collection")
    upsert.add_argument("--root", required=True)
    upsert.add_argument("--previous", required=True)
    upsert.add_argument("--target", required=True)
    upsert.add_argument("--run-at")

    stage = sub.add_parser("stage", help="stage the HR sources as tables bucketed by worker id")
    stage.add_argument("--root", required=True)
    stage.add_argument("--database", required=True)
    stage.add_argument("--buckets", type=int, required=True)

    for name, what in (("validate-hr", "HR source tables"), ("validate-sales", "sales documents"),
                       ("validate-collection", "stored employee collection")):
        v = sub.add_parser(name, help=f"write problem counts of the {what} as a report")
        v.add_argument("--root", required=True)
        v.add_argument("--target", required=True)
        v.add_argument("--collection", help="stored collection (validate-collection only)")

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "stage":
        employee.stage_hr(spark, args.root, args.database, args.buckets)
    elif args.command == "sync":
        hr = employee.read_hr_catalog(spark, args.database) if args.database else employee.read_hr(spark, args.root)
        target = employee.Collection(args.target, args.format, dict(x.split("=", 1) for x in args.option))
        previous = employee.Collection(args.previous, args.previous_format) if args.previous else None
        run_at = _run_at(args.run_at)
        report = employee.sync_collection(hr, target, previous, run_at, args.role_flags)
        if args.history:
            deliveries.extend_employee_history(spark, args.history, target, run_at)
        print(json.dumps({"target": report.target, "tombstones": report.tombstones}))
    elif args.command == "refresh":
        rows = employee.employee_refresh(employee.read_hr(spark, args.root),
                                         employee.read_created_dates(spark, args.previous), _run_at(args.run_at))
        write_overwrite(rows, args.target, reads=args.previous)
    elif args.command == "upsert":
        employee.upsert_employees(employee.read_hr(spark, args.root), args.target, args.previous, _run_at(args.run_at))
    else:
        if args.command == "validate-hr":
            report = hr_lookups.hr_source_checks(*[
                read_table(spark, args.root, t)
                for t in ("worker_personal", "employment_job", "job_family_group", "company_hierarchy")])
        elif args.command == "validate-sales":
            report = sales.sales_document_checks(sales.read_sales(spark, args.root))
        else:
            collection = args.collection or employee.snapshot_path(args.root)
            report = hr_lookups.employee_collection_checks(scan_documents(spark, collection, EMPLOYEE_DOCUMENT))
        write_overwrite(report.coalesce(1), args.target)
        failing = report.where(F.col("failing") > 0).count()
        print(json.dumps({"target": args.target, "failing_checks": failing}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
