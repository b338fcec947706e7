"""Command line: run the load, the key checks or a report as a Spark application.

    python -m starhouse load   --source DIR --target DIR
    python -m starhouse keys   --target DIR
    python -m starhouse report NAME --source DIR --output DIR
    python -m starhouse report NAME --warehouse DIR --output DIR --state AZ
    python -m starhouse export --warehouse DIR --target DIR

``spark-submit`` works the same way with this module as the application. ``report`` runs
any job of :mod:`starhouse.plans.jobs` over raw inputs, or a dashboard report over a stored
warehouse, and writes its result as Parquet to ``--output``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans import jobs, load
from starhouse.plans.dashboard import REPORTS, Selection
from starhouse.sources.files import load_sources


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m starhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load", help="build and replace the nine warehouse tables")
    p_load.add_argument("--source", required=True, help="folder with businesses.parquet, reviews.parquet, ...")
    p_load.add_argument("--target", required=True, help="warehouse folder (versions are kept side by side)")
    p_keys = sub.add_parser("keys", help="check the declared keys of the newest stored warehouse")
    p_keys.add_argument("--target", required=True)
    p_report = sub.add_parser("report", help="run one job and write its result as Parquet")
    p_report.add_argument("name", help="job name, for example rating_by_state")
    origin = p_report.add_mutually_exclusive_group(required=True)
    origin.add_argument("--source", help="folder of raw inputs")
    origin.add_argument("--warehouse", help="folder of a stored warehouse")
    p_report.add_argument("--state", default=jobs.DEFAULT_STATE)
    p_report.add_argument("--category", default=jobs.DEFAULT_CATEGORY)
    p_report.add_argument("--business-name", default=jobs.DEFAULT_BUSINESS_NAME)
    p_report.add_argument("--output", required=True)
    p_export = sub.add_parser("export", help="write the nine tables in the types of a relational target")
    p_export.add_argument("--warehouse", required=True)
    p_export.add_argument("--target", required=True)
    return parser


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """The report that the arguments name, or None if there is none. Over raw inputs, a job gets
    those of the selected values that it takes."""
    selection = Selection(args.state, args.category, args.business_name)
    if args.warehouse:
        report = REPORTS.get(args.name)
        return report and report(load.read_warehouse(spark, args.warehouse), selection)
    job = getattr(jobs, args.name, None)
    if args.name.startswith("_") or getattr(job, "__module__", None) != jobs.__name__:
        return None
    takes = inspect.signature(job).parameters
    return job(spark, args.source, **{k: v for k, v in vars(selection).items() if k in takes})


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starhouse-{args.command}").getOrCreate()
    if args.command == "load":
        result = load.load_warehouse(load_sources(spark, args.source), args.target)
        result.row_counts.orderBy("table_name").show(truncate=False)
    elif args.command == "keys":
        wh = load.read_warehouse(spark, args.target)
        load.declare_warehouse_keys(wh, args.target).show(truncate=False)
    elif args.command == "export":
        load.export_warehouse(load.read_warehouse(spark, args.warehouse), args.target).show(100, truncate=False)
    else:
        report = _report(spark, args)
        if report is None:
            print(f"unknown report: {args.name}", file=sys.stderr)
            return 2
        report.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
