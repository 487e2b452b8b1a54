"""Command line: ``python -m starmart`` (or ``spark-submit starmart/__main__.py``).

    python -m starmart refresh --exports DIR [--warehouse ROOT] [--fact-files N]
                               [--exports-format parquet|json]
        Full warehouse refresh from the exports in DIR (businesses and reviews, as Parquet or
        JSON Lines); prints the gate report. Exits with 1 when a quality gate fails, after
        printing the failing checks.

    python -m starmart marts --warehouse ROOT [--feeds DIR] [--fact-files N]
        Rebuild the marts of a warehouse that an earlier refresh wrote; with --feeds, merge the
        delivered line feeds in DIR into its raw tables first. Prints the gate report.

    python -m starmart layer JOB --warehouse ROOT [--exports DIR] [--feeds DIR] [--fact-files N]
        One of five jobs that share a stored warehouse, in the order a scheduler starts them: ingest (needs
        --exports), staging, delivery (needs --feeds), marts, check. Each finds what the others stored.

    python -m starmart superseded --warehouse ROOT
        List the folders of old table versions, which no table uses any more and nothing here removes.

    python -m starmart run JOB DATA_DIR [--output PATH]
        Run one job of starmart.jobs over DATA_DIR; writes its rows to PATH as Parquet, or
        prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import jobs
from starmart.operators.quality import QualityGateError
from starmart.plans import refresh
from starmart.session import build_session
from starmart.sources.catalog import Warehouse


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def failed(failure: QualityGateError) -> int:
    for row in failure.report:
        print(row, file=sys.stderr)
    print(str(failure), file=sys.stderr)
    return 1


def run_layer(args: argparse.Namespace, wh: Warehouse) -> int:
    """One job of a layered run; prints its reports and returns the exit status."""
    spark = wh.spark
    if args.job == "ingest":
        refresh.ingest_job(wh, jobs.raw_businesses(spark, args.exports), jobs.raw_reviews(spark, args.exports))
    elif args.job == "staging":
        refresh.staging_job(wh)
    elif args.job == "delivery":
        refresh.delivery_job(wh, jobs.business_line_feed(spark, args.feeds), jobs.review_line_feed(spark, args.feeds))
    elif args.job == "marts":
        refresh.marts_job(wh, args.fact_files).show(truncate=False)
    else:
        try:
            gate, tests = refresh.check_job(wh)
        except QualityGateError as failure:
            return failed(failure)
        gate.show(truncate=False)
        tests.show(truncate=False)
    return 0


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    refresh_cmd = commands.add_parser("refresh", help="full warehouse refresh")
    refresh_cmd.add_argument("--exports", required=True)
    refresh_cmd.add_argument("--warehouse", default=None,
                             help="warehouse root; default: a new folder in the warehouse dir")
    refresh_cmd.add_argument("--fact-files", type=int, default=100)
    refresh_cmd.add_argument("--exports-format", choices=("parquet", "json"), default="parquet",
                             help="businesses/reviews as .parquet, or as .json JSON Lines")
    marts_cmd = commands.add_parser("marts", help="rebuild the marts of an existing warehouse")
    marts_cmd.add_argument("--warehouse", required=True)
    marts_cmd.add_argument("--feeds", default=None,
                           help="folder of review_lines.parquet and business_lines.parquet to merge first")
    marts_cmd.add_argument("--fact-files", type=int, default=100)
    layer_cmd = commands.add_parser("layer", help="one job of a layered warehouse run")
    layer_cmd.add_argument("job", choices=("ingest", "staging", "delivery", "marts", "check"))
    layer_cmd.add_argument("--warehouse", required=True)
    layer_cmd.add_argument("--exports", default=None)
    layer_cmd.add_argument("--feeds", default=None)
    layer_cmd.add_argument("--fact-files", type=int, default=100)
    superseded_cmd = commands.add_parser("superseded", help="list folders of old table versions")
    superseded_cmd.add_argument("--warehouse", required=True)
    run_cmd = commands.add_parser("run", help="run one job")
    run_cmd.add_argument("job", choices=job_names())
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument("--output", default=None)
    args = parser.parse_args(argv)
    if args.command == "layer":
        for job, option in (("ingest", "exports"), ("delivery", "feeds")):
            if args.job == job and not getattr(args, option):
                parser.error(f"layer {job} needs --{option}")

    spark = build_session("starmart")
    if args.command == "refresh":
        wh = (Warehouse(spark, args.warehouse) if args.warehouse
              else Warehouse.isolated(spark))
        try:
            result = refresh.warehouse_refresh(wh,
                                       jobs.raw_businesses(spark, args.exports, args.exports_format),
                                       jobs.raw_reviews(spark, args.exports, args.exports_format),
                                       fact_files=args.fact_files)
        except QualityGateError as failure:
            return failed(failure)
        result.gate.show(truncate=False)
        return 0
    if args.command == "marts":
        jobs.rebuild_marts(spark, args.warehouse, args.feeds, args.fact_files).show(truncate=False)
        return 0
    if args.command == "layer":
        return run_layer(args, Warehouse(spark, args.warehouse))
    if args.command == "superseded":
        print(*Warehouse(spark, args.warehouse).superseded(), sep="\n")
        return 0
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
