"""Command line: run a warehouse refresh, the quality suite or one job.

    python -m ledgerline refresh --source /data/extracts --warehouse /warehouse/sales
    python -m ledgerline resume  --source /data/extracts --warehouse /warehouse/sales
    python -m ledgerline suite   --source /data/extracts --warehouse /warehouse/sales
    python -m ledgerline job monthly_sales_trend --source /data/extracts --output /reports/trend

Tables are read from and written to the warehouse folder; each command
prints its report.  Spark settings come from the usual places
(spark-submit, spark-defaults.conf); ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from . import DEFAULT_AS_OF
from .session import build_session


def _jobs() -> dict:
    from .plans import checks, deliveries, loads, reports, streams
    found = {}
    for module in (checks, reports):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and hasattr(fn, "over") and hasattr(fn, "needs"):
                found[name] = fn
    for name in ["ingest_delivery_files", "parse_customer_delivery", "parse_location_delivery",
                 "delivery_load_report", "delivery_quarantine", "refresh_from_delivery"]:
        found[name] = getattr(deliveries, name)
    for name in ["stream_silver_sales", "stream_daily_sales", "stream_latest_customers"]:
        found[name] = getattr(streams, name)
    for name in ["load_durations", "quality_check_rows", "catalogue_warehouse"]:
        found[name] = getattr(loads, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["refresh", "resume", "suite", "job"])
    parser.add_argument("name", nargs="?", help="job name for the 'job' command")
    parser.add_argument("--source", required=True, help="folder of extracts (<name>.parquet)")
    parser.add_argument("--warehouse", help="warehouse root; each source folder gets its own "
                        "warehouse below it (default: below spark.checkpoint.dir)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(sep=" "),
                        help="the run's 'now', e.g. '2026-01-01 00:00:00'")
    parser.add_argument("--show", type=int, default=50, help="rows of the result to print")
    parser.add_argument("--output", help="new folder for a job's whole result as Parquet, instead of printing it")
    args = parser.parse_args(argv)
    as_of = datetime.fromisoformat(args.as_of)

    spark = build_session(app_name=f"ledgerline-{args.command}")
    if args.warehouse:
        spark.conf.set("spark.ledgerline.warehouse", args.warehouse)

    from .plans import loads
    from .sources.raw import raw_sources

    if args.command == "job":
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; one of: {', '.join(sorted(jobs))}")
        result = jobs[args.name](spark, args.source)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return
    warehouse = loads.warehouse_for(spark, args.source)
    sources = raw_sources(spark, args.source, args.format)
    if args.command in ("refresh", "resume"):
        rows = loads.refresh(warehouse, sources, as_of, resume=args.command == "resume")
        spark.createDataFrame(rows, loads.REFRESH_REPORT).show(args.show, truncate=False)
    else:
        loads.define_warehouse_layers(warehouse)
        loads.load_bronze(warehouse, sources, resume=True)
        loads.load_silver(warehouse, as_of, resume=True)
        loads.publish_gold(warehouse, as_of, resume=True)
        counts = loads.run_quality_suite(warehouse, as_of)
        spark.createDataFrame([(n, c, c == 0) for n, c in counts], loads.SUITE_REPORT).show(
            args.show, truncate=False)


if __name__ == "__main__":
    main()
