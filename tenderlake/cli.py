"""Command line: the daily run, a backfill, or one report written to Parquet.

    spark-submit -m tenderlake run-day  --data DIR --root ROOT --day 20261015
    spark-submit -m tenderlake collect  --data DIR --root ROOT --url https://… --day 20261015
    spark-submit -m tenderlake backfill --data DIR --root ROOT --first 20261001 --last 20261031
    spark-submit -m tenderlake report   --data DIR --name gold_by_sector --out OUT

``--data`` holds the stored tables (``<name>.parquet``); ``--root`` is the
deployment folder for tables, topics and checkpoints (seeded from ``--data``
on first use); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tenderlake.schemas import DEFAULT_MODALITY
from tenderlake.session import apply_recommended_conf

# Report name → "module:function" of a job taking (spark, data_dir).
REPORTS = {
    name: f"tenderlake.plans.{module}:{name}"
    for module, names in {
        "raw_reports": ["flatten_select", "classify_sector", "keyword_match", "value_band", "window_filter",
                        "modality_filter", "state_filter", "dedup_by_key", "silver_transform", "arrival_lag_by_batch"],
        "silver_reports": ["year_month", "code_label_audit", "sector_reclassify", "transformed_messages"],
        "message_reports": ["message_decode", "lenient_cast", "dead_letter_raw", "duplicate_messages"],
        "page_reports": ["page_unnest", "paged_scan", "pending_pages", "page_scan_audit"],
        "gold_reports": ["gold_by_sector", "gold_by_state", "gold_by_band", "gold_by_status", "gold_by_month",
                         "gold_bundle", "gold_ordering", "gold_rebuild", "gold_by_state_approx"],
        "bronze_reports": ["payload_field_profile", "layer_reconcile", "silver_from_bronze"],
        "merge_jobs": ["upsert_counts", "silver_changes", "batch_load_report"],
        "run_reports": ["collection_window"],
        "agency_reports": ["agency_share_by_state", "split_purchases"],
    }.items()
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tenderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    day = sub.add_parser("run-day", help="raw collection, Silver merge and Gold refresh for one day")
    day.add_argument("--data", required=True)
    day.add_argument("--root", required=True)
    day.add_argument("--day", help="yyyyMMdd; today (UTC) when absent")
    back = sub.add_parser("backfill", help="the daily run over a range of days, resuming after the last completed day")
    back.add_argument("--data", required=True)
    back.add_argument("--root", required=True)
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    back.add_argument("--days-per-run", type=int, default=92)
    live = sub.add_parser("collect", help="the daily run with notices fetched from the live search")
    live.add_argument("--data", required=True)
    live.add_argument("--root", required=True)
    live.add_argument("--url", required=True, help="address of the notice search")
    live.add_argument("--day", help="yyyyMMdd; today (UTC) when absent")
    live.add_argument("--run-id", help="names the page log; a stopped run goes on with its own (default: day, method and state)")
    live.add_argument("--delay", type=float, default=1.5, help="seconds between the requests of one worker")
    live.add_argument("--workers", type=int, default=8, help="workers that ask at the same time")
    live.add_argument("--skip-failed", action="store_true", help="go on without scans that stay incomplete")
    for run in (day, live, back):
        run.add_argument("--modality", type=int, default=DEFAULT_MODALITY, help="procurement method")
        run.add_argument("--state", help="one state; all states when absent")
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("--data", required=True)
    rep.add_argument("--name", required=True, choices=sorted(REPORTS))
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = apply_recommended_conf(SparkSession.builder.appName(f"tenderlake-{args.command}")).getOrCreate()
    from tenderlake.plans import medallion
    from tenderlake.sources.tables import read_table

    if args.command == "report":
        module, func = REPORTS[args.name].split(":")
        getattr(importlib.import_module(module), func)(spark, args.data).write.mode("overwrite").parquet(args.out)
        return
    # An impossible day stops the run before it makes any table.
    run_day = None if args.command == "backfill" else medallion.resolve_day(args.day)
    paths = medallion.PipelinePaths(args.root)
    if not medallion.is_seeded(spark, paths):
        medallion.seed(spark, args.data, paths)
    if args.command == "collect":
        from tenderlake.plans.live_collection import collect_day
        from tenderlake.sources.live_pages import http_service

        run_id = args.run_id or f"{run_day}-{args.modality}-{args.state or 'all'}"
        print(
            collect_day(
                spark, run_day, http_service(args.url), paths, run_id, args.modality, args.state,
                skip_failed=args.skip_failed, delay_seconds=args.delay, workers=args.workers,
            )
        )
        return
    pages = read_table(spark, args.data, "api_pages")
    if args.command == "run-day":
        report = medallion.run_days(spark, pages, paths, [run_day], modality=args.modality, state=args.state)
    else:
        report = medallion.backfill(
            spark, pages, paths, args.first, args.last, days_per_run=args.days_per_run, modality=args.modality, state=args.state
        )
    print(report)
