"""Command-line entry point for the scheduled jobs.

    python -m dialmetrics daily-load --source DIR --history DIR [--day YYYY-MM-DD] [--failed T ...]
    python -m dialmetrics resume     --source DIR --history DIR [--day YYYY-MM-DD]
    python -m dialmetrics backfill   --source DIR --history DIR --day YYYY-MM-DD --days N
    python -m dialmetrics restate    --source DIR --history DIR --day YYYY-MM-DD --days N
    python -m dialmetrics stage      --source DIR --target DIR
    python -m dialmetrics audit      --source DIR --target DIR
    python -m dialmetrics stream-load --source DIR --calls DIR --activity DIR --facts DIR
                                      --progress DIR --history DIR [--available-now [--finish]]

``--source`` holds the exports (``<table>.parquet``); with ``--staged DIR``
the logs and lookups are read from a folder written by ``stage`` instead,
which lets a daily run open only the active tenants' folders of its days.
``audit`` writes the registry and log quality reports under ``--target``,
one Parquet table per report. ``stream-load`` reads the logs as streams from
``--calls`` and ``--activity`` and appends each day to history once it is
final; it runs until stopped, or with ``--available-now`` processes what has
arrived (and with ``--finish`` also loads the days that are not final yet).
The day defaults to yesterday. ``stage`` and ``audit`` refuse to write into an existing folder.
The session comes from ``spark-submit`` (master, resources and
``spark.checkpoint.dir``, which must name a folder shared by all executors).
"""

from __future__ import annotations

import argparse
import sys

from dialmetrics import jobs
from dialmetrics.functions.dates import as_date
from dialmetrics.plans import loads
from dialmetrics.session import build_session, checkpoint_root
from dialmetrics.sources.staging import read_staged_tables, stage_exports
from dialmetrics.sources.tables import read_dialer_tables, read_export
from dialmetrics.streaming import history_load


#: Quality reports written by ``audit``, each a job over the export folder.
AUDITS = {
    "header_audit": jobs.header_audit,
    "duplicate_active_tenants": jobs.duplicate_active_tenants,
    "unmapped_status_codes": jobs.unmapped_status_codes,
    "status_code_conflicts": jobs.status_code_conflicts,
    "duplicate_log_rows": jobs.duplicate_log_rows,
    "duplicate_agent_names": jobs.duplicate_agent_names,
    "unknown_agent_activity": jobs.unknown_agent_activity,
    "login_case_variants": jobs.login_case_variants,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dialmetrics", description=__doc__.splitlines()[0])
    parser.add_argument(
        "command", choices=["daily-load", "resume", "backfill", "restate", "stage", "audit", "stream-load"]
    )
    parser.add_argument("--source", required=True, help="folder of dialer and registry exports")
    parser.add_argument("--history", help="history table location")
    parser.add_argument("--staged", default=None, help="read logs and lookups from this staged folder")
    parser.add_argument("--target", default=None, help="where `stage` writes the staged tables")
    parser.add_argument("--day", default=None, help="day to load (default: yesterday)")
    parser.add_argument("--days", type=int, default=1, help="number of days for backfill and restate")
    parser.add_argument("--failed", nargs="*", default=[], help="tenants whose source could not be read")
    parser.add_argument(
        "--strict-registry", action="store_true", help="stop when a tenant is listed on several active rows"
    )
    parser.add_argument("--calls", help="folder the call log files arrive in (stream-load)")
    parser.add_argument("--activity", help="folder the activity log files arrive in (stream-load)")
    parser.add_argument("--facts", help="where stream-load keeps its agent-day statistics")
    parser.add_argument("--progress", help="where stream-load saves offsets and state")
    parser.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--finish", action="store_true", help="after stopping, load the days not final yet")
    args = parser.parse_args(argv)

    spark = build_session("dialmetrics-" + args.command)
    if args.command in ("stage", "audit"):
        if not args.target:
            parser.error(f"{args.command} needs --target")
        if args.command == "stage":
            stage_exports(spark, args.source, args.target)
        else:
            for name, job in AUDITS.items():
                job(spark, args.source).write.mode("errorifexists").parquet(f"{args.target.rstrip('/')}/{name}")
        return 0
    if not args.history:
        parser.error(f"{args.command} needs --history")
    if args.command == "stream-load":
        needed = {"--calls": args.calls, "--activity": args.activity, "--facts": args.facts, "--progress": args.progress}
        missing = [flag for flag, value in needed.items() if not value]
        if missing:
            parser.error(f"stream-load needs {' '.join(missing)}")
        lookups = read_dialer_tables(spark, args.source)
        registry = read_export(spark, args.source, "registry")
        query = history_load.start_streaming_history_load(
            spark, args.calls, args.activity, lookups, registry, args.facts, args.history, args.progress,
            available_now=args.available_now,
        )
        query.awaitTermination()
        if args.finish:
            history_load.finish_streaming_history_load(spark, args.facts, lookups, registry, args.history)
        return 0
    checkpoint_root(spark)
    tables = read_staged_tables(spark, args.staged) if args.staged else read_dialer_tables(spark, args.source)
    registry = read_export(spark, args.source, "registry")
    day = as_date(args.day)
    if args.command == "daily-load":
        rows, audit = loads.daily_scorecard_load(
            spark, tables, registry, args.history, day, args.failed, strict_registry=args.strict_registry
        )
        print(f"{args.command} {day}: {rows.count()} rows")
        audit.show(truncate=False)
    elif args.command == "resume":
        rows = loads.scorecard_load_resume(spark, tables, registry, args.history, day)
        print(f"{args.command} {day}: {rows.count()} rows")
    elif args.command == "backfill":
        rows = loads.scorecard_backfill(spark, tables, registry, args.history, day, args.days)
        print(f"{args.command} {day} +{args.days}d: {rows.count()} rows")
    else:
        report = loads.late_row_restatement(spark, tables, registry, args.history, day, args.days)
        report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
