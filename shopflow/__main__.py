"""Command-line entry points for the batch jobs and the stream jobs."""

from __future__ import annotations

import argparse
import json

from shopflow import jobs
from shopflow.session import build_session, fresh_folder
from shopflow.streaming import alerts, dau, orders, routing, sales
from shopflow.streaming.runner import run_to_end

STREAMS = {
    "dau-stream": (dau.start_dau_stream, "startup_logs"),
    "first-arrival-feed": (dau.start_first_arrival_feed, "startup_logs"),
    "order-stream": (orders.start_order_stream, "change_log"),
    "alert-stream": (alerts.start_alert_stream, "event_logs"),
    "sale-stream": (sales.start_sale_stream, "change_log"),
    "agent-routing-stream": (routing.start_agent_routing, "collector_lines"),
    "intake-stream": (routing.start_collector_intake, "collector_lines"),
    "change-routing-stream": (routing.start_change_routing, "change_log"),
}
BATCH = {
    "clean-route": jobs.clean_route,
    "intake": jobs.collector_intake,
    "route-changes": jobs.route_changes,
    "first-visits": jobs.rebuild_first_visits,
    "latest-users": jobs.upsert_latest_users,
    "export-day": jobs.export_sales_day,
}


def named_queries() -> dict:
    """Every named query of ``shopflow.plans``, by name."""
    import inspect

    from shopflow.plans import activity, alerts, logs, orders, sales, search, streams

    found = {}
    for module in (activity, orders, logs, sales, alerts, search, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "orders_table":
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow")
    sub = parser.add_subparsers(dest="job", required=True)
    q = sub.add_parser("query", help="run one named query and write its result")
    q.add_argument("name", help="query name, e.g. dau_by_hour")
    q.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    q.add_argument("--out", required=True, help="new folder for the result")
    q.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    for name in BATCH:
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
        p.add_argument("--target", required=True)
        if name == "export-day":
            p.add_argument("--day", required=True)
        if name == "first-visits":
            p.add_argument("--day", action="append", help="UTC day to rebuild; repeat for more, omit for all")
    for name, (_, table) in STREAMS.items():
        p = sub.add_parser(name)
        p.add_argument("--source", help=f"folder receiving {table} files", required=True)
        p.add_argument("--target", help="folder for the job's tables (default: under spark.checkpoint.dir)")
        p.add_argument("--checkpoint", help="checkpoint folder (default: <target>/_checkpoint)")
        p.add_argument("--once", action="store_true", help="process what is there and stop")
        p.add_argument("--max-files", type=int, help="files per micro-batch")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "query":
        queries = named_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; known: {', '.join(sorted(queries))}")
        result = queries[args.name](spark, args.data)
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
        return
    if args.job in BATCH:
        kwargs = {}
        if args.job == "export-day":
            kwargs["day"] = args.day
        if args.job == "first-visits" and args.day:
            kwargs["days"] = args.day
        result = BATCH[args.job](spark, args.data, args.target, **kwargs)
        if result is not None:
            print(json.dumps(result))
        return
    starter, _ = STREAMS[args.job]
    target = args.target or fresh_folder(spark, args.job)
    checkpoint = args.checkpoint or f"{target}/_checkpoint"
    interval = "1 second" if args.job == "order-stream" else "5 seconds"
    query = starter(
        spark, args.source, target, checkpoint, processing_time=None if args.once else interval, max_files_per_trigger=args.max_files
    )
    run_to_end(query)


if __name__ == "__main__":
    main()
