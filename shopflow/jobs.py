"""Batch jobs that write their results: the named queries plus their sinks.

Each job reads the stored tables from ``data_dir`` and writes under
``target``.  Intake jobs add each delivery to the earlier ones; rebuilds and
exports replace exactly the days they are asked for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timeparts import is_local_datetime
from shopflow.operators import activity, changes, logs, messages, sales, search
from shopflow.sources.filesets import FileSets
from shopflow.sources.sinks import KeyedTable, archive_by_day, export_day, write_by_topic
from shopflow.sources.tables import read_table


def clean_route(spark: SparkSession, data_dir: str, target: str, delivery: str | None = None) -> dict:
    """Valid agent lines to ``target/topics/topic=...``, the rest to ``target/quarantine``.

    Rows are added to what earlier deliveries wrote; running the same named
    ``delivery`` again replaces its own rows.
    """
    checked = logs.clean_and_route(read_table(spark, data_dir, "collector_lines")).persist()
    try:
        valid = checked.where(F.col("reject_reason").isNull()).select("topic", "seq", "server_ts", "line")
        write_by_topic(valid, f"{target}/topics", delivery=delivery)
        bad = checked.where(F.col("reject_reason").isNotNull()).select("reject_reason", "seq", "line")
        write_by_topic(bad, f"{target}/quarantine", topic_col="reject_reason", delivery=delivery)
        counts = {r["ok"]: r["n"] for r in checked.groupBy(F.col("reject_reason").isNull().alias("ok")).count().withColumnRenamed("count", "n").collect()}
    finally:
        checked.unpersist()
    return {"valid": counts.get(True, 0), "quarantined": counts.get(False, 0)}


def collector_intake(spark: SparkSession, data_dir: str, target: str, delivery: str | None = None) -> dict:
    """Accepted logs to topic folders and a day archive; returns the rejected count.

    Deliveries add up as in ``clean_route``.
    """
    lines = read_table(spark, data_dir, "collector_lines")
    routed = logs.stamp_and_route(lines).persist()
    try:
        write_by_topic(routed.select("topic", "value"), f"{target}/topics", delivery=delivery)
        archive_by_day(routed.select("arrival_date", "value"), f"{target}/archive", delivery=delivery)
        accepted = routed.count()
    finally:
        routed.unpersist()
    rejected = logs.collector_rejects(lines).count()
    return {"accepted": accepted, "rejected": rejected}


def route_changes(spark: SparkSession, data_dir: str, target: str, delivery: str | None = None) -> None:
    """Change messages as JSON lines under ``target/topic=...``; deliveries add up as in ``clean_route``."""
    write_by_topic(changes.route_changes(read_table(spark, data_dir, "change_log")), target, delivery=delivery)


def replay_sales(spark: SparkSession, topics: str, target: str) -> KeyedTable:
    """Rebuild the full sales table from the messages under ``topics``.

    Sales go to ``target/sales``, keyed by line id; messages that no job can use
    go to ``target/quarantine`` with the reason.
    """
    stored = spark.read.schema(messages.MESSAGE).json(topics)
    usable_time = is_local_datetime(F.try_element_at("image", F.lit("create_time")))
    FileSets(f"{target}/quarantine", "reason").add(messages.message_rejects(stored, usable_time))
    log = messages.as_change_log(stored)
    lines = sales.latest_line_per_id(changes.line_versions(log).where(F.col("order_id").isNotNull()))
    rows = sales.full_sales(changes.latest_orders(changes.order_versions(log)), lines, changes.latest_users(changes.user_versions(log)))
    table = KeyedTable(f"{target}/sales", ["order_detail_id"], [], partition_col="dt")
    table.write_batch(rows)
    return table


def rebuild_first_visits(spark: SparkSession, data_dir: str, target: str, days: Iterable | None = None) -> None:
    """Overwrite only the chosen days (default all) of the daily first-launch table."""
    visits = activity.first_visits(read_table(spark, data_dir, "startup_logs"), days)
    if days is None:
        visits.write.mode("overwrite").partitionBy("log_date").parquet(target)
        return
    # Each chosen day's folder is written even if the day has no launches left.
    for day in sorted({str(d) for d in days}):
        visits.where(F.col("log_date") == F.lit(day).cast("date")).drop("log_date").write.mode("overwrite").parquet(f"{target}/log_date={day}")


def upsert_latest_users(spark: SparkSession, data_dir: str, target: str) -> None:
    """Upsert every user's latest record into the user table keyed by id."""
    table = KeyedTable(target, ["id"], [F.col("seq")], pick="last")
    users = changes.latest_users(changes.user_versions(read_table(spark, data_dir, "change_log")))
    table.write_batch(users)


def export_sales_day(spark: SparkSession, data_dir: str, target: str, day) -> None:
    """One day of the daily sales table as JSON documents under ``target/dt=<day>``."""
    export_day(search.export_rows(read_table(spark, data_dir, "sales_daycount"), day), target, day)
