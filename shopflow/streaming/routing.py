"""Intake as streams: agent line routing, collector intake and change routing.

These jobs hold no state in the stream.  A redelivered copy repeats its
``seq``, so the positions handled so far are kept in a table by arrival day and
looked up there; lines that arrive late, by however much, are routed like any
other.  Each micro-batch writes into folders of its own, so a replay after a
failure replaces its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timeparts import utc_date_of_timestamp
from shopflow.operators import changes, logs
from shopflow.sources.filesets import writer_of
from shopflow.sources.sinks import KeyedTable, partition_values
from shopflow.sources.tables import stream_source
from shopflow.streaming.runner import start


def _seen(target: str) -> KeyedTable:
    """The source positions that a job has handled, by arrival day."""
    return KeyedTable(f"{target}/_seen", ["seq"], [], partition_col="arrival_date")


def _start_once_per_seq(source: DataFrame, target: str, checkpoint: str, name: str, processing_time: str | None, handle: Callable[[DataFrame, str], None]):
    """Hand each micro-batch's rows to ``handle`` that no earlier one had.

    Rows of any age count.  A copy repeats its arrival time, so only the days
    that a batch touches are looked up.
    """
    seen = _seen(target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day = utc_date_of_timestamp(F.col("arrival_time"))
        rows = batch.dropDuplicates(["seq"]).withColumn("arrival_date", day)
        rows.persist()
        try:
            if rows.isEmpty():
                return
            earlier = seen.versions(batch.sparkSession, only=partition_values(rows, "arrival_date"), before=batch_id)
            new = rows if earlier is None else rows.join(earlier.select("seq"), "seq", "left_anti")
            handle(new, f"{writer_of(batch)}-{batch_id}")
            seen.write_batch(new.select("seq", "arrival_date"), batch_id)
        finally:
            rows.unpersist()

    return start(source, write_batch, checkpoint, name, processing_time)


def _write(df: DataFrame, path: str, partitions: list[str], batch: str, fmt: str = "json") -> None:
    out = df.withColumn("batch_id", F.lit(batch))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").format(fmt).save(path)


def start_agent_routing(spark: SparkSession, source, target: str, checkpoint: str, processing_time: str | None = "5 seconds", max_files_per_trigger: int | None = None):
    """Valid agent lines to ``target/topics/topic=...``, the rest to ``target/quarantine``."""

    def handle(lines: DataFrame, batch: str) -> None:
        topic, server_ts, reason = logs.check_agent_line(F.col("line"))
        checked = lines.select("seq", topic.alias("topic"), server_ts.alias("server_ts"), reason.alias("reject_reason"), "line")
        _write(checked.where(F.col("reject_reason").isNull()).select("topic", "seq", "server_ts", "line"), f"{target}/topics", ["topic"], batch)
        _write(checked.where(F.col("reject_reason").isNotNull()).select("reject_reason", "seq", "line"), f"{target}/quarantine", ["reject_reason"], batch)

    lines = stream_source(spark, source, "collector_lines", max_files_per_trigger)
    return _start_once_per_seq(lines, target, checkpoint, "agent_routing", processing_time, handle)


def start_collector_intake(spark: SparkSession, source, target: str, checkpoint: str, processing_time: str | None = "5 seconds", max_files_per_trigger: int | None = None):
    """Stamped JSON logs to ``target/topics/topic=...`` and ``target/archive/arrival_date=...``."""

    def handle(lines: DataFrame, batch: str) -> None:
        routed = logs.stamp_and_route_parsed(logs.with_parsed_json(lines.drop("arrival_date"))).persist()
        try:
            accepted = routed.where(F.col("value").isNotNull())
            _write(accepted.select("topic", "seq", "value"), f"{target}/topics", ["topic"], batch)
            _write(accepted.select("arrival_date", "seq", "value"), f"{target}/archive", ["arrival_date"], batch)
            rejected = routed.where(F.col("value").isNull()).select(utc_date_of_timestamp(F.col("arrival_time")).alias("arrival_date"), "seq", "line")
            _write(rejected, f"{target}/rejected", ["arrival_date"], batch)
        finally:
            routed.unpersist()

    lines = stream_source(spark, source, "collector_lines", max_files_per_trigger)
    return _start_once_per_seq(lines, target, checkpoint, "collector_intake", processing_time, handle)


def start_change_routing(spark: SparkSession, source, target: str, checkpoint: str, processing_time: str | None = "5 seconds", max_files_per_trigger: int | None = None):
    """Order, order-line and user messages to ``target/topic=...``."""

    def handle(entries: DataFrame, batch: str) -> None:
        _write(changes.route_messages(entries), target, ["topic"], batch)

    entries = stream_source(spark, source, "change_log", max_files_per_trigger)
    return _start_once_per_seq(entries, target, checkpoint, "change_routing", processing_time, handle)
