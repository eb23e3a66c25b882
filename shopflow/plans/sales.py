"""Sale detail queries over the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import changes, sales
from shopflow.session import fresh_folder
from shopflow.sources.tables import read_table


def _changes(spark, data_dir):
    return read_table(spark, data_dir, "change_log")


def _orders_with_id(change_log: DataFrame) -> DataFrame:
    rows = changes.table_rows(change_log, "order_info", ("INSERT",))
    return changes.decode_orders(rows).where(F.col("id").isNotNull())


def reconcile_orders_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders matched with all their lines, regardless of arrival time."""
    log = _changes(spark, data_dir)
    orders = changes.latest_orders(_orders_with_id(log))
    lines = sales.latest_line_per_id(changes.line_versions(log))
    return sales.reconcile(orders, lines)


def late_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order exists but arrived more than 300 s apart."""
    log = _changes(spark, data_dir)
    keyed = changes.line_versions(log).where(F.col("order_id").isNotNull())
    return sales.late_lines(_orders_with_id(log), sales.latest_line_per_id(keyed))


def sale_detail_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale table in one batch: lines joined to orders within 300 s, with buyers."""
    log = _changes(spark, data_dir)
    return sales.sale_details(changes.order_versions(log), changes.line_versions(log), changes.user_versions(log))


def sales_topics_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full sales table, rebuilt from the messages that the change log sends to the topics."""
    target = fresh_folder(spark, "sales_topics_replay")
    jobs.route_changes(spark, data_dir, f"{target}/topics")
    return jobs.replay_sales(spark, f"{target}/topics", target).current(spark).select(*sales.SALE_COLUMNS)
