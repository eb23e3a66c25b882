"""Change-log queries: routing, order loading, revenue and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import changes, orders, reports
from shopflow.plans.defaults import REPORT_DAY
from shopflow.sources.tables import read_table


def _changes(spark, data_dir):
    return read_table(spark, data_dir, "change_log")


def change_capture_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, order-line and user messages with each changed row's after-image."""
    return changes.route_changes(_changes(spark, data_dir))


def orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table as the order load keeps it: latest version per id."""
    return changes.load_orders(_changes(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order inserts that cannot be loaded, with the reason."""
    return changes.order_rejects(_changes(spark, data_dir))


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line inserts without a line id or an order id, with the reason."""
    return changes.order_line_rejects(_changes(spark, data_dir))


def order_amount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per creation day."""
    return orders.amount_by_day(orders_table(spark, data_dir))


def order_amount_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per creation day and hour."""
    return orders.amount_by_hour(orders_table(spark, data_dir))


def province_sales_map(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Order count and amount per listed province, one day or all days."""
    return orders.sales_by_province(orders_table(spark, data_dir), read_table(spark, data_dir, "provinces"), day)


def revenue_hour_compare(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Hourly ordered amount for a day and the day before."""
    return reports.revenue_compare(spark, orders_table(spark, data_dir), day)


def dashboard_daily_totals(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """A day's three headline numbers: devices, new devices, ordered amount."""
    return reports.daily_totals(read_table(spark, data_dir, "startup_logs"), orders_table(spark, data_dir), day)


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table: latest record of every user id."""
    return changes.latest_users(changes.user_versions(_changes(spark, data_dir)))
