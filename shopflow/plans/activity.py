"""Daily active device queries over ``startup_logs``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import activity
from shopflow.operators.common import as_date, hours_of_day, millis_range_of_days
from shopflow.plans.defaults import REPORT_DAY, SUPPORT_DEVICE
from shopflow.sources.tables import read_table


def first_visits_batch(spark: SparkSession, data_dir: str, days: Iterable | None = None) -> DataFrame:
    """The daily first-launch table, rebuilt for chosen UTC days (default all)."""
    return activity.first_visits(read_table(spark, data_dir, "startup_logs"), days)


def dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices launched per UTC day."""
    return activity.dau_by_day(read_table(spark, data_dir, "startup_logs"))


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per UTC day by the hour of their first launch that day."""
    return activity.dau_by_hour(first_visits_batch(spark, data_dir))


def active_devices_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices launched per UTC day and hour."""
    return activity.active_devices_by_hour(read_table(spark, data_dir, "startup_logs"))


def new_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose first launch in the whole history falls on each day."""
    return activity.new_devices_by_day(read_table(spark, data_dir, "startup_logs"))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices first seen on a day come back on each later day."""
    return activity.device_retention(activity.device_days(read_table(spark, data_dir, "startup_logs")))


def match_device_startups(spark: SparkSession, data_dir: str, mid: str = SUPPORT_DEVICE) -> DataFrame:
    """Every launch of one device, for support."""
    return activity.match_device(read_table(spark, data_dir, "startup_logs"), mid)


def log_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch and action rows without a device id or client time."""
    return activity.decode_rejects(read_table(spark, data_dir, "startup_logs"), "startup").unionByName(
        activity.decode_rejects(read_table(spark, data_dir, "event_logs"), "event")
    )


def dau_hour_compare(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Hourly first-launch counts for a day and the day before, 24 hours filled.

    Only the two days are read: the day filter becomes a ``ts`` range on the
    scan before the per-device window.
    """
    d = as_date(day)
    prev = d.fromordinal(d.toordinal() - 1)
    startups = read_table(spark, data_dir, "startup_logs")
    visits = activity.first_visits(startups.where(millis_range_of_days(F.col("ts"), [d, prev])))
    hourly = visits.groupBy(F.col("log_hour").alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(d)).cast("double").alias("today"),
        F.count_if(F.col("log_date") == F.lit(prev)).cast("double").alias("yesterday"),
    )
    return (
        hours_of_day(spark)
        .join(hourly, "hour", "left")
        .select("hour", F.coalesce("today", F.lit(0.0)).alias("today"), F.coalesce("yesterday", F.lit(0.0)).alias("yesterday"))
    )
