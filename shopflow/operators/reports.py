"""Dashboard reports: a day's headline numbers and hour-by-hour comparisons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timeparts import MS_PER_DAY, utc_date_of_millis
from shopflow.operators import activity
from shopflow.operators.common import as_date, hours_of_day

# Labels of the three headline numbers, by id.
METRIC_NAMES = {"dau": "Daily active devices", "new_mid": "New devices", "order_amount": "Ordered amount"}


def _end_of_day_millis(d: _dt.date) -> int:
    return ((d - _dt.date(1970, 1, 1)).days + 1) * MS_PER_DAY


def _metric(df: DataFrame, metric_id: str, value) -> DataFrame:
    return df.agg(value.cast("double").alias("value")).select(
        F.lit(metric_id).alias("id"), F.lit(METRIC_NAMES[metric_id]).alias("name"), "value"
    )


def daily_totals(startups: DataFrame, orders: DataFrame, day) -> DataFrame:
    """Three rows ``(id, name, value)``: devices, new devices and ordered amount.

    Both device numbers come from one pass over launches up to the day's
    end, since a device is new when it has no launch before the day.
    """
    d = as_date(day)
    # One pass over launches up to the day's end: per device, its first day
    # ever and whether it launched on the day.
    per_device = (
        activity.usable(startups)
        .where(F.col("ts") < F.lit(_end_of_day_millis(d)))
        .select("mid", utc_date_of_millis(F.col("ts")).alias("log_date"))
        .groupBy("mid")
        .agg(F.min("log_date").alias("first_day"), F.max(F.col("log_date") == F.lit(d)).alias("active"))
    )
    counts = per_device.agg(
        F.count_if(F.col("active")).cast("double").alias("dau"),
        F.count_if(F.col("first_day") == F.lit(d)).cast("double").alias("new_mid"),
    )
    devices = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("id"), F.lit(METRIC_NAMES[m]).alias("name"), F.col(m).alias("value"))
                    for m in ("dau", "new_mid")
                ]
            )
        ).alias("m")
    ).select("m.*")
    amount = _metric(orders.where(F.col("create_date") == F.lit(d)), "order_amount", F.sum("total_amount"))
    return devices.unionByName(amount)


def compare_days(spark: SparkSession, hourly: DataFrame, day, date_col: str, hour_col: str, value) -> DataFrame:
    """24 rows ``(hour, today, yesterday)`` of ``value`` for a day and the day before.

    ``hourly`` holds rows with a date column and a two-digit hour column;
    hours without rows, or whose value is NULL, show 0.
    """
    d = as_date(day)
    prev = d - _dt.timedelta(days=1)
    rows = hourly.where(F.col(date_col).isin(F.lit(d), F.lit(prev)))
    per_hour = rows.groupBy(F.col(hour_col).alias("hour")).agg(
        value(F.col(date_col) == F.lit(d)).cast("double").alias("today"),
        value(F.col(date_col) == F.lit(prev)).cast("double").alias("yesterday"),
    )
    return hours_of_day(spark).join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce("today", F.lit(0.0)).alias("today"),
        F.coalesce("yesterday", F.lit(0.0)).alias("yesterday"),
    )


def revenue_compare(spark: SparkSession, orders: DataFrame, day) -> DataFrame:
    """Hourly ordered amount for a day and the day before, 24 hours filled."""
    return compare_days(
        spark, orders, day, "create_date", "create_hour", lambda on: F.sum(F.when(on, F.col("total_amount")))
    )
