"""Revenue reports over the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _totals():
    return [F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("order_amount")]


def amount_by_day(orders: DataFrame) -> DataFrame:
    """Order count and amount per creation day, whatever the status."""
    return orders.groupBy("create_date").agg(*_totals())


def amount_by_hour(orders: DataFrame) -> DataFrame:
    """Order count and amount per creation day and hour; hours sum to the day."""
    return orders.groupBy("create_date", "create_hour").agg(*_totals())


def sales_by_province(orders: DataFrame, provinces: DataFrame, day=None) -> DataFrame:
    """Order count and amount for every listed province, zero when it has none.

    Orders are reduced to one row per province id before meeting the
    province list, so only a handful of rows reach the join.
    """
    if day is not None:
        orders = orders.where(F.col("create_date") == F.lit(day).cast("date"))
    per_id = orders.where(F.col("province_id").isNotNull()).groupBy("province_id").agg(*_totals())
    return provinces.select("province_id", "name").join(per_id, "province_id", "left").select(
        "province_id", "name", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "order_amount"
    )
