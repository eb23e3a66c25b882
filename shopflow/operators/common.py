"""Small building blocks shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopflow.functions.timeparts import MS_PER_DAY


def one_per_seq(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep one row per source position.

    A redelivered row repeats its ``seq`` with identical values, so any copy
    will do.  The partial aggregate drops local copies before the shuffle.
    """
    return df.dropDuplicates(["seq", *extra_keys])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the one that sorts last by ``order``.

    Spark places a per-partition group limit below the shuffle, so only one
    candidate per key and input partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the one that sorts first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[o.asc() for o in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def as_date(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def millis_range_of_days(ts: Column, days: Iterable) -> Column:
    """``ts`` (epoch ms) falls on one of the UTC ``days``.

    Written as ranges on the raw column, so Parquet min/max statistics can
    skip row groups outside the chosen days.
    """
    cond = F.lit(False)
    epoch = _dt.date(1970, 1, 1)
    for d in sorted({as_date(x) for x in days}):
        start = (d - epoch).days * MS_PER_DAY
        cond = cond | ((ts >= F.lit(start)) & (ts < F.lit(start + MS_PER_DAY)))
    return cond


def hours_of_day(spark: SparkSession) -> DataFrame:
    """The 24 two-digit hours '00' to '23' as a one-column DataFrame."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
