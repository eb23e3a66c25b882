"""Sales search over the daily sales wide table.

A search is a day and a keyword: rows of that day whose item name contains
every keyword term, ignoring case.  Pages come in a fixed order, so
consecutive offsets cover the matches exactly once; breakdowns count the
matches by buyer gender or age band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import contains_all_terms
from shopflow.sources.schemas import SALES_DAYCOUNT

PAGE_SIZES = (10, 20, 50, 100)
SALES_COLUMNS = [f.name for f in SALES_DAYCOUNT.fields]


def day_rows(sales: DataFrame, day) -> DataFrame:
    """One day of the wide table; the equality reaches the Parquet scan."""
    return sales.where(F.col("dt") == F.lit(day).cast("date"))


def export_rows(sales: DataFrame, day) -> DataFrame:
    """The day's rows with the 19 columns copied by name and typed."""
    rows = day_rows(sales, day)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_DAYCOUNT.fields])


def matches(sales: DataFrame, day, keyword: str | None) -> DataFrame:
    """Rows of ``day`` whose ``sku_name`` contains every term of ``keyword``."""
    return day_rows(sales, day).where(contains_all_terms(F.col("sku_name"), keyword))


def page(found: DataFrame, offset: int, size: int) -> DataFrame:
    """Matches ``offset + 1`` to ``offset + size`` in the fixed order.

    The order is user, item, then every other column, ascending with NULLs
    first; Spark keeps only the top ``offset + size`` rows per partition.
    """
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if offset < 0:
        raise ValueError("offset must not be negative")
    ordered = found.select(*SALES_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in SALES_COLUMNS])
    return ordered.offset(offset).limit(size) if offset else ordered.limit(size)


def count_matches(found: DataFrame) -> DataFrame:
    """Exactly one row: the number of matches."""
    return found.agg(F.count(F.lit(1)).alias("matches"))


def _with_share(counts: DataFrame) -> DataFrame:
    # The grouped result has one row per group value, so the total is
    # taken over a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def gender_share(found: DataFrame) -> DataFrame:
    """Matches per buyer gender (NULL is its own group) and their share."""
    return _with_share(found.groupBy("user_gender").agg(F.count(F.lit(1)).alias("rows")))


def age_band(age, edges=(20, 30)):
    lo, hi = edges
    return (
        F.when(age.isNull(), "unknown")
        .when(age < lo, f"under_{lo}")
        .when(age <= hi, f"{lo}_to_{hi}")
        .otherwise(f"over_{hi}")
    )


def age_band_share(found: DataFrame, edges=(20, 30)) -> DataFrame:
    """Matches per buyer age band and their share."""
    banded = found.select(age_band(F.col("user_age"), edges).alias("age_band"))
    return _with_share(banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("rows")))
