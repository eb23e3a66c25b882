"""Sales search and export queries over ``sales_daycount``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import search
from shopflow.plans.defaults import AGE_BAND_EDGES, SEARCH_DAY, SEARCH_KEYWORD, SEARCH_OFFSET, SEARCH_PAGE_SIZE
from shopflow.sources.tables import read_table


def _found(spark, data_dir, day, keyword):
    return search.matches(read_table(spark, data_dir, "sales_daycount"), day, keyword)


def sales_search_page(
    spark: SparkSession,
    data_dir: str,
    day=SEARCH_DAY,
    keyword: str | None = SEARCH_KEYWORD,
    offset: int = SEARCH_OFFSET,
    size: int = SEARCH_PAGE_SIZE,
) -> DataFrame:
    """One page of a day's sales matching a keyword, in a fixed order."""
    return search.page(_found(spark, data_dir, day, keyword), offset, size)


def sales_search_count(spark: SparkSession, data_dir: str, day=SEARCH_DAY, keyword: str | None = SEARCH_KEYWORD) -> DataFrame:
    """How many of a day's sales match a keyword."""
    return search.count_matches(_found(spark, data_dir, day, keyword))


def sales_gender_share(spark: SparkSession, data_dir: str, day=SEARCH_DAY, keyword: str | None = SEARCH_KEYWORD) -> DataFrame:
    """A day's keyword matches by buyer gender, with shares."""
    return search.gender_share(_found(spark, data_dir, day, keyword))


def sales_age_band_share(
    spark: SparkSession, data_dir: str, day=SEARCH_DAY, keyword: str | None = SEARCH_KEYWORD, edges=AGE_BAND_EDGES
) -> DataFrame:
    """A day's keyword matches by buyer age band, with shares."""
    return search.age_band_share(_found(spark, data_dir, day, keyword), edges)


def daily_sales_export(spark: SparkSession, data_dir: str, day=SEARCH_DAY) -> DataFrame:
    """One day of the daily sales table as export documents."""
    return search.export_rows(read_table(spark, data_dir, "sales_daycount"), day)
