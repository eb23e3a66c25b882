"""Log intake queries over ``collector_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import logs
from shopflow.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "collector_lines")


def agent_log_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line tagged startup, event or NULL from its JSON type."""
    return logs.tag_log_type(_lines(spark, data_dir))


def agent_log_clean_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw agent line with its topic or reject reason."""
    return logs.clean_and_route(_lines(spark, data_dir))


def log_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent lines per arrival day, topic and reject reason."""
    return logs.reject_summary(_lines(spark, data_dir))


def log_collector_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted JSON app logs, stamped with arrival time and routed by type."""
    return logs.stamp_and_route(_lines(spark, data_dir))


def framed_upload_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action inside the framed uploads, with its device and account."""
    return logs.upload_actions(_lines(spark, data_dir))
