"""Coupon-abuse queries over ``event_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import alerts
from shopflow.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "event_logs")


def coupon_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 30 s / 5 s window where the coupon rule fires, before throttling."""
    return alerts.alerting_windows(_events(spark, data_dir)).drop("start_ms")


def vetoed_coupon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with 3+ coupon accounts where an item click vetoed the alert."""
    return alerts.vetoed_windows(_events(spark, data_dir))


def coupon_alert_backfill(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 30,
    slide_seconds: int = 5,
    min_accounts: int = 3,
    throttle_seconds: int = 60,
) -> DataFrame:
    """Throttled alerts over the stored history, with every rule setting a parameter."""
    return alerts.coupon_alerts(
        _events(spark, data_dir), window_seconds * 1000, slide_seconds * 1000, min_accounts, throttle_seconds * 1000
    )
