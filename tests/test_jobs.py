"""Batch jobs write what the queries return, and rewrites replace only their part."""

from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import changes
from shopflow.sources.tables import read_table


def test_clean_route_and_intake(spark, sf001, tmp_path):
    distinct = read_table(spark, sf001, "collector_lines").select("seq").distinct().count()
    counts = jobs.clean_route(spark, sf001, str(tmp_path / "agent"))
    assert counts["valid"] + counts["quarantined"] == distinct
    topics = spark.read.json(str(tmp_path / "agent" / "topics"))
    assert topics.count() == counts["valid"]
    assert {r.topic for r in topics.select("topic").distinct().collect()} <= {"topic_start", "topic_event"}
    assert spark.read.json(str(tmp_path / "agent" / "quarantine")).count() == counts["quarantined"]
    intake = jobs.collector_intake(spark, sf001, str(tmp_path / "collector"))
    assert intake["accepted"] + intake["rejected"] == distinct
    assert spark.read.json(str(tmp_path / "collector" / "archive")).count() == intake["accepted"]


def test_route_changes_writes_topics(spark, sf001, tmp_path):
    jobs.route_changes(spark, sf001, str(tmp_path / "changes"))
    written = spark.read.json(str(tmp_path / "changes"))
    want = changes.route_changes(read_table(spark, sf001, "change_log"))
    assert written.count() == want.count()
    assert sorted(r.topic for r in written.select("topic").distinct().collect()) == ["order", "order_detail", "user"]


def test_export_day_replaces_only_its_day(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    jobs.export_sales_day(spark, sf001, out, "2024-03-08")
    jobs.export_sales_day(spark, sf001, out, "2024-03-09")
    jobs.export_sales_day(spark, sf001, out, "2024-03-08")
    back = spark.read.json(out)
    sales = read_table(spark, sf001, "sales_daycount")
    for day in ("2024-03-08", "2024-03-09"):
        want = sales.where(F.col("dt") == day).count()
        assert back.where(F.col("dt") == day).count() == want


def test_rebuild_chosen_days(spark, sf001, tmp_path):
    out = str(tmp_path / "dau")
    jobs.rebuild_first_visits(spark, sf001, out)
    before = spark.read.parquet(out).groupBy("log_date").count().collect()
    jobs.rebuild_first_visits(spark, sf001, out, days=["2024-03-05"])
    after = spark.read.parquet(out).groupBy("log_date").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
