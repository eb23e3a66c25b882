"""The command-line entry point runs batch and stream jobs."""

from pyspark.sql import functions as F

from shopflow.__main__ import main
from shopflow.sources.tables import read_table, table_path


def test_export_day_command(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "export")
    main(["export-day", "--data", sf001, "--target", out, "--day", "2024-03-08"])
    want = read_table(spark, sf001, "sales_daycount").where(F.col("dt") == "2024-03-08").count()
    assert spark.read.json(out).count() == want


def test_clean_route_command_prints_counts(spark, sf001, tmp_path, capsys):
    main(["clean-route", "--data", sf001, "--target", str(tmp_path / "agent")])
    printed = capsys.readouterr().out
    assert '"valid"' in printed and '"quarantined"' in printed


def test_stream_command_once(spark, sf001, tmp_path):
    target = str(tmp_path / "feed")
    main(["first-arrival-feed", "--source", table_path(sf001, "startup_logs"), "--target", target, "--once"])
    feed = spark.read.parquet(f"{target}/feed")
    assert feed.count() == feed.select("log_date", "mid").distinct().count() > 0


def test_query_command_runs_a_named_query(spark, sf001, tmp_path):
    from shopflow.__main__ import named_queries
    from shopflow.plans import activity

    assert len(named_queries()) == 42
    out = str(tmp_path / "dau")
    main(["query", "dau_by_hour", "--data", sf001, "--out", out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, activity.dau_by_hour(spark, sf001).collect()))
