"""One bad value affects its own row only.  All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import logs
from shopflow.operators.changes import parse_amount

ARRIVED = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize(
    "line, tag",
    [
        ('{"type":"startup"}', "startup"),
        (' {"type":"event","x":{"y":[1,{}]}} ', "event"),
        ('{"type":"startup"}{"x":1}', None),
        ('{"type":"startup"},{"x":1}', None),
        ('{"type":"startup"} junk }', None),
        ('{"type":"startup"}],[{"x":1}', None),
        ("{}", None),
    ],
)
def test_a_line_is_one_json_object(spark, line, tag):
    df = spark.createDataFrame([(1, ARRIVED, line)], "seq long, arrival_time timestamp, line string")
    assert logs.tag_log_type(df).first()["log_type"] == tag
    accepted = logs.stamp_and_route(df).count()
    assert accepted == (1 if tag or line == "{}" else 0)


def test_line_break_in_prefix_is_a_bad_prefix(spark):
    lines = ["1234567890123\u0085|{}", "1234567890123|{}"]
    df = spark.createDataFrame([(i, ARRIVED, x) for i, x in enumerate(lines)], "seq long, arrival_time timestamp, line string")
    found = {r["seq"]: (r["reject_reason"], r["server_ts"]) for r in logs.clean_and_route(df).collect()}
    assert found == {0: ("bad_prefix", None), 1: (None, 1234567890123)}


def test_amount_ends_with_its_digits(spark):
    df = spark.createDataFrame([("12.50",), ("12.50\n",)], "a string")
    assert [r[0] and float(r[0]) for r in df.select(parse_amount(F.col("a"))).collect()] == [12.5, None]


def test_a_day_that_became_empty_is_replaced(spark, tmp_path):
    columns = "seq long, arrival_time timestamp, mid string, uid string, appid string, area string, os string, ch string, type string, vs string, ts long"
    launch = lambda ts: (1, ARRIVED, "m", "u", "shop", "x", "ios", "appstore", "startup", "1", ts)
    data, out = str(tmp_path / "data"), str(tmp_path / "dau")
    day = 86_400_000
    spark.createDataFrame([launch(1_709_251_200_000)], columns).write.parquet(f"{data}/startup_logs.parquet")
    jobs.rebuild_first_visits(spark, data, out)
    spark.createDataFrame([launch(1_709_251_200_000 + day)], columns).write.mode("overwrite").parquet(f"{data}/startup_logs.parquet")
    jobs.rebuild_first_visits(spark, data, out, days=["2024-03-01", "2024-03-02"])
    assert [str(r["log_date"]) for r in spark.read.parquet(out).collect()] == ["2024-03-02"]
