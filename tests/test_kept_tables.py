"""The dashboard's hour table, compaction, and sales rebuilt from topic messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import orders
from shopflow.plans import sales as sale_plans
from shopflow.sources.tables import read_table
from shopflow.streaming import dashboard


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _by_hand(log):
    """Sale rows from the latest order, line and user of each id, one dictionary each."""
    latest = {"order_info": {}, "order_detail": {}, "user_info": {}}
    for e in sorted(log, key=lambda e: e["seq"]):
        wanted = ("INSERT", "UPDATE") if e["table_name"] == "user_info" else ("INSERT",)
        if e["entry_type"] != "ROWDATA" or e["db_name"] != "shop_db" or e["table_name"] not in latest or e["op"] not in wanted:
            continue
        for row in e["row_data"]:
            values = {p["name"]: p["value"] for p in row["after"]}
            if values.get("id") is None or e["table_name"] == "order_detail" and values.get("order_id") is None:
                continue
            if e["table_name"] == "order_info":
                try:
                    if dt.datetime.strptime(values["create_time"], "%Y-%m-%d %H:%M:%S").isoformat(" ") != values["create_time"]:
                        continue
                except (TypeError, ValueError, KeyError):
                    continue
            latest[e["table_name"]][values["id"]] = values
    for line in latest["order_detail"].values():
        if order := latest["order_info"].get(line["order_id"]):
            user = latest["user_info"].get(order.get("user_id"), {})
            yield line["id"], order["id"], order.get("user_id"), user.get("gender"), user.get("user_level"), line.get("sku_id"), order["create_time"][:10]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_sales_from_topics_equal_plain_lookups(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    found = sale_plans.sales_topics_replay(spark, data_dir).select("order_detail_id", "order_id", "user_id", "user_gender", "user_level", "sku_id", F.col("dt").cast("string"))
    assert _rows(found) == sorted(_by_hand(read_table(spark, data_dir, "change_log").collect()), key=repr)


def test_messages_keep_positions_of_any_size(spark, tmp_path):
    # Made-up messages, positioned as in the partitions 100 and above of a topic.
    far = 100 << 40
    values = [
        (far, 0, "order", '{"id":"1","create_time":"2024-03-08 10:00:00","order_status":"old"}'),
        (far, 1, "order", '{"id":"1","create_time":"2024-03-08 10:00:00","order_status":"new"}'),
        (far + 1, 0, "order_detail", '{"id":"3","order_id":"1"}'),
    ]
    rows = [(seq, row, dt.datetime(2024, 3, 8), topic, value) for seq, row, topic, value in values]
    spark.createDataFrame(rows, "seq long, row_index int, arrival_time timestamp, topic string, value string").write.partitionBy("topic").json(str(tmp_path / "topics"))
    found = jobs.replay_sales(spark, str(tmp_path / "topics"), str(tmp_path / "out")).current(spark).collect()
    assert [(r["order_detail_id"], r["order_status"]) for r in found] == [("3", "new")]


def test_unusable_messages_are_quarantined(spark, tmp_path):
    # Made-up messages.
    values = [("order", '{"id":"1","create_time":"2024-03-08 10:00:00"}'), ("order", '{"id":"2","create_time":"soon"}'), ("order_detail", '{"id":"3"}'), ("user", '{"id":null}'), ("user", "[oops")]
    rows = [(n, 0, dt.datetime(2024, 3, 8), topic, value) for n, (topic, value) in enumerate(values)]
    spark.createDataFrame(rows, "seq long, row_index int, arrival_time timestamp, topic string, value string").write.partitionBy("topic").json(str(tmp_path / "topics"))
    assert jobs.replay_sales(spark, str(tmp_path / "topics"), str(tmp_path / "out")).current(spark).isEmpty()
    found = {(r["seq"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert found == {(1, "bad_create_time"), (2, "no_order_id"), (3, "no_id"), (4, "not_an_object")}
