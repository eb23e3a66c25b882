import datetime as dt
from decimal import Decimal

import pytest

from shopflow.operators import changes as ops
from shopflow.operators import orders as order_ops
from shopflow.plans import orders

QUERIES = [
    "order_amount_by_day",
    "order_amount_by_hour",
    "province_sales_map",
    "revenue_hour_compare",
    "dashboard_daily_totals",
    "order_rejects",
    "latest_users",
    "change_capture_route",
    "order_line_rejects",
]


CHANGE_SCHEMA = (
    "seq long, arrival_time timestamp, entry_type string, db_name string, table_name string, op string, "
    "row_data array<struct<after: array<struct<name: string, value: string>>>>"
)


def _entry(seq, table, op, *rows, db="shop_db", kind="ROWDATA"):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seq)
    return (seq, t, kind, db, table, op, [{"after": [{"name": k, "value": v} for k, v in r]} for r in rows])


# Made-up orders for the test; the phone numbers are not real.
def _order(oid, amount, created, tel="10012345678", province="1"):
    return [("id", oid), ("province_id", province), ("consignee_tel", tel), ("total_amount", amount), ("create_time", created)]


def test_order_decoding_and_routing(spark):
    entries = [
        _entry(1, "order_info", "INSERT", _order("1", "12.50", "2024-03-01 07:05:00"), _order("2", "n/a", "2024-03-01 08:00:00", tel="12345")),
        _entry(2, "order_info", "UPDATE", _order("1", "99.00", "2024-03-01 07:05:00")),
        _entry(3, "order_info", "INSERT", _order(None, "1", "2024-03-01 07:05:00"), _order("4", "1", "2024/03/01 07:05:00")),
        _entry(4, "order_detail", "INSERT", [("id", "10"), ("order_id", "1")]),
        _entry(5, "user_info", "UPDATE", [("id", "7"), ("birthday", "2000-04-31"), ("gender", "M"), ("gender", "F")]),
        _entry(6, "user_info", "DELETE", [("id", "7")]),
        _entry(7, "order_info", "INSERT", _order("5", "1.5", "2024-03-01 07:05:00"), db="shop_db_archive"),
        (8, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "TRANSACTIONEND", "shop_db", "", None, []),
        _entry(1, "order_info", "INSERT", _order("1", "12.50", "2024-03-01 07:05:00"), _order("2", "n/a", "2024-03-01 08:00:00", tel="12345")),
    ]
    df = spark.createDataFrame(entries, CHANGE_SCHEMA)
    routed = sorted((r.seq, r.row_index, r.topic) for r in ops.route_changes(df).collect())
    assert routed == [(1, 0, "order"), (1, 1, "order"), (3, 0, "order"), (3, 1, "order"), (4, 0, "order_detail"), (5, 0, "user")]
    loaded = {r.id: r for r in ops.load_orders(df).collect()}
    assert set(loaded) == {"1", "2"}
    assert loaded["1"].total_amount == Decimal("12.50") and loaded["1"].create_hour == "07"
    assert loaded["1"].consignee_tel == "100****5678" and loaded["2"].consignee_tel == "*****"
    assert loaded["2"].total_amount is None
    rejects = sorted((r.seq, r.row_index, r.reason) for r in ops.order_rejects(df).collect())
    assert rejects == [(3, 0, "no_id"), (3, 1, "bad_create_time")]
    users = ops.latest_users(ops.user_versions(df)).collect()
    assert [(u.id, u.gender, u.birthday) for u in users] == [("7", "F", None)]
    by_day = order_ops.amount_by_day(ops.load_orders(df)).collect()
    assert [(r.orders, r.order_amount) for r in by_day] == [(2, Decimal("12.50"))]


def test_province_map_lists_every_province(spark):
    entries = [_entry(1, "order_info", "INSERT", _order("1", "5.00", "2024-03-01 07:05:00", province="99"))]
    df = spark.createDataFrame(entries, CHANGE_SCHEMA)
    provinces = spark.createDataFrame([("1", "A"), ("2", "B")], "province_id string, name string")
    out = sorted(tuple(r) for r in order_ops.sales_by_province(ops.load_orders(df), provinces).collect())
    assert out == [("1", "A", 0, None), ("2", "B", 0, None)]


def test_after_image_last_pair_wins(spark):
    import json

    from pyspark.sql import functions as F

    from shopflow.functions.changes import after_image_json, after_value

    images = [
        [("a", "1"), ("b", None)],
        [("a", "1"), ("b", "2"), ("a", "3")],
        [(None, "x"), ("a", "1")],
        [],
    ]
    df = spark.createDataFrame(
        [(i, [{"name": n, "value": v} for n, v in img]) for i, img in enumerate(images)],
        "i int, after array<struct<name: string, value: string>>",
    )
    out = {r.i: (json.loads(r.j), r.a, r.b) for r in df.select("i", after_image_json(F.col("after")).alias("j"), after_value(F.col("after"), "a").alias("a"), after_value(F.col("after"), "b").alias("b")).collect()}
    assert out[0] == ({"a": "1", "b": None}, "1", None)
    assert out[1] == ({"a": "3", "b": "2"}, "3", "2")
    assert out[2] == ({"a": "1"}, "1", None)
    assert out[3] == ({}, None, None)


def test_province_map_for_one_day(spark, sf001):
    from pyspark.sql import functions as F

    from shopflow.plans.orders import orders_table, province_sales_map
    from shopflow.sources.tables import read_table

    day = "2024-03-08"
    got = province_sales_map(spark, sf001, day=day)
    assert got.count() == read_table(spark, sf001, "provinces").count()
    listed = read_table(spark, sf001, "provinces").select("province_id")
    want = orders_table(spark, sf001).where(F.col("create_date") == day).join(listed, "province_id", "left_semi").count()
    assert got.agg(F.sum("orders")).first()[0] == want
