import datetime as dt

from shopflow.operators import changes
from tests.test_orders import CHANGE_SCHEMA


def _messages(spark, values):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, t, v) for i, v in enumerate(values)], "seq long, arrival_time timestamp, value string")


def test_database_pattern(spark):
    rows = [
        (1, None, "ROWDATA", "shop_db", "order_info", "INSERT", [{"after": [{"name": "id", "value": "1"}]}]),
        (2, None, "ROWDATA", "shop_db_archive", "order_info", "INSERT", [{"after": [{"name": "id", "value": "2"}]}]),
    ]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    assert changes.row_changes(df).count() == 1
    assert changes.row_changes(df, db_pattern="shop_db.*").count() == 2
