"""Declared schemas of the shop's raw tables.

Readers always pass these schemas, so a scan never infers types and a
stream source can be started before its first file lands.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names):
    return [StructField(n, StringType()) for n in names]


ENVELOPE = [StructField("seq", LongType()), StructField("arrival_time", TimestampType())]

STARTUP_LOGS = StructType(
    ENVELOPE
    + _strings("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
    + [StructField("ts", LongType())]
)

EVENT_LOGS = StructType(
    ENVELOPE
    + _strings("mid", "uid", "appid", "area", "os", "ch", "type", "evid", "pgid", "npgid", "itemid")
    + [StructField("ts", LongType())]
)

COLLECTOR_LINES = StructType(ENVELOPE + [StructField("line", StringType())])

AFTER_IMAGE = ArrayType(StructType([StructField("name", StringType()), StructField("value", StringType())]))

CHANGE_LOG = StructType(
    ENVELOPE
    + _strings("entry_type", "db_name", "table_name", "op")
    + [StructField("row_data", ArrayType(StructType([StructField("after", AFTER_IMAGE)])))]
)

SALES_DAYCOUNT = StructType(
    _strings("user_id", "sku_id", "user_gender")
    + [StructField("user_age", IntegerType())]
    + _strings("user_level")
    + [StructField("sku_price", DoubleType())]
    + _strings(
        "sku_name",
        "sku_tm_id",
        "sku_category1_id",
        "sku_category2_id",
        "sku_category3_id",
        "sku_category1_name",
        "sku_category2_name",
        "sku_category3_name",
        "spu_id",
    )
    + [
        StructField("sku_num", LongType()),
        StructField("order_count", LongType()),
        StructField("order_amount", DoubleType()),
        StructField("dt", DateType()),
    ]
)

PROVINCES = StructType(_strings("province_id", "name"))

TABLES = {
    "startup_logs": STARTUP_LOGS,
    "event_logs": EVENT_LOGS,
    "collector_lines": COLLECTOR_LINES,
    "change_log": CHANGE_LOG,
    "sales_daycount": SALES_DAYCOUNT,
    "provinces": PROVINCES,
}

# Columns of the order_info after-image, in table order.
ORDER_COLUMNS = [
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
]
