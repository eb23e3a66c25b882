"""The shop database's change log: routing, after-images and decoded rows.

A change entry carries one table's changed rows; each row's after-image is a
list of ``(name, value)`` text pairs.  Entries are exploded to one row per
changed row, keeping the entry's ``seq`` and ``arrival_time`` and the row's
0-based position, which together order every version of a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.changes import after_image_json, after_map, image_value
from shopflow.functions.text import mask_middle
from shopflow.functions.timeparts import is_local_datetime, local_date, local_hour, strict_date
from shopflow.operators.common import latest_per_key
from shopflow.sources.schemas import ORDER_COLUMNS

SHOP_DB = "shop_db"

# Routing rules: (table_name, operations, topic).  Everything else is dropped.
ROUTES = [
    ("order_info", ("INSERT",), "order"),
    ("order_detail", ("INSERT",), "order_detail"),
    ("user_info", ("INSERT", "UPDATE"), "user"),
]

ORDER_OUTPUT = [*ORDER_COLUMNS, "create_date", "create_hour"]
ORDER_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def row_changes(changes: DataFrame, db: str = SHOP_DB, db_pattern: str | None = None) -> DataFrame:
    """Data entries of one database, one row per changed row.

    Transaction markers carry no rows and are dropped, as are other
    databases: ``db`` names one exactly, or ``db_pattern`` (a regular
    expression over the whole name) selects several.  Entries that hold only
    some of their rows say in ``first_row`` where those start.  Output: seq,
    arrival_time, table_name, op, row_index, after.
    """
    in_db = F.col("db_name").rlike(f"^(?:{db_pattern})$") if db_pattern else F.col("db_name") == F.lit(db)
    entries = changes.where((F.col("entry_type") == "ROWDATA") & in_db)
    first = F.col("first_row") if "first_row" in changes.columns else F.lit(0)
    return entries.select(
        "seq",
        "arrival_time",
        "table_name",
        "op",
        first.alias("first"),
        F.posexplode("row_data").alias("place", "row"),
    ).select("seq", "arrival_time", "table_name", "op", (F.col("first") + F.col("place")).alias("row_index"), F.col("row")["after"].alias("after"))


def route_topic() -> Column:
    """The topic of a changed row under ``ROUTES``, NULL when it is dropped."""
    topic = None
    for table, ops, name in ROUTES:
        cond = (F.col("table_name") == table) & F.col("op").isin(*ops)
        topic = F.when(cond, name) if topic is None else topic.when(cond, name)
    return topic


def route_messages(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Order, order-line and user messages carrying each row's after-image.

    Copies of an entry are not removed here; ``route_changes`` does that.
    """
    rows = row_changes(changes, db).withColumn("topic", route_topic()).where(F.col("topic").isNotNull())
    return rows.select(
        "seq",
        "row_index",
        "topic",
        "arrival_time",
        after_image_json(F.col("after")).alias("value"),
    )


def route_changes(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Routed messages, one per changed row of a distinct entry."""
    return route_messages(changes, db).dropDuplicates(["seq", "row_index"])


def _with_image(rows: DataFrame) -> DataFrame:
    """Add the after-image as a map, built once per row for all lookups."""
    return rows.withColumn("image", after_map(F.col("after")))


def table_rows(changes: DataFrame, table: str, ops: tuple[str, ...], db: str = SHOP_DB) -> DataFrame:
    """Changed rows of one table and set of operations."""
    rows = row_changes(changes.where(F.col("table_name") == table), db)
    return rows.where(F.col("op").isin(*ops))


def parse_amount(text: Column) -> Column:
    """DECIMAL(16,2) for an optional minus, digits and at most two decimals."""
    return F.when(text.rlike(ORDER_AMOUNT), text.try_cast("decimal(16,2)"))


def decode_orders(order_rows: DataFrame) -> DataFrame:
    """Order columns from the after-image, typed; keeps seq, row_index, arrival_time."""
    image = F.col("image")
    cols = [image_value(image, c).alias(c) for c in ORDER_COLUMNS]
    decoded = _with_image(order_rows).select("seq", "row_index", "arrival_time", *cols)
    return decoded.withColumns(
        {
            "total_amount": parse_amount(F.col("total_amount")),
            "create_date": local_date(F.col("create_time")),
            "create_hour": local_hour(F.col("create_time")),
        }
    )


def order_reject_reason() -> Column:
    return F.when(F.col("id").isNull(), "no_id").when(~is_local_datetime(F.col("create_time")), "bad_create_time")


def order_rejects(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Order inserts that cannot be loaded, with the reason."""
    rows = table_rows(changes, "order_info", ("INSERT",), db)
    rows = _with_image(rows).select(
        "seq",
        "row_index",
        image_value(F.col("image"), "id").alias("id"),
        image_value(F.col("image"), "create_time").alias("create_time"),
    )
    return (
        rows.withColumn("reason", order_reject_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["seq", "row_index"])
    )


def order_versions(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Every loadable order insert (id and a valid create time), decoded."""
    decoded = decode_orders(table_rows(changes, "order_info", ("INSERT",), db))
    return decoded.where(F.col("id").isNotNull() & F.col("create_date").isNotNull())


def latest_orders(versions: DataFrame) -> DataFrame:
    """One row per order id, from its largest (seq, row position)."""
    return latest_per_key(versions, ["id"], [F.col("seq"), F.col("row_index")])


def load_orders(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """The orders table: latest version per id, phone masked, in table order."""
    orders = latest_orders(order_versions(changes, db))
    return orders.withColumn("consignee_tel", mask_middle(F.col("consignee_tel"))).select(*ORDER_OUTPUT)


def decode_order_lines(line_rows: DataFrame) -> DataFrame:
    """Order-line columns from the after-image; price as decimal, units as long."""
    image = F.col("image")
    return _with_image(line_rows).select(
        "seq",
        "row_index",
        "arrival_time",
        image_value(image, "id").alias("id"),
        image_value(image, "order_id").alias("order_id"),
        image_value(image, "sku_name").alias("sku_name"),
        image_value(image, "sku_id").alias("sku_id"),
        parse_amount(image_value(image, "order_price")).alias("order_price"),
        image_value(image, "img_url").alias("img_url"),
        image_value(image, "sku_num").try_cast("bigint").alias("sku_num"),
    )


def line_versions(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Order-line inserts with a line id, decoded."""
    lines = decode_order_lines(table_rows(changes, "order_detail", ("INSERT",), db))
    return lines.where(F.col("id").isNotNull())


def order_line_rejects(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Order-line inserts the sale job cannot use: ``no_id``, else ``no_order_id``."""
    rows = _with_image(table_rows(changes, "order_detail", ("INSERT",), db)).select(
        "seq",
        "row_index",
        image_value(F.col("image"), "id").alias("id"),
        image_value(F.col("image"), "order_id").alias("order_id"),
    )
    reason = F.when(F.col("id").isNull(), "no_id").when(F.col("order_id").isNull(), "no_order_id")
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).dropDuplicates(["seq", "row_index"])


def decode_users(user_rows: DataFrame) -> DataFrame:
    image = F.col("image")
    return _with_image(user_rows).select(
        "seq",
        "row_index",
        "arrival_time",
        image_value(image, "id").alias("id"),
        image_value(image, "login_name").alias("login_name"),
        image_value(image, "user_level").alias("user_level"),
        strict_date(image_value(image, "birthday")).alias("birthday"),
        image_value(image, "gender").alias("gender"),
    )


def user_versions(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Every user insert or update with an id, decoded.  Deletes are ignored."""
    users = decode_users(table_rows(changes, "user_info", ("INSERT", "UPDATE"), db))
    return users.where(F.col("id").isNotNull())


def latest_users(versions: DataFrame) -> DataFrame:
    """The user table: each user's record from its largest (seq, row position)."""
    latest = latest_per_key(versions, ["id"], [F.col("seq"), F.col("row_index")])
    return latest.select("id", "login_name", "user_level", "birthday", "gender", "seq")

