"""Order, line and user messages of the topics, read back as changes.

A message carries one row's after-image as a JSON object of strings.  Given the
shape of the change log again, messages feed every job that reads that log,
as a table or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.changes import ROUTES, SHOP_DB

#: What a stored message has; ``value`` is the after-image.
MESSAGE = "seq long, row_index int, topic string, arrival_time timestamp, value string"


def _image() -> Column:
    return F.from_json("value", "map<string,string>")


def as_change_log(messages: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Messages as entries of one row each, which keep their positions.

    ``first_row`` is the place that the row had in its entry, so rows are told
    apart by (seq, row_index) as before, however large ``seq`` is.  Messages that
    are not a JSON object have no row, so no job sees them.
    """
    table = F.create_map(*[F.lit(part) for name, _, topic in ROUTES for part in (topic, name)])
    after = F.transform(F.map_entries("image"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    return messages.withColumn("image", _image()).where(F.col("image").isNotNull()).select(
        "seq",
        F.col("row_index").alias("first_row"),
        "arrival_time",
        F.lit("ROWDATA").alias("entry_type"),
        F.lit(db).alias("db_name"),
        table[F.col("topic")].alias("table_name"),
        F.lit("INSERT").alias("op"),
        F.array(F.struct(after.alias("after"))).alias("row_data"),
    )


def message_rejects(messages: DataFrame, usable_time: Column) -> DataFrame:
    """Messages that no job can use, with the reason.

    ``usable_time`` is true for an order whose create time can be read; it may
    use ``image``, the message's columns by name.
    """
    value = lambda name: F.try_element_at("image", F.lit(name))
    reason = (
        F.when(F.col("image").isNull(), "not_an_object")
        .when(value("id").isNull(), "no_id")
        .when((F.col("topic") == "order") & ~usable_time, "bad_create_time")
        .when((F.col("topic") == "order_detail") & value("order_id").isNull(), "no_order_id")
    )
    return messages.withColumn("image", _image()).withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("image")
