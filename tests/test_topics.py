"""Topic messages: the Kafka envelope, and collector output feeding the device stream."""

import datetime as dt
from shopflow.sources.tables import kafka_envelope, read_table


def test_kafka_envelope(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up Kafka source rows for the test.
    raw = spark.createDataFrame(
        [(None, bytearray(b'{"mid":"m"}'), "startup", 1, 5, t), (None, bytearray(b"{}"), "startup", 0, 7, t)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    rows = sorted(kafka_envelope(raw).collect(), key=lambda r: r.seq)
    assert [r.value for r in rows] == ["{}", '{"mid":"m"}']
    assert rows[0].seq == 7 and rows[1].seq == (1 << 40) + 5
    assert kafka_envelope(raw).columns == ["topic", "value", "arrival_time", "seq"]
