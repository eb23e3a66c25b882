import datetime as dt
import json

import pytest

from shopflow.operators import logs as ops
from shopflow.plans import logs

QUERIES = ["agent_log_clean_route", "log_reject_summary", "agent_log_tagging", "log_collector_intake"]


# Made-up agent lines for the test, several deliberately malformed.
AGENT_CASES = [
    ('{"en":"start"}', "topic_start", None),
    ("{start, not json}", "topic_start", None),
    ('{"en":"start"', None, "not_braced"),
    ('\t{"en":"start"}\n', "topic_start", None),
    ('1704067200000|{"et":[]}', "topic_event", None),
    ('1704067200000 | {"et":[]}', "topic_event", None),
    ('1704067200000|{"et":[]}|', "topic_event", None),
    ('1704067200000|{"et":[]}||', "topic_event", None),
    ('170406720000|{"et":[]}', None, "bad_prefix"),
    ('170406720000x|{"et":[]}', None, "bad_prefix"),
    ('1704067200000|{"a":"x|y"}', None, "part_count"),
    ('1704067200000|{"en":"restart"}', None, "not_braced"),
    ('1704067200000|"et"', None, "bad_body"),
    ("", None, "part_count"),
    ("   ", None, "part_count"),
    (None, None, "null_line"),
]


def _lines(spark, values):
    t = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, t, v) for i, v in enumerate(values)], "seq long, arrival_time timestamp, line string")


def test_agent_line_checks(spark):
    df = _lines(spark, [c[0] for c in AGENT_CASES])
    out = {r.seq: (r.topic, r.reject_reason, r.server_ts) for r in ops.clean_and_route(df).collect()}
    for i, (line, topic, reason) in enumerate(AGENT_CASES):
        assert out[i][:2] == (topic, reason), line
    assert out[4][2] == 1704067200000 and out[0][2] is None
    summary = ops.reject_summary(df).collect()
    assert sum(r.lines for r in summary) == len(AGENT_CASES)


def test_tagging_and_intake(spark):
    # Made-up collector lines for the test, several deliberately malformed.
    values = [
        '{"type":"startup","mid":"m1","ts":5,"pgid":3,"nest":{"a":[1,2]}}',
        '  {"type":"event"}  ',
        '{"type":"Startup"}',
        '{"type":5}',
        '{"mid":"x"}',
        "{'type':'startup'}",
        '{"type":"startup"',
        '{"type":"startup"} trailing',
        '1704067200000|{"et":[]}',
        None,
        "",
    ]
    df = _lines(spark, values)
    tags = {r.seq: r.log_type for r in ops.tag_log_type(df).collect()}
    assert tags == {0: "startup", 1: "event", 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None, 9: None, 10: None}
    routed = {r.seq: r for r in ops.stamp_and_route(df).collect()}
    assert sorted(routed) == [0, 1, 2, 3, 4]
    first = json.loads(routed[0].value)
    assert first == {"type": "startup", "mid": "m1", "ts": 1709294400000, "pgid": 3, "nest": {"a": [1, 2]}}
    assert [routed[i].topic for i in range(5)] == ["startup", "event", "event", "event", "event"]
    assert str(routed[0].arrival_date) == "2024-03-01"
    assert ops.collector_rejects(df).count() == len(values) - 5


def test_numbers_keep_all_digits(spark):
    # Made-up collector lines for the test.
    digits = "123456789012345678901234567890123456789012345"
    nested = r'{"type":"event","n":%s,"deep":{"e":[1e400,-2.5E-7]},"s":"a \"1e400\" \\","t":"\\\"9e9","é\n":"1e5"}' % digits
    lines = _lines(spark, [nested, '{"type":"startup","n":1e400,"s":""}', '{"ts":1e400}'])
    values = {r.seq: r.value for r in ops.stamp_and_route(lines).collect()}
    read = lambda text: json.loads(text, parse_float=str, parse_int=str)
    assert read(values[0]) == read(nested) | {"ts": "1709294400000"}
    assert sorted(values) == [0, 1, 2] and read(values[2]) == {"ts": "1709294400000"}


def _actions(rows):
    """What framed uploads report, read line by line."""
    text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v)
    for r in rows:
        server_ts, body = r.line.split("|")[:2]
        try:
            body = json.loads(body)
        except ValueError:
            continue
        head = body.get("cm") or {}
        for i, e in enumerate(body.get("et") or []):
            if isinstance(e, dict):
                time = e.get("ett")
                time = int(time) if isinstance(time, int) and not isinstance(time, bool) or isinstance(time, str) and time.isdigit() else None
                yield r.seq, i, int(server_ts), text(head.get("mid")), text(head.get("uid")), text(e.get("en")), time, e.get("kv")


def _found(df):
    return sorted(((*r[:7], r.kv and json.loads(r.kv)) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_upload_actions_equal_plain_reading(spark, data_root, scale):
    routed = logs.agent_log_clean_route(spark, f"{data_root}/{scale}").where("topic = 'topic_event'")
    want = sorted(_actions(routed.collect()), key=repr)
    assert want and _found(logs.framed_upload_actions(spark, f"{data_root}/{scale}")) == want


def test_odd_upload_actions(spark):
    # Made-up uploads for the test, some deliberately malformed.
    entry = '{"ett":"17","en":" A ","kv":{"x":[1,null]}}'
    values = [
        '1704067200000|{"cm":{"mid":"m","uid":null},"et":[%s,5,%s,{"ett":12,"kv":null},{"ett":"1x"},{"ett":true}]}' % (entry, entry),
        '1704067200000|{"et":[]}',
        '1704067200000|{"et":7}',
        '1704067200000|{"et":[{}]} {}',
        '{"en":"start","et":[{}]}',
    ]
    lines = _lines(spark, values)
    kv = {"x": [1, None]}
    want = [(0, 0, "m", " A ", 17, kv), (0, 2, "m", " A ", 17, kv), (0, 3, "m", None, 12, None), (0, 4, "m", None, None, None), (0, 5, "m", None, None, None)]
    assert _found(ops.upload_actions(lines.union(lines))) == sorted(((s, i, 1704067200000, m, None, a, t, k) for s, i, m, a, t, k in want), key=repr)
    assert [tuple(r)[::3] for r in ops.unreadable_uploads(lines).collect()] == [(3, "body_not_json")]
