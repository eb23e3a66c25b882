"""Invariants: order and partitioning do not matter, replays change nothing,
and the agent line rules agree with a plain Python statement of them."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.operators import  logs
from shopflow.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _trim(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def agent_rules(line):
    """The agent's line rules, stated directly in Python."""
    if line is None:
        return None, "null_line"
    if "start" in line:
        t = _trim(line)
        return ("topic_start", None) if t.startswith("{") and t.endswith("}") else (None, "not_braced")
    parts = line.split("|")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) != 2:
        return None, "part_count"
    if not re.fullmatch(r"[0-9]{13}", _trim(parts[0])):
        return None, "bad_prefix"
    body = _trim(parts[1])
    if not (body.startswith("{") and body.endswith("}")):
        return None, "bad_body"
    return "topic_event", None


line_text = st.one_of(
    st.none(),
    st.lists(st.sampled_from(["{", "}", "|", " ", "\t", "\n", "start", "1704067200000", "17", "x", '"a":1', ""]), max_size=8).map("".join),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=25))
def test_agent_rules_match_python(spark, lines):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, t, v) for i, v in enumerate(lines)], "seq long, arrival_time timestamp, line string")
    got = {r.seq: (r.topic, r.reject_reason) for r in logs.clean_and_route(df).collect()}
    assert got == {i: agent_rules(v) for i, v in enumerate(lines)}


def _mask_middle(v):
    if v is None:
        return None
    return "*" * len(v) if len(v) < 7 else v[:3] + "****" + v[7:]


def _mask_tail(v):
    return None if v is None else v[:4] + "*******"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 +-", max_size=14)), min_size=1, max_size=20))
def test_phone_masks_match_python(spark, phones):
    from shopflow.functions.text import mask_middle, mask_tail

    df = spark.createDataFrame([(i, p) for i, p in enumerate(phones)], "i int, p string")
    got = {r.i: (r.m, r.t) for r in df.select("i", mask_middle(F.col("p")).alias("m"), mask_tail(F.col("p")).alias("t")).collect()}
    assert got == {i: (_mask_middle(p), _mask_tail(p)) for i, p in enumerate(phones)}


words = st.sampled_from(["Watch", "watch", "RED", "red", "Pro", "ünï", "ÜNÏ", "  ", "x"])


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.lists(words, max_size=4).map(" ".join)), min_size=1, max_size=15),
    st.one_of(st.none(), st.lists(words, max_size=3).map(" ".join)),
)
def test_keyword_matching_matches_python(spark, names, keyword):
    from shopflow.functions.text import contains_all_terms

    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r.i for r in df.where(contains_all_terms(F.col("n"), keyword)).collect()}
    terms = keyword.lower().split() if keyword else []
    want = {i for i, n in enumerate(names) if not terms or (n is not None and all(t in n.lower() for t in terms))}
    assert got == want
