"""Raw log intake: tagging, routing, stamping and validating collector lines.

Two intake paths exist.  The HTTP collector receives JSON app logs, stamps
them with the server's arrival time and routes them by their ``type`` key.
The log agent receives raw lines, validates their framing without parsing
JSON, and routes them by a text marker.  Every line keeps its ``seq``;
redelivered copies share it and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import java_trim
from shopflow.functions.timeparts import epoch_millis, utc_date_of_timestamp
from shopflow.operators.common import one_per_seq

STARTUP_TOPIC = "topic_start"
EVENT_TOPIC = "topic_event"
START_MARKER = "start"

#: Private characters that stand for others while numbers are marked.
_NUMBER, _BACKSLASH, _QUOTE = "\ue000", "\ue001", "\ue002"
#: Numbers that a parser may round: more digits than a decimal holds, or an exponent.
_ROUNDED = r"[0-9.]{38}|[0-9][eE][-+0-9]"


def with_parsed_json(lines: DataFrame) -> DataFrame:
    """Add ``trimmed`` (the line without edge white space) and ``parsed``.

    ``parsed`` is the line as a Variant when it is exactly one JSON object,
    else NULL.  Parsing once here spares every later expression a re-parse.
    Only lines wrapped in braces are parsed at all, so framed uploads, the
    longest lines, never are.  The parser ignores what follows a value; read
    as the only element of a list and again as a member of an object, a line
    passes both only if it is one object and nothing else.
    """
    return lines.withColumn("trimmed", java_trim(F.col("line"))).withColumn("parsed", one_object(F.col("trimmed")))


def one_object(text: Column) -> Column:
    """Trimmed text as a Variant if it is exactly one JSON object, else NULL."""
    braced = F.coalesce(text.startswith("{") & text.endswith("}"), F.lit(False))
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")) == 1
    member = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    return F.when(braced & alone, member)


def mark_numbers(text: Column) -> Column:
    """JSON text with every number as a marked string, so that parsing leaves it as it is written."""
    plain = F.replace(F.replace(text, F.lit(r"\\"), F.lit(_BACKSLASH)), F.lit(r"\""), F.lit(_QUOTE))
    # A string is matched whole and keeps an empty mark, which is then removed.
    marked = F.regexp_replace(plain, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', f'$1"{_NUMBER}$2{_NUMBER}"')
    marked = F.replace(marked, F.lit(f'"{_NUMBER}{_NUMBER}"'), F.lit(""))
    return F.replace(F.replace(marked, F.lit(_QUOTE), F.lit(r"\"")), F.lit(_BACKSLASH), F.lit(r"\\"))


def unmark_numbers(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(f'"{_NUMBER}'), F.lit("")), F.lit(f'{_NUMBER}"'), F.lit(""))


def _type_field() -> Column:
    return F.try_variant_get(F.col("parsed"), "$.type", "string")


def tag_log_type(lines: DataFrame) -> DataFrame:
    """Tag each line ``startup`` or ``event`` from its JSON ``type``; never drops a line.

    Any other type value, a missing key, a non-object or a NULL line gets a
    NULL tag.
    """
    t = _type_field()
    tagged = with_parsed_json(lines).select("seq", F.when(t.isin("startup", "event"), t).alias("log_type"), "line")
    return one_per_seq(tagged)


def stamp_and_route(lines: DataFrame) -> DataFrame:
    """Accepted JSON logs, stamped with the arrival time and routed by type.

    ``value`` is the object with ``ts`` set to the arrival time in epoch
    milliseconds; other keys keep their JSON types and nesting, and numbers all their digits.  ``topic`` is
    ``startup`` for an exact ``"type":"startup"``, else ``event``.
    """
    routed = stamp_and_route_parsed(with_parsed_json(lines)).where(F.col("value").isNotNull())
    return one_per_seq(routed.select("seq", "topic", "value", "arrival_date"))


def stamp_and_route_parsed(staged: DataFrame) -> DataFrame:
    """``stamp_and_route`` over the output of ``with_parsed_json``, keeping
    every line: rejected ones have NULL ``topic`` and ``value``."""
    arrival = F.create_map(F.lit("ts"), F.parse_json(epoch_millis(F.col("arrival_time")).cast("string")))

    def stamped(parsed: Column) -> Column:
        obj = F.try_variant_get(parsed, "$", "map<string,variant>")
        return F.to_json(F.map_concat(F.map_filter(obj, lambda k, v: k != F.lit("ts")), arrival))

    # Few lines hold such numbers; only those are parsed again.
    exact = F.col("trimmed").rlike(_ROUNDED) & ~F.col("trimmed").rlike(f"[{_NUMBER}{_BACKSLASH}{_QUOTE}]")
    value = F.when(exact, unmark_numbers(stamped(F.try_parse_json(mark_numbers(F.col("trimmed")))))).otherwise(stamped(F.col("parsed")))
    accepted = F.col("parsed").isNotNull()
    return staged.select(
        "seq",
        "arrival_time",
        "line",
        F.when(accepted, F.when(_type_field() == "startup", "startup").otherwise("event")).alias("topic"),
        F.when(accepted, value).alias("value"),
        utc_date_of_timestamp(F.col("arrival_time")).alias("arrival_date"),
    )


def collector_rejects(lines: DataFrame) -> DataFrame:
    """Lines the collector cannot accept, one per seq."""
    rejected = with_parsed_json(lines).where(F.col("parsed").isNull())
    return one_per_seq(rejected.select("seq", "arrival_time", "line"))


def check_agent_line(line: Column, marker: str = START_MARKER) -> tuple[Column, Column, Column]:
    """(topic, server_ts, reject_reason) of a raw agent line.

    A line containing ``marker`` is a startup line and only needs braces
    around it.  Any other line must be ``13-digit-ms|{body}``: split on pipes
    with trailing empty parts dropped, exactly two parts, a 13-digit prefix
    and a braced body, each part trimmed.  Checks apply in that order.
    """
    trimmed = java_trim(line)
    braced = trimmed.startswith("{") & trimmed.endswith("}")
    parts = F.split(F.rtrim(line, F.lit("|")), r"\|")
    prefix = java_trim(F.get(parts, 0))
    body = java_trim(F.get(parts, 1))
    is_start = line.contains(marker)
    reason = (
        F.when(line.isNull(), "null_line")
        .when(is_start, F.when(~braced, "not_braced"))
        .when(F.size(parts) != 2, "part_count")
        .when(~prefix.rlike(r"^[0-9]{13}\z"), "bad_prefix")
        .when(~(body.startswith("{") & body.endswith("}")), "bad_body")
    )
    topic = F.when(reason.isNull(), F.when(is_start, STARTUP_TOPIC).otherwise(EVENT_TOPIC))
    server_ts = F.when(reason.isNull() & ~is_start, prefix.try_cast("bigint"))
    return topic, server_ts, reason


def clean_and_route(lines: DataFrame, marker: str = START_MARKER) -> DataFrame:
    """Every distinct agent line with its topic, server time and reject reason."""
    topic, server_ts, reason = check_agent_line(F.col("line"), marker)
    checked = lines.select(
        "seq",
        topic.alias("topic"),
        server_ts.alias("server_ts"),
        reason.alias("reject_reason"),
        "line",
    )
    return one_per_seq(checked)


def _uploads(lines: DataFrame) -> DataFrame:
    """Framed uploads that pass the agent's checks, with their ``body`` as a Variant or NULL."""
    topic, server_ts, _ = check_agent_line(F.col("line"))
    framed = lines.where(topic == EVENT_TOPIC).withColumn("server_ts", server_ts)
    return framed.withColumn("body", one_object(java_trim(F.get(F.split("line", r"\|"), 1))))


def upload_actions(lines: DataFrame) -> DataFrame:
    """One row per action in the list ``et`` of each framed upload.

    ``entry_index`` is the entry's place in the list, from 0; entries that are not
    objects give no row.  Device and account come from the upload's head ``cm``.
    Missing keys and JSON nulls are NULL, as is a time that is no number.
    """
    entries = _uploads(lines).select("seq", "server_ts", "body", F.posexplode(F.try_variant_get("body", "$.et", "array<variant>")).alias("entry_index", "entry"))
    entries = entries.where(F.schema_of_variant("entry").startswith("OBJECT"))
    text = lambda source, path: F.try_variant_get(source, path, "string")
    time, kv = F.try_variant_get("entry", "$.ett", "variant"), F.try_variant_get("entry", "$.kv", "variant")
    kind = F.schema_of_variant(time)
    action_ts = F.when(kind == "STRING", F.when(text("entry", "$.ett").rlike(r"^[0-9]+\z"), text("entry", "$.ett").try_cast("bigint")))
    action_ts = action_ts.when(kind != "BOOLEAN", F.try_variant_get("entry", "$.ett", "bigint"))
    actions = entries.select(
        "seq",
        "entry_index",
        "server_ts",
        text("body", "$.cm.mid").alias("mid"),
        text("body", "$.cm.uid").alias("uid"),
        text("entry", "$.en").alias("action"),
        action_ts.alias("action_ts"),
        F.when(~F.is_variant_null(kv), F.to_json(kv)).alias("kv"),
    )
    return one_per_seq(actions, "entry_index")


def unreadable_uploads(lines: DataFrame) -> DataFrame:
    """Framed uploads whose body is not one JSON object, for the quarantine."""
    broken = _uploads(lines).where(F.col("body").isNull())
    return one_per_seq(broken.select("seq", "arrival_time", "line", F.lit("body_not_json").alias("reject_reason")))


def reject_summary(lines: DataFrame, marker: str = START_MARKER) -> DataFrame:
    """Distinct lines per arrival day, topic and reject reason.

    Copies of a line are identical, so they fall in the same group and a
    distinct count of ``seq`` there is the distinct-line count.
    """
    topic, _, reason = check_agent_line(F.col("line"), marker)
    keyed = lines.select(
        utc_date_of_timestamp(F.col("arrival_time")).alias("arrival_date"),
        topic.alias("topic"),
        reason.alias("reject_reason"),
        "seq",
    )
    return keyed.groupBy("arrival_date", "topic", "reject_reason").agg(F.countDistinct("seq").alias("lines"))
