"""Judge pages by their URL: rules first, trust along the link graph for the rest.

Rules name a host and the start of a path.  Hosts whose pages they allow are
seeds of trust, hosts whose pages they block are seeds of distrust.  Trust
follows links by personalised PageRank; distrust runs against them, since who
links to blocked hosts is suspect.  The two are compared for each host.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, stored

ALLOW, BLOCK = "allow", "block"
#: Host and path, and what the longest rule that fits a page says about it.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
#: The share of a score that is passed on in each step of PageRank.
DAMPING = 0.85
#: Scores count as settled when all of them together grow by no more than this share
#: over ``STEPS`` steps, and no further host is reached.
SETTLED, STEPS = 0.001, 5
#: Hosts are blocked where distrust makes up more than this share of both scores: three to one.
DISTRUST_SHARE = 0.75
#: Links between hosts that scores move along in one task.
TASK_LINKS = 100_000
_LINK = r"""(?i)<(?:a|area|link|iframe)\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts of a URL after its first ``://``; both empty where there is none."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def domains(host: Column) -> Column:
    """A host and all domains above it, the host first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """For each of the distinct hosts, the rules for it or a domain above it, longest first."""
    rows = [(rule, rule.partition("/")[0], "/" + rule.partition("/")[2], verdict) for rule, verdict in rules.items()]
    listed = hosts.sparkSession.createDataFrame(rows, "rule string, domain string, start string, verdict string")
    fitting = hosts.select("host", F.explode(domains(F.col("host"))).alias("domain")).join(listed, "domain")
    best_first = F.sort_array(F.collect_list(F.struct(F.length("rule").alias("length"), "rule", "start", "verdict")), asc=False)
    return fitting.groupBy("host").agg(best_first.alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Directed edges between hosts, as (source, target, weight).

    Links in the pages' markup count once per page and target.  A host and the
    domain above it are linked both ways, as one owner controls them; top-level
    domains have no owner and no links.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"))
    linked = linked.groupBy("host", "target").agg(F.count("*").alias("weight"))
    linked = linked.groupBy("host", lower_ascii(F.col("target")).alias("target")).agg(F.sum("weight").cast("double").alias("weight"))
    ends = pages.select("host").distinct().union(linked.select("target")).filter("host != ''").distinct()
    chain = ends.select(domains(F.col("host")).alias("d")).select(F.explode(F.arrays_zip(F.slice("d", 1, F.greatest(F.size("d") - 2, F.lit(0))).alias("a"), F.slice("d", 2, F.greatest(F.size("d") - 2, F.lit(0))).alias("b"))).alias("e"))
    owned = chain.select("e.a", "e.b").distinct()
    both = owned.union(owned.select("b", "a")).toDF("source", "target").withColumn("weight", F.lit(1.0))
    return linked.filter("host != '' and host != target").toDF("source", "target", "weight").union(both)


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust of every host that seeds reach, as (host, trust, distrust).

    ``seeds`` has (host, trust, distrust), the amounts each host starts with.
    Trust moves from source to target, distrust from target to source; a
    host's score is shared among its links by weight.  Steps go on until every
    host that links lead to has a score and the scores have settled.

    Every step is a shuffle, so links and scores are kept as files whose size
    Spark knows, and a small graph takes few tasks, whatever their usual number.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "weight")
    ways = ways.unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"), "weight"))
    total = Window.partitionBy("kind", "host")
    shares = stored(ways.select("kind", "host", "target", (F.col("weight") / F.sum("weight").over(total)).alias("share")), "host-links")
    tasks = 1 + shares.count() // TASK_LINKS
    starts = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).filter("score > 0")
    starts = stored(starts.withColumn("score", F.col("score") * (1 - damping)), "host-seeds").coalesce(tasks)
    # No score ever falls on the way from the seeds' own, so their sum tells how far they are.
    scores, reached, amount = starts, -1, 0.0
    while True:
        now = scores.agg(F.count("*"), F.coalesce(F.sum("score"), F.lit(0.0))).first()
        if now[0] == reached and now[1] - amount <= settled * now[1]:
            break
        reached, amount = now
        for _ in range(STEPS):
            moved = scores.join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
            scores = moved.unionByName(starts).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks)
        scores = stored(scores, "host-scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The verdict on every page, with its host, path and the rule that decided, if any.

    A rule fits its host and all hosts below it where the path starts with the
    rule's; the longest wins.  Pages without a fitting rule take their host's
    verdict: block if its distrust is over ``DISTRUST_SHARE`` of both scores,
    else allow.  Null and broken URLs have an empty host and path, and are
    allowed.  Repeated rows are judged each; no rows give no rows.
    """
    host, path = host_and_path(F.col(url))
    read = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    starts_with = lambda r: F.startswith(F.col("path"), r["start"])

    # What rules say about each host, counted before anything is joined to pages.
    hosts = stored(rules_by_host(read.select("host").distinct(), rules), "host-rules")
    ruled = read.select("key", "host", "path").join(hosts, "host", "left").withColumn("rule", F.get(F.filter("rules", starts_with), F.lit(0))).drop("rules")
    counted = ruled.groupBy("host").agg(F.count_if(F.col("rule.verdict") == ALLOW).alias("trust"), F.count_if(F.col("rule.verdict") == BLOCK).alias("distrust"))
    pages_judged = F.col("trust") + F.col("distrust")
    seeds = counted.filter(pages_judged > 0).select("host", F.try_divide("trust", pages_judged).alias("trust"), F.try_divide("distrust", pages_judged).alias("distrust"))
    scores = propagate(host_links(read), seeds)
    both = F.coalesce(F.try_divide("distrust", F.col("trust") + F.col("distrust")), F.lit(0.0))
    blocked = scores.select("host", both.alias("host_distrust"))

    by_method = F.when(F.col("host_distrust") > DISTRUST_SHARE, BLOCK).otherwise(ALLOW)
    return ruled.join(blocked, "host", "left").select(
        F.col("key").alias(key), "host", "path", F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", by_method).alias("verdict"), F.coalesce("host_distrust", F.lit(0.0)).alias("host_distrust")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL by the standing rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)
