"""Trust along the link graph against a dense matrix, on made-up hosts."""

import random

import numpy as np
import pytest

from shopflow.llm import url_trust


def test_scores_equal_a_dense_matrix(spark):
    rng = random.Random(5)
    hosts = [f"h{i}.net" for i in range(25)]
    # A chain of 18 hosts, and some links among the others.
    edges = {(i, i + 1): 1.0 for i in range(17)} | {(rng.randrange(17, 25), rng.randrange(17, 25)): float(rng.randint(1, 3)) for _ in range(20)}
    edges = {(a, b): w for (a, b), w in edges.items() if a != b}
    links = spark.createDataFrame([(hosts[a], hosts[b], w) for (a, b), w in edges.items()], "source string, target string, weight double")
    seeds = {0: (1.0, 0.0), 17: (0.0, 1.0), 20: (0.25, 0.75)}
    seeded = spark.createDataFrame([(hosts[i], *amounts) for i, amounts in seeds.items()], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in url_trust.propagate(links, seeded, settled=1e-6).collect()}

    ways = np.zeros((25, 25))
    for (a, b), w in edges.items():
        ways[a, b] = w
    for side, way in enumerate((ways, ways.T)):
        out = way.sum(1, keepdims=True)
        shares = np.divide(way, out, out=np.zeros_like(way), where=out > 0)
        start = np.array([0.15 * seeds.get(i, (0, 0))[side] for i in range(25)])
        want = np.linalg.solve(np.eye(25) - 0.85 * shares.T, start)
        assert [found.get(h, (0, 0))[side] for h in hosts] == pytest.approx(want.tolist(), abs=1e-5)
    # Distrust reaches the far end of the chain.
    assert found[hosts[2]][1] > 0


def test_pages_that_link_to_blocked_hosts_are_blocked(spark):
    link = '<a href="https://{}/">x</a>'
    pages = [
        (1, "https://example.org/es/1", ""),
        (2, "https://links.net/", link.format("example.org")),
        (3, "https://further.net/", link.format("links.net")),
        (4, "https://alone.net/", ""),
        (5, None, link.format("example.org")),
    ]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")
    found = {r["page_id"]: r["verdict"] for r in url_trust.judge_urls(df, url_trust.RULES).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_a_small_graph_takes_few_tasks(spark, monkeypatch):
    # However many partitions shuffles have, each of many steps would write files for all of them.
    tasks, stored = [], url_trust.stored

    def counted(df, purpose):
        if purpose == "host-scores":
            tasks.append(df.rdd.getNumPartitions())
        return stored(df, purpose)

    monkeypatch.setattr(url_trust, "stored", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = spark.createDataFrame([("a.net", "b.net", 1.0), ("b.net", "c.net", 1.0)], "source string, target string, weight double")
        seeds = spark.createDataFrame([("a.net", 1.0, 0.0)], "host string, trust double, distrust double")
        assert {r["host"] for r in url_trust.propagate(links, seeds).collect()} == {"a.net", "b.net", "c.net"}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(tasks) <= 2
