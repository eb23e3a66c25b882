"""Mix overlapping sources to target weights.

Documents are aggregated by the set of sources they belong to.  A min-cost
flow routes the words of each set to its sources' quotas; taking the same words
a second or third time costs more each time, so repetition is spread before it
is deepened.  Whole documents are then selected in a seeded order until each
set has given what the flow asks for.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import checkpointed, read_table

#: Buckets of the seeded order whose sizes are summed before single documents are.
ORDER_BUCKETS = 4096
#: Weights of consecutive sources, repeating.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    space = r"\x20\x09-\x0D"
    return F.coalesce(F.length(F.regexp_replace(text, f"[^{space}]+[{space}]*|[{space}]+", "x")) - F.rlike(text, F.lit(f"^[{space}]")).cast("int"), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the sum of all sizes by weight, no target above ``most`` times its size.

    What a cap cuts off is shared again among the others until none is above.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / total > most * sizes[i]]
        if not over:
            for i in free:
                targets[i] = left * weights[i] / total
            break
        for i in over:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in over)
        free -= set(over)
    return targets


def route(supply: Sequence[int], members: Sequence[Sequence[int]], quota: Sequence[float], repeats: int = 3) -> list[float]:
    """Words to take from each membership pattern, by successive shortest paths.

    Pattern ``p`` can give ``supply[p]`` words up to ``repeats`` times over, the
    n-th time at cost n, to any source in ``members[p]``.  Quotas are met as far
    as supply allows, at the least total cost.
    """
    flow = [dict.fromkeys(m, 0.0) for m in members]
    given, left = [0.0] * len(supply), [float(q) for q in quota]
    of = [[] for _ in quota]
    for p, sources in enumerate(members):
        for s in sources:
            of[s].append(p)
    least = 1e-6 * max(1.0, sum(left))

    def next_cost(p: int) -> tuple[float, float]:
        """Cost of one more word of a pattern, and how many there are at that cost."""
        level = int(given[p] / supply[p] + 1e-9) if supply[p] else repeats
        return (level + 1.0, supply[p] * (level + 1) - given[p]) if level < repeats else (float("inf"), 0.0)

    for start in range(len(quota)):
        while left[start] > least:
            # Search from the hungry source: a pattern gives more words, or
            # hands over words that another source then has to find elsewhere.
            seen, heap, best = {start: None}, [start], None
            while heap:
                s = heapq.heappop(heap)
                for p in of[s]:
                    cost, room = next_cost(p)
                    if room > 0 and (best is None or cost < best[0]):
                        best = (cost, room, p, s)
                    for other, words in flow[p].items():
                        if words > least and other not in seen:
                            seen[other] = (p, s)
                            heapq.heappush(heap, other)
            if best is None:
                break
            _, amount, pattern, source = best
            path, s = [], source
            while seen[s] is not None:
                p, towards = seen[s]
                path.append((p, s, towards))
                amount, s = min(amount, flow[p][s]), towards
            amount = min(amount, left[start])
            given[pattern] += amount
            flow[pattern][source] += amount
            for p, s, towards in path:
                flow[p][s] -= amount
                flow[p][towards] += amount
            left[start] -= amount
    return given


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", sources: str = "sources", weights: Sequence[float] = WEIGHTS, repeats: int = 3, seed: str = "mix") -> DataFrame:
    """How many words a mix takes from each document.

    ``sources`` is an array of source names; null or an empty array counts as
    one source without a name.  Sources are ordered by code point, the one
    without a name last, and weigh ``weights`` in turn.  Returns the key,
    ``size``, ``sources``, ``source_size`` and ``target`` (of the first source)
    and ``taken``: a multiple of ``size``, repeats counted.  Repeated rows are
    separate documents.  No rows give no rows.

    Only the sizes of the membership patterns reach Spark's driver: one row for
    each combination of sources that occurs.
    """
    names = F.array_sort(F.array_distinct(F.col(sources)))
    sized = docs.select(
        F.col(key).alias("key"),
        F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string"))).alias("sources"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("rank"),
    ).withColumn("bucket", F.pmod("rank", F.lit(ORDER_BUCKETS)))
    sized = checkpointed(sized)

    patterns = sorted(((tuple(r["sources"]), r["size"]) for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()), key=lambda r: [(s is None, s or "") for s in r[0]])
    listed = sorted({s for names_, _ in patterns for s in names_}, key=lambda s: (s is None, (s or "").encode()))
    number = {s: i for i, s in enumerate(listed)}
    sizes = [0] * len(listed)
    for names_, size in patterns:
        for s in names_:
            sizes[number[s]] += size
    # A pattern in several sources counts once in what the mix has to hold.
    scale = sum(size for _, size in patterns) / max(1, sum(sizes))
    targets = capped_targets([s * scale for s in sizes], [weights[i % len(weights)] for i in range(len(listed))], repeats / scale if scale else repeats)
    taken = route([size for _, size in patterns], [[number[s] for s in names_] for names_, _ in patterns], targets, repeats)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(list(names_), float(sizes[number[names_[0]]]), float(targets[number[names_[0]]]), int(words // size) if size else 0, float(words % size) if size else 0.0) for (names_, size), words in zip(patterns, taken)],
        "sources array<string>, source_size double, target double, rounds int, rest double",
    ).withColumn("pattern", F.xxhash64(F.to_json("sources")))
    sized = sized.withColumn("pattern", F.xxhash64(F.to_json("sources")))

    # The rest of a pattern is the start of its seeded order: whole buckets up to
    # one that is opened, and there single documents.
    buckets = sized.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket")) - F.col("words")
    buckets = buckets.withColumn("before", before).join(plan.select("pattern", "rest"), "pattern")
    opened = buckets.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))).select("pattern", F.col("bucket").alias("open"), "before")
    plan = plan.join(opened, "pattern", "left").withColumn("whole", F.coalesce("open", F.when(F.col("rest") > 0, ORDER_BUCKETS).otherwise(0)))

    joined = sized.drop("sources").join(plan, "pattern")
    order = Window.partitionBy("pattern").orderBy("rank", "key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = joined.filter(F.col("bucket") == F.col("open")).withColumn("extra", (F.col("before") + F.sum("size").over(order) <= F.col("rest")).cast("int"))
    outside = joined.filter(F.col("open").isNull() | (F.col("bucket") != F.col("open"))).withColumn("extra", (F.col("bucket") < F.col("whole")).cast("int"))
    chosen = checkpointed(outside.unionByName(inside))
    return chosen.join(_fillers(chosen), ["pattern", "rank"], "left").select(
        F.col("key").alias(key), "size", "sources", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("size") * F.least(F.col("rounds") + F.coalesce("filler", "extra"), F.lit(repeats))).alias("taken"),
    )


def _fillers(chosen: DataFrame) -> DataFrame:
    """Documents that close the gap a long one leaves at the end of a pattern's share.

    The first unchosen document of each doubling of size is a candidate, and the
    largest that still fit are taken, so a gap at least halves with each.
    """
    gaps = {r["pattern"]: r["gap"] for r in chosen.groupBy("pattern").agg((F.first("rest") - F.sum(F.col("size") * F.col("extra"))).alias("gap")).collect()}
    free = chosen.filter((F.col("extra") == 0) & (F.col("size") > 0) & (F.col("rest") > 0))
    candidates = free.groupBy("pattern", F.floor(F.log2("size")).alias("doubling")).agg(F.min(F.struct("rank", "size")).alias("first"))
    picked = []
    for row in sorted(candidates.collect(), key=lambda r: -r["doubling"]):
        if row["first"]["size"] <= gaps[row["pattern"]]:
            gaps[row["pattern"]] -= row["first"]["size"]
            picked.append((row["pattern"], row["first"]["rank"], 1))
    return chosen.sparkSession.createDataFrame(picked, "pattern long, rank long, filler int")


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows a mix takes, each as often as it takes them, as they are.

    Rows that repeat a key are taken alike; rows without a key or words go.
    """
    names = [c for c in docs.columns if c in (key, text)]
    taken = mix_sources(docs.select(*names, F.array(F.col(source)).alias("sources")), key, text).filter("taken > 0")
    times = taken.groupBy(key).agg(F.max(F.try_divide("taken", "size")).cast("int").alias("times"))
    copies = times.select(key, F.explode(F.sequence(F.lit(1), "times"))).select(key)
    return docs.join(copies, key).select(docs.columns)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes from each, its sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents").withColumn("sources", F.array("source"))
    return mix_sources(docs).drop("sources")
