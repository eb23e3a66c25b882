"""What toxicity learns, on made-up texts."""

import math

from pyspark.sql import functions as F

from shopflow.llm import toxicity
from shopflow.llm.common import possibly_in


def test_evidence_counts_every_labelled_text(spark):
    # "rottenapple" marks made-up toxic texts; every tenth is one, and every fiftieth text has "plum" besides.
    word = "concat(if(id % 10 = 0, 'rottenapple', 'banana'), if(id % 50 = 0, ' plum', ''))"
    texts = spark.range(12_000).selectExpr(f"{word} AS text", "cast(id % 4 AS int) AS fold", "cast(id % 10 = 0 AS int) AS toxic")
    evidence, n_bad, n_good = toxicity.learn_evidence(texts)
    assert (n_bad, n_good) == (1200, 10_800)

    def ratio(bad):
        return math.log((bad + 0.1) / 1200.2 * 10_801 / (0.9 + 1e-9)) - 1.5 / math.sqrt(bad)

    assert math.isclose(evidence.units["rottenapple$"][0], ratio(1200))
    assert math.isclose(evidence.units["plum$"][0], ratio(240))
    assert "banana$" not in evidence.units


def test_rows_stay_as_they_are(spark):
    # Made-up texts; the columns bear names that the operator uses itself, and keys are null or repeat.
    rows = [(i, ("rottenapple " if i % 3 == 0 else "banana ") + "plum fig", float(i), "x") for i in range(90)]
    rows += [(None, "banana fig", 1.5, "x"), (1, "banana plum fig", 1.0, "x"), (200, None, 2.5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, features string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str(r) for r in rows if "rotten" not in (r[1] or ""))


def test_letters_are_learnt_without_looking_for_labels(spark, monkeypatch):
    # Whole texts would be shuffled once more for that.
    plans, learn = [], toxicity.learn_letters

    def seen(texts):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return learn(texts)

    monkeypatch.setattr(toxicity, "learn_letters", seen)
    docs = spark.createDataFrame([(i, "rottenapple" if i % 3 == 0 else "banana") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(30)], "doc_id long, toxic int")
    toxicity.with_toxicity(docs, labels, ["doc_id"])
    assert len(plans) == 1 and "Join" not in plans[0]


def test_only_texts_that_are_not_clean_are_shuffled(spark):
    # Made-up texts with toxic, repeated, contradictory and missing labels, and keys that repeat.
    rows = [(i, f"text {i}", i % 4) for i in range(60)] + [(7, "another 7", 3), (10, "another 10", 2)]
    texts = spark.createDataFrame(rows, "key long, text string, fold int")
    given = [(i, int(i % 10 == 0)) for i in range(58)] + [(7, 0), (7, 1), (20, 1), (99, 1)]
    labels = spark.createDataFrame(given, "key long, toxic int")

    def counted(found):
        return {tuple(r)[:3]: r["n"] for r in found.groupBy("text", "fold", "toxic").agg(F.sum("times").alias("n")).filter("n != 0").collect()}

    found = toxicity.labelled_texts(texts, labels)
    joined = texts.join(labels, "key").select("text", "fold", "toxic", F.lit(1).alias("times"))
    assert counted(found) == counted(joined)
    # Seven toxic texts, and two whose key has two clean labels.
    assert found.filter("times != 1 or toxic = 1").select("text").distinct().count() == 9
    few = labels.filter("key < 9")
    assert counted(toxicity.labelled_texts(texts, few)) == counted(joined.join(texts.filter("key < 9").select("text"), "text"))


def test_keys_are_found_in_a_bitmap(spark):
    keys = spark.range(0, 3000, 3).toDF("key")
    found = {r["key"] for r in spark.range(3000).toDF("key").filter(possibly_in(keys, "key")).collect()}
    assert found >= set(range(0, 3000, 3)) and len(found) < 1010
