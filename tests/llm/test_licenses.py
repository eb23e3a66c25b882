"""The licence scan against a plain search word by word, on made-up texts."""

import random
import re

from shopflow.llm import licenses

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_names_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(1)
    parts = ["MIT", "license", "apache", "General", "public", "LICENSE", "the", "é", "K", "licenses", "of", "7"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". ", ""]) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "?!", "mit license " * 20_000]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, words string, present string").write.parquet(str(tmp_path / "documents.parquet"))
    found = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:6] == by_hand(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert (r["score"] == 1.0) if r["n_base"] else 0 <= r["score"] <= 1


def test_sentences_are_found_where_their_phrase_is(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [grant, grant.replace("granted", "given"), grant.replace("any person", "some people"), "free of any charge to a person obtaining copy", "CC BY-NC 4.0"]
    found = {r["doc_id"]: r["notices"] for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [[(n["label"], n["starts"]) for n in found[i]] for i in range(5)] == [[("mit", [4])], [("mit", [4])], [], [], [("cc-by-nc", [0])]]
    assert found[0][0]["score"] == 1 and 0.9 < found[1][0]["score"] < 1
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
