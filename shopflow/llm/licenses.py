"""Find licence notices in texts with a positional index of their words.

Each notice has a phrase that it must hold.  A text's words are looked up in the
index from its rarest licence word to its commonest: each says where the phrase
would have to begin for the word to be in place, and only beginnings that all
its words agree on are kept.  The rest of the notice then tells how much of it is
there.  How rare a word is, is counted over all texts.

Only built-in column functions run on the rows.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, stored


class Notice(NamedTuple):
    label: str
    text: str
    phrase: str
    named: bool = False


#: What licences call themselves.
NAMES = [
    Notice("mit", "mit license", "mit license", True),
    Notice("apache", "apache license", "apache license", True),
    Notice("gpl", "general public license", "general public license", True),
]
#: Sentences by which texts are put under a licence, and the part that has to be there.
SENTENCES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy"),
    Notice("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "under the terms of the gnu general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "for any purpose with or without fee"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
_BETWEEN_WORDS = "".join(chr(n) for n in range(128) if not chr(n).isalnum())


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A to Z in lower case."""
    spaced = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _BETWEEN_WORDS, string.ascii_lowercase + " " * len(_BETWEEN_WORDS))
    return F.array_remove(F.split(spaced, " "), "")


def licence_words(docs: DataFrame, notices: list[Notice], key: str, text: str) -> DataFrame:
    """Per text: its number of words, the distinct licence words in it, and their places.

    Places are kept only where all words of some phrase occur.
    """
    known = sorted({w for n in notices for w in n.text.split()})
    phrases = F.array(*[_listed(n.phrase.split()) for n in notices])
    read = docs.select(F.col(key), words_of(F.col(text)).alias("words"))
    read = read.withColumn("present", F.array_intersect(_listed(known), "words"))
    places = F.filter(F.transform("words", lambda w, at: F.struct(w.alias("word"), at.cast("long").alias("at"))), lambda h: h["word"].isin(known))
    return read.select(key, F.size("words").cast("long").alias("n_words"), "present", F.when(F.exists(phrases, _occurs), places).alias("places"))


def _listed(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _occurs(phrase: Column) -> Column:
    """True where all words of a phrase are in the text, in whatever order."""
    return F.size(F.array_except(phrase, F.col("present"))) == 0


def texts_with(found: DataFrame) -> dict[str, int]:
    """In how many texts each licence word occurs: one number for each word of the notices."""
    return dict(found.select(F.explode("present").alias("word")).groupBy("word").count().collect())


def postings(notice: Notice, texts: dict[str, int]) -> Column:
    """The index entry of a notice: its words with their places from the start of its phrase.

    Those of the phrase stand apart, the rarest word first.
    """
    whole, phrase = notice.text.split(), notice.phrase.split()
    first = next(i for i in range(len(whole)) if whole[i : i + len(phrase)] == phrase)
    placed = [(word, at - first) for at, word in enumerate(whole)]
    of_phrase = sorted(placed[first : first + len(phrase)], key=lambda p: (texts.get(p[0], 0), p))
    listed = lambda words: F.array(*[F.struct(F.lit(w).alias("word"), F.lit(at).cast("long").alias("at")) for w, at in words])
    return F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice.named).alias("named"), _listed(phrase).alias("phrase"), listed(of_phrase).alias("rarest_first"), listed(placed).alias("whole")
    )


def beginnings(posting: Column) -> Column:
    """Where a phrase would begin for each occurrence of one of its notice's words."""
    return F.transform(F.filter("places", lambda h: h["word"] == posting["word"]), lambda h: h["at"] - posting["at"])


def agreed(notice: Column) -> Column:
    """The beginnings that all words of a notice's phrase agree on, in ascending order."""
    rarest, others = notice["rarest_first"][0], F.slice(notice["rarest_first"], 2, F.size(notice["rarest_first"]))
    return F.array_sort(F.aggregate(others, beginnings(rarest), lambda starts, word: F.array_intersect(starts, beginnings(word))))


def scan_licenses(docs: DataFrame, notices: list[Notice] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence notices in every whole text.

    Returns the key, ``n_words`` and ``notices``: for each notice found its label,
    whether it is a licence's name (``named``), the ``starts`` of its phrase (words,
    from 0) in ascending order, and ``score``, the share of its words in place.  Null and
    empty texts have no words and no notices; repeated rows are scanned each.
    """
    notices = [*NAMES, *SENTENCES] if notices is None else notices
    found = stored(licence_words(docs, notices, key, text), "licence-words")
    texts = texts_with(found)
    likely = F.filter(F.array(*[postings(n, texts) for n in notices]), lambda n: _occurs(n["phrase"]))
    placed = F.filter(F.transform(likely, lambda n: F.struct(n.alias("notice"), agreed(n).alias("starts"))), lambda m: F.size(m["starts"]) > 0)
    in_place = lambda m: F.size(F.filter(m["notice"]["whole"], lambda word: F.arrays_overlap(m["starts"], beginnings(word))))
    scored = F.transform(
        "placed",
        lambda m: F.struct(
            m["notice"]["label"].alias("label"), m["notice"]["named"].alias("named"), m["starts"].alias("starts"), (in_place(m) / F.size(m["notice"]["whole"])).alias("score")
        ),
    )
    return found.withColumn("placed", placed).select(key, "n_words", scored.alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in, or put over, each document."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    named = F.filter("notices", lambda n: n["named"])
    starts = F.flatten(named["starts"])
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"),
    )
