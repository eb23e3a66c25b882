"""Toxicity of whole texts, read through disguises.

Words are restored first (see ``deobfuscate``).  How much more often a word,
or the start of one, occurs in toxic texts than in clean ones is its evidence,
counted over all labelled texts; a logistic regression, fitted on all of them
too, reads a text's strongest evidence and its density.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import checkpointed, learnable, possibly_in, read_table, stored
from shopflow.llm.deobfuscate import GAP, CharacterModel, choices_of, may_hide, plain_word, plain_words, tokens_of, trigrams, without_repeats, words_of

#: Texts that score at least this much are rejected.
REJECT_FROM = 0.7
#: Lengths of word starts that carry evidence besides whole words.
STARTS = (4, 5, 6, 7, 8)
FOLDS = 4
#: What the regression reads of a text (see ``text_features``).
FEATURES = 5
#: Tokens whose words a worker remembers, and units that it counts before it hands
#: the counts on; both start afresh beyond it.
MOST_TOKENS = 150_000
_SPELLED = re.compile(f"(?:^|{GAP})[^{GAP}]{GAP}[^{GAP}]{GAP}[^{GAP}](?:{GAP}|$)")


def units(word: str) -> list[str]:
    return [word + "$"] + [word[:n] for n in STARTS if len(word) >= n]


def evidence_of(bad: Column, good: Column, n_bad: int, n_good: int) -> Column:
    """The log-ratio of how often a unit occurs in toxic and in clean texts, less its uncertainty.

    ``bad`` and ``good`` count the texts with the unit; weak evidence counts as none.
    """
    ratio = F.log((bad + 0.1) / (n_bad + 0.2) * (n_good + 1) / (good + n_good / max(1, n_bad + n_good) + 1e-9)) - 1.5 / F.sqrt(F.greatest(bad, F.lit(1)))
    return F.when((bad > 1) & (ratio > 0.5), ratio).otherwise(0.0)


def text_features(found: Iterable[float], words: int) -> list[float]:
    """What the regression reads: the strongest evidence, its sum by length, and the length."""
    ranked, words = sorted(found, reverse=True), max(1, words)
    return [sum(ranked[:1]), sum(ranked[:3]), sum(ranked) / words**0.5, sum(ranked) / words, float(np.log(words))]


@dataclass
class Evidence:
    """What is known of each unit: its evidence from all texts, then that from the texts outside each fold."""

    letters: CharacterModel
    units: dict[str, tuple[float, ...]]
    _known: dict[str, tuple[tuple[str, tuple[float, ...]], ...]] = field(default_factory=dict)
    _harmless: set[str] = field(default_factory=set)

    def __post_init__(self):
        self._stems = {without_repeats(unit.rstrip("$")) for unit in self.units}
        self._lengths = sorted(set(map(len, self._stems)))
        # All units of a word start alike, so most words are ruled out by one look.
        self._heads = {unit[: STARTS[0]] for unit in self.units}

    def _of_word(self, word: str) -> tuple[float, ...]:
        if (word + "$")[: STARTS[0]] not in self._heads:
            return ()
        found = [self.units[u] for u in units(word) if u in self.units]
        return tuple(map(max, *found)) if len(found) > 1 else found[0] if found else ()

    def _most_toxic(self, token: str) -> tuple[tuple[str, tuple[float, ...]], ...]:
        """The words with evidence in what a token may stand for, where they have the most."""
        if word := plain_word(token):
            return ((word, found),) if (found := self._of_word(word)) else ()
        if GAP in token and not may_hide(token, self._stems, self._lengths):
            return ()
        ways = [[(w, e) for w in words if (e := self._of_word(w))] for words in choices_of(token, self.letters)]
        return tuple(max(ways, key=lambda way: sum(e[0] for _, e in way), default=()))

    def features(self, text: str | None, fold: int) -> list[float]:
        """A text's features by all evidence, then by that from outside its fold."""
        tokens, known, found = tokens_of(text or ""), self._known, {}
        for token in tokens - self._harmless:
            if (words := known.get(token)) is None:
                words = self._most_toxic(token)
                # Runs of short tokens hardly ever repeat.
                if GAP not in token:
                    if words:
                        known[token] = words
                    else:
                        self._harmless.add(token)
            found.update(words)
        if len(known) + len(self._harmless) > MOST_TOKENS:
            known.clear()
            self._harmless.clear()
        return [x for i in (0, fold + 1) for x in text_features([e[i] for e in found.values() if e[i]], len(tokens))]


def learn_letters(texts: DataFrame) -> CharacterModel:
    """How letters follow each other in the plainly written words of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Counter()

        def grams() -> pd.DataFrame:
            words = Counter()
            for token, n in tokens.items():
                for word in (plain,) if (plain := plain_word(token)) else plain_words([token]):
                    words[word] += n
            tokens.clear()
            found = trigrams(words)
            return pd.DataFrame({"gram": pd.Series(list(found), dtype=object), "n": pd.Series(list(found.values()), dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                tokens.update(set(text.lower().split()))
            if len(tokens) > MOST_TOKENS:
                yield grams()
        yield grams()

    counted = texts.select("text").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return CharacterModel({}, Counter({r["gram"]: r["n"] for r in counted.collect()}))


def learn_evidence(texts: DataFrame, plain: DataFrame | None = None) -> tuple[Evidence | None, int, int]:
    """The evidence in all labelled texts, and how many of them are toxic and clean.

    ``texts`` has (text, fold, toxic), and may have ``times``: how often a text counts,
    below zero to take back what another row counts.  Without it each counts once,
    for every unit of the words it may hold.  Of runs of short tokens those teach that
    are spelled letter by letter.  There is no evidence where all labels are the same.
    Letters are learnt from the texts in ``plain``, if given: they need no labels, so
    these texts need not be shuffled to find any.
    """
    if "times" not in texts.columns:
        texts = texts.withColumn("times", F.lit(1).cast("long"))
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.sum("times").alias("n")).collect() if r["n"]}
    if len(totals) < 2:
        return None, totals.get(1, 0), totals.get(0, 0)
    letters = texts.sparkSession.sparkContext.broadcast(learn_letters(texts if plain is None else plain))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[str, ...]] = {}
        counts = [Counter() for _ in range(2 * FOLDS)]

        def counted() -> Iterator[pd.DataFrame]:
            for slot, found in enumerate(counts):
                yield pd.DataFrame({"unit": pd.Series(list(found), dtype=object), "slot": slot, "n": pd.Series(list(found.values()), dtype="int64")})
                found.clear()

        def units_in(text: str) -> set[str]:
            # Every text has the empty unit, which counts texts.
            found = {""}
            for token in tokens_of(text):
                if GAP in token and not _SPELLED.search(token):
                    continue
                if (own := known.get(token)) is None:
                    own = known[token] = tuple(units(word) if (word := plain_word(token)) else {u for w in words_of(token, letters.value) for u in units(w)})
                found.update(own)
            if len(known) > MOST_TOKENS:
                known.clear()
            return found

        last, found = None, set()
        for batch in batches:
            for text, fold, toxic, times in zip(batch["text"], batch["fold"], batch["toxic"], batch["times"]):
                if text != last:
                    last, found = text, units_in(text)
                slot = counts[2 * fold + toxic]
                if times == 1:
                    slot.update(found)
                else:
                    for unit in found:
                        slot[unit] += times
            if sum(map(len, counts)) > MOST_TOKENS:
                yield from counted()
        yield from counted()

    slots = [F.sum(F.when(F.col("slot") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(2 * FOLDS)]
    by_unit = texts.mapInPandas(count, "unit string, slot int, n long").groupBy("unit").agg(*slots)
    # Units of fewer than two toxic texts are no evidence.
    by_unit = checkpointed(by_unit.filter((sum(F.col(f"n{i}") for i in range(1, 2 * FOLDS, 2)) > 1) | (F.col("unit") == "")))
    texts_in = by_unit.filter("unit = ''").first()
    versions = []
    for left_out in [None, *range(FOLDS)]:
        bad, good = ([f"n{2 * fold + toxic}" for fold in range(FOLDS) if fold != left_out] for toxic in (1, 0))
        versions.append(evidence_of(sum(map(F.col, bad)), sum(map(F.col, good)), sum(texts_in[c] for c in bad), sum(texts_in[c] for c in good)))
    strong = by_unit.filter("unit != ''").select("unit", F.array(*versions).alias("evidence")).filter(F.array_max("evidence") > 0)
    return Evidence(letters.value, {r["unit"]: tuple(r["evidence"]) for r in strong.collect()}), totals[1], totals[0]


def labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """What ``learn_evidence`` reads, from texts (key, text, fold) and their labels (key, toxic).

    Most labels say clean.  So every text that a bitmap of their keys holds counts as
    clean where it is read.  Only texts of which that is wrong are shuffled to correct
    it: toxic ones, those with several labels, and the few that the bitmap holds by chance.
    """
    given = labels.groupBy("key").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    taken = possibly_in(given.filter("good > 0"), "key")
    wrong = texts.select("key", taken.cast("long").alias("taken")).join(given, "key", "left")
    wrong = wrong.select("key", F.coalesce("bad", F.lit(0)).alias("bad"), (F.coalesce("good", F.lit(0)) - F.col("taken")).alias("good"))
    wrong = checkpointed(wrong.filter("bad != 0 or good != 0").distinct())
    toxic, clean = (F.struct(F.lit(i).alias("toxic"), F.col(n).alias("times")) for i, n in ((1, "bad"), (0, "good")))
    corrected = texts.filter(possibly_in(wrong, "key")).join(wrong, "key").select("text", "fold", F.inline(F.array(toxic, clean))).filter("times != 0")
    return texts.filter(taken).select("text", "fold", F.lit(0).alias("toxic"), F.lit(1).cast("long").alias("times")).unionByName(corrected)


def fit_regression(rows: DataFrame) -> Column:
    """The probability of label 1 as a column over ``all``, from rows of (own, toxic).

    Both ``all`` and ``own`` are arrays of features.
    """
    parts = [F.col("own")[i] for i in range(FEATURES)]
    spread = rows.agg(*(F.avg(p) for p in parts), *(F.stddev_pop(p) for p in parts)).first()
    # Features that hardly vary say little about texts unlike those learnt from.
    center, scale = spread[:FEATURES], [max(s, 0.1) for s in spread[FEATURES:]]
    scaled = lambda name: [F.greatest(F.lit(-10.0), F.least(F.lit(10.0), (F.col(name)[i] - center[i]) / scale[i])) for i in range(FEATURES)]
    fitted = LogisticRegression(regParam=0.01, standardization=False).fit(rows.select(array_to_vector(F.array(*scaled("own"))).alias("features"), F.col("toxic").cast("double").alias("label")))
    total = sum((x * float(w) for x, w in zip(scaled("all"), fitted.coefficients)), F.lit(float(fitted.intercept)))
    return 1 / (1 + F.exp(-total))


def with_toxicity(docs: DataFrame, labels: DataFrame, columns: list[str], key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Some columns of every row as a struct ``row``, and the ``score``, 0 to 1, of its whole text.

    All labelled texts teach, except that keys which ``learnable`` holds out,
    null labels and null texts teach nothing.  The regression learns from texts
    whose own labels did not make their evidence.
    With one label only, or none, every text gets that label's share.
    """
    usable = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).filter(F.col("key").isNotNull() & F.col("toxic").isin(0, 1) & learnable(F.col("key")))
    fold = F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int").alias("fold")
    texts = docs.filter(learnable(F.col(key)) & F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), fold)
    evidence, n_bad, n_good = learn_evidence(labelled_texts(texts, usable), texts.select("text"))
    row = F.struct(*columns).alias("row")
    if evidence is None:
        share = (n_bad + 0.5) / (n_bad + n_good + 1) if n_bad + n_good else 1e-9
        return docs.select(row, F.lit(share).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, folds in batches:
            yield pd.Series([shared.value.features(*row) for row in zip(texts, folds)], dtype=object)

    # Texts are read once: what the regression learns from and what it judges are the same rows.
    read = stored(docs.select(row, F.col(key).alias("key"), F.col(text).isNotNull().alias("filled"), features(F.col(text), fold).alias("features")), "toxicity-features")
    half = lambda i: F.slice("features", 1 + i * FEATURES, FEATURES)
    learnt = read.filter("filled").select("key", half(1).alias("own")).join(usable, "key").select("own", "toxic")
    return read.select("row", half(0).alias("all")).withColumn("score", fit_regression(checkpointed(learnt))).select("row", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether the model could have learnt its label."""
    scored = with_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ["doc_id"])
    scored = scored.select("row.doc_id", (~learnable(F.col("row.doc_id"))).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", reject_from: float = REJECT_FROM) -> DataFrame:
    """Keep the rows whose texts score below ``reject_from``, as they are."""
    return with_toxicity(docs, labels, docs.columns, key, text).filter(F.col("score") < reject_from).select("row.*")
