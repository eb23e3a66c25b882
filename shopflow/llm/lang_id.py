"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its character n-grams, which share
hashed rows, and a linear softmax reads the average.  Both are trained together
by stochastic gradient descent in numpy on a bounded sample of labelled texts;
a temperature fitted on texts kept back calibrates the probabilities, by which
uncertain texts are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import learnable, read_table
from shopflow.llm.sketch import batches_of, mix

UNKNOWN = "und"
#: Labelled texts learnt from, for each language, and the characters of a training example.
TEXTS_PER_LANGUAGE, EXAMPLE_CHARS = 400, 300
ROWS, DIMENSIONS, ORDERS = 1 << 15, 16, (2, 3, 4)
_LETTER = re.compile(r"[^\W\d_]")
#: Bytes whose n-grams are looked up at once; each takes about 200 bytes of memory.
_BLOCK = 1 << 16


def subwords(data: np.ndarray) -> np.ndarray:
    """Embedding rows of the byte n-grams that start at each position, one column per order.

    N-grams that would pass the end use the space the caller leaves there.
    """
    n, rows, code = len(data) - max(ORDERS) + 1, [], data.astype(np.uint64)
    gram = code[:n].copy()
    for i in range(1, max(ORDERS)):
        gram = (gram << np.uint64(8)) | code[i : i + n]
        if i + 1 in ORDERS:
            rows.append((mix(gram ^ np.uint64(i << 56)) % np.uint64(ROWS)).astype(np.int64))
    return np.stack(rows, axis=1)


def as_bytes(text: str) -> bytes:
    """Lower-case UTF-8 with a space on either side and room for the last n-gram."""
    return b" " + text.lower().encode("utf-8", "replace") + b" " * (max(ORDERS) - 1)


@dataclass
class LanguageModel:
    """``votes`` is the product of the embeddings and the softmax weights."""

    languages: list[str]
    votes: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Average votes of all n-grams of each whole text, however long."""
        sums, data = np.zeros((len(texts), len(self.languages)), np.float64), [as_bytes(t) for t in texts]
        tail = max(ORDERS) - 1
        for part in batches_of(np.array([len(d) for d in data]), _BLOCK):
            joined = np.frombuffer(b"".join(data[part]) + b" " * tail, np.uint8)
            ends = np.cumsum([len(d) for d in data[part]])
            for start in range(0, len(joined) - tail, _BLOCK):
                rows = subwords(joined[start : start + _BLOCK + tail])
                votes = self.votes[rows[:, 0]]
                for order in range(1, len(ORDERS)):
                    votes += self.votes[rows[:, order]]
                inside = np.searchsorted(ends, start, "right")
                cuts = np.concatenate([[0], ends[inside:] - start])
                cuts = cuts[cuts < len(votes)]
                sums[part][inside : inside + len(cuts)] += np.add.reduceat(votes, cuts, axis=0, dtype=np.float64)
        return sums / (np.array([len(d) for d in data])[:, None] * len(ORDERS)) + self.bias

    def predict(self, texts: list[str | None], reject_below: float = 0.0) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of each text.

        Null texts and texts without a letter are unknown, with score 0, and so
        are those whose probability is under ``reject_below``, with their score.
        """
        known = np.array([bool(t) and _LETTER.search(t) is not None for t in texts], bool)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any() and self.languages:
            chances = softmax(self.logits([t for t, k in zip(texts, known) if k]) / self.temperature)
            best = chances.argmax(axis=1)
            scores[known] = chances[np.arange(len(best)), best]
            names[known] = np.where(scores[known] >= reject_below, np.array(self.languages, object)[best], UNKNOWN)
        return names.tolist(), scores


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.5, batch: int = 16, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax on passages of the texts; a tenth of the texts sets the temperature."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((ROWS, 0), np.float32), np.zeros(0))
    rng, target = np.random.default_rng(seed), np.array([languages.index(x) for x in labels])
    order = rng.permutation(len(texts))
    kept_back, learnt = order[: len(order) // 10], order[len(order) // 10 :]
    examples = []
    for i in learnt:
        start = int(rng.integers(0, max(1, len(texts[i]) - EXAMPLE_CHARS)))
        examples.append((subwords(np.frombuffer(as_bytes(texts[i][start : start + EXAMPLE_CHARS]), np.uint8)).ravel(), target[i]))
    embeddings = rng.normal(0, 1 / DIMENSIONS, (ROWS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    share = np.bincount(target[learnt], minlength=len(languages)) * len(languages) / len(learnt)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(examples))
        for start in range(0, len(order), batch):
            part = [examples[i] for i in order[start : start + batch]]
            rows, sizes, y = np.concatenate([r for r, _ in part]), np.array([len(r) for r, _ in part]), np.array([c for _, c in part])
            hidden = np.add.reduceat(embeddings[rows], np.concatenate([[0], np.cumsum(sizes)[:-1]]), axis=0) / sizes[:, None]
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(y)), y] -= 1
            error /= np.maximum(share[y], 0.1)[:, None]  # rare languages count as much as common ones
            back = error @ weights.T
            weights -= step * hidden.T @ error
            bias -= step * error.mean(axis=0)
            np.add.at(embeddings, rows, np.repeat(-step * 8 * back / sizes[:, None], sizes, axis=0))
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)
    if len(kept_back):
        logits = model.logits([texts[i] for i in kept_back])
        loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(kept_back)), target[kept_back]], 1e-6)).mean()
        model.temperature = min(np.geomspace(0.25, 5, 40), key=loss)
    return model


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` labelled texts of each language, chosen by a hash.

    Rows that ``learnable`` holds out, null labels and null texts teach nothing.
    """
    usable = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("lang")).filter(learnable(F.col("key")) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    # Ranks are drawn on keys alone; texts are fetched for the chosen few.
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("sample"), "key"), "key")
    chosen = usable.select("key", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
    keys = [r["key"] for r in chosen.select("key").collect()]
    rows = usable.filter(F.col("key").isin(keys)).orderBy("key", F.xxhash64("text")).collect() if keys else []
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def language_reader(spark: SparkSession, model: LanguageModel, reject_below: float = 0.0) -> Callable[[Column], Column]:
    """A column function for the (language, score) of whole texts; see ``LanguageModel.predict``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = shared.value.predict(texts.tolist(), reject_below)
            yield pd.DataFrame({"language": pd.Series(names, dtype=object), "score": scores})

    return language


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the model could have learnt from it."""
    docs = read_table(spark, data_dir, "documents")
    language = language_reader(spark, learn_languages(docs))
    read = docs.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), language(F.col("text")).alias("found"))
    return read.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def with_known_language(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", reject_below: float = 0.5) -> DataFrame:
    """Keep the rows whose texts have a language the model is sure enough of, as they are."""
    found = language_reader(docs.sparkSession, learn_languages(docs, key, text, language), reject_below)
    return docs.filter(found(F.col(text))["language"] != UNKNOWN)
