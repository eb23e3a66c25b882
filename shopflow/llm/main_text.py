"""Main text of web pages by labelling every text block in the context of its page.

A bidirectional LSTM reads a page's blocks in order.  Each block is a vector of
its hashed tag path, its hashed words and its shape; reading in both directions
lets everything on the page bear on each label.  The network is written and
trained in numpy, on made-up pages of many layouts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table
from shopflow.llm.html_blocks import Block, blocks_in
from shopflow.llm.page_examples import MARK, PageWriter
from shopflow.llm.sketch import batches_of

#: Slots for hashed path parts and hashed words, and numbers that describe a block's shape.
PATH_SLOTS, WORD_SLOTS, SHAPE = 96, 32, 6
INPUTS = PATH_SLOTS + WORD_SLOTS + SHAPE
UNITS = 24
#: Made-up pages the labeller learns from, and how often it reads them.
PAGES, EPOCHS = 4000, 6
#: Blocks that run through the network together, padding included.
BLOCKS_AT_ONCE = 20_000


@lru_cache(maxsize=200_000)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % slots


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: path parts, words and shape."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        for depth, part in enumerate(reversed(block.path)):
            row[_slot(part, PATH_SLOTS)] += 1.0 if depth < 4 else 0.5
        words = block.text.lower().split()
        slots = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS)
        row[PATH_SLOTS:-SHAPE] = slots * (3.0 / len(words))
        size = len(block.text)
        row[-SHAPE:] = np.log1p(size) / 4, np.log1p(len(words)) / 3, block.linked / size, block.text[-1] in ".!?…\"", len(block.path) / 8, 1.0
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_one_way(x: np.ndarray, there: np.ndarray, weights: np.ndarray, backwards: bool) -> tuple[np.ndarray, list]:
    """States of an LSTM over (time, page, input); ``there`` is 0 for padding, which resets the state."""
    steps, pages, _ = x.shape
    states, kept = np.zeros((steps, pages, UNITS), np.float32), []
    inputs = x.reshape(-1, INPUTS) @ weights[:INPUTS]
    inputs = inputs.reshape(steps, pages, 4 * UNITS)
    hidden = cell = np.zeros((pages, UNITS), np.float32)
    for t in range(steps - 1, -1, -1) if backwards else range(steps):
        gates = inputs[t] + hidden @ weights[INPUTS:]
        keep, take, show = np.split(_sigmoid(gates[:, : 3 * UNITS]), 3, axis=1)
        new = np.tanh(gates[:, 3 * UNITS :])
        before = (hidden, cell)
        cell = (keep * cell + take * new) * there[t]
        shown = np.tanh(cell)
        hidden = show * shown * there[t]
        states[t] = hidden
        kept.append((t, before, keep, take, show, new, shown))
    return states, kept


def learn_one_way(x: np.ndarray, there: np.ndarray, weights: np.ndarray, kept: list, wanted: np.ndarray) -> np.ndarray:
    """Gradient of the weights, from the gradient ``wanted`` of every state, back through time."""
    slopes = np.zeros((*x.shape[:2], 4 * UNITS), np.float32)
    recurrent = np.zeros((UNITS, 4 * UNITS), np.float32)
    d_hidden = d_cell = np.zeros((x.shape[1], UNITS), np.float32)
    for t, (hidden, cell), keep, take, show, new, shown in reversed(kept):
        d_hidden = (d_hidden + wanted[t]) * there[t]
        d_cell = (d_cell + d_hidden * show * (1 - shown**2)) * there[t]
        slopes[t] = np.hstack([d_cell * cell * keep * (1 - keep), d_cell * new * take * (1 - take), d_hidden * shown * show * (1 - show), d_cell * take * (1 - new**2)])
        recurrent += hidden.T @ slopes[t]
        d_hidden, d_cell = slopes[t] @ weights[INPUTS:].T, d_cell * keep
    return np.vstack([x.reshape(-1, INPUTS).T @ slopes.reshape(-1, 4 * UNITS), recurrent])


@dataclass
class BlockLabeller:
    forwards: np.ndarray
    backwards: np.ndarray
    output: np.ndarray

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's block vectors, the probability that each block is main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        for part in batches_of(np.array([len(pages[i]) for i in order]), BLOCKS_AT_ONCE):
            x, there = padded([pages[i] for i in order[part]])
            states = [read_one_way(x, there, w, back)[0] for w, back in ((self.forwards, False), (self.backwards, True))]
            chance = _sigmoid(np.concatenate(states, axis=2) @ self.output[:-1] + self.output[-1])
            for column, i in enumerate(order[part]):
                out[i] = chance[: len(pages[i]), column]
        return out

    def main_text(self, pages: list[str | None]) -> list[str]:
        """The main blocks of each page, one to a line; empty for null and for pages without any."""
        blocks = [blocks_in(page or "") for page in pages]
        chances = self.chances([block_vectors(b) for b in blocks])
        return ["\n".join(b.text for b, p in zip(page, chance) if p >= 0.5) for page, chance in zip(blocks, chances)]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    there = np.zeros((*x.shape[:2], 1), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        there[: len(page), i] = 1
    return x, there


def made_up_pages(count: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Block vectors and labels of so many made-up pages."""
    writer, out = PageWriter(np.random.default_rng(seed)), []
    for _ in range(count):
        blocks = blocks_in(writer.page())
        labels = np.array([MARK in b.text for b in blocks], np.float32)
        for b in blocks:
            b.text = b.text.replace(MARK, "") or "."
        out.append((block_vectors(blocks), labels))
    return out


@lru_cache(maxsize=1)
def trained_labeller(pages: int = PAGES, epochs: int = EPOCHS, seed: int = 1, rate: float = 0.01, batch: int = 32) -> BlockLabeller:
    """Train a labeller by Adam; the same arguments always give the same one."""
    rng, examples = np.random.default_rng(seed), made_up_pages(pages, seed)
    start = lambda: np.vstack([rng.normal(0, 0.1, (INPUTS, 4 * UNITS)), rng.normal(0, UNITS**-0.5, (UNITS, 4 * UNITS))]).astype(np.float32)
    model = BlockLabeller(start(), start(), rng.normal(0, 0.1, 2 * UNITS + 1).astype(np.float32))
    weights = [model.forwards, model.backwards, model.output]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    total = epochs * (len(examples) // batch)
    for _ in range(epochs):
        # Pages of like length share a batch; batches come in random order.
        order = np.argsort([len(x) + rng.random() * 4 for x, _ in examples])
        for start_at in rng.permutation(len(order) // batch) * batch:
            chosen = [examples[i] for i in order[start_at : start_at + batch] if len(examples[i][0])]
            x, there = padded([c[0] for c in chosen])
            labels = np.zeros(x.shape[:2], np.float32)
            for i, (_, y) in enumerate(chosen):
                labels[: len(y), i] = y
            ahead, kept_ahead = read_one_way(x, there, model.forwards, False)
            back, kept_back = read_one_way(x, there, model.backwards, True)
            states = np.concatenate([ahead, back], axis=2)
            error = (_sigmoid(states @ model.output[:-1] + model.output[-1]) - labels) * there[:, :, 0] / there.sum()
            wanted = error[:, :, None] * model.output[:-1]
            slopes = [
                learn_one_way(x, there, model.forwards, kept_ahead, wanted[:, :, :UNITS]),
                learn_one_way(x, there, model.backwards, kept_back, wanted[:, :, UNITS:]),
                np.append(np.tensordot(error, states, 2), error.sum()).astype(np.float32),
            ]
            step += 1
            pace = rate * min(1.0, 1.5 * (1 - step / (total + 1)))
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, columns: list[str], html: str = "html", labeller: BlockLabeller | None = None) -> DataFrame:
    """Add ``text`` and its ``n_chars`` to the given columns of every page.

    The whole markup is read.  White space inside a block becomes one space and
    blocks are joined by a line break.  Null, empty and broken markup never
    fails; without main text the result is empty.  Repeated rows are each read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or trained_labeller())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            markup = batch.pop("whole_markup").tolist()
            texts = [t for i in range(0, len(markup), 500) for t in shared.value.main_text(markup[i : i + 500])]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    chosen = pages.select(*columns, F.col(html).alias("whole_markup"))
    return chosen.mapInPandas(read, chosen.drop("whole_markup").schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])
