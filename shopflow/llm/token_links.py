"""Line up the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, each at its own places.  For a batch of
documents the two cuts are merged in lockstep: one NumPy vector holds every
document's place in both token lists, and each step links the two current
tokens, notes where both end, and moves on whichever token ended first.
Documents that are through leave the vector.

How often two token ids meet is counted over the whole corpus in Spark.  Each
batch names its distinct id pairs once, so what is shuffled grows with the pairs
of a batch and not with its tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopflow.llm.common import read_table, stored

#: Characters of the documents that are merged together, about 100 MB of arrays.
BATCH_CHARS = 4_000_000
#: Words in one lane of the merge; longer documents take several lanes.
LANE_WORDS = 400
#: Words whose tokens a worker remembers, about 100 MB; the memory starts afresh beyond it.
MOST_WORDS = 600_000
#: Neither tokenizer joins anything across a single space between other characters.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level vocabularies of this kind part a text before merging.
_WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Bytes with a visible Latin-1 character are written as it, all others in
    order as the characters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenizerPair:
    """Two tokenizers and the tokens both make of the words seen so far.

    ``byte_level`` is the path of a byte-level vocabulary whose ids follow the
    order of its merges, ``pieces`` that of a model with byte pieces that puts a
    space before each text.
    """

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            entries = json.load(file)
        added = {token["id"] for token in entries["added_tokens"]}
        alphabet = byte_alphabet()
        entries = {i: bytes(map(alphabet.__getitem__, entry)) for entry, i in entries["model"]["vocab"].items() if i not in added}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=_WORD_PARTS, mergeable_ranks={b: i for i, b in entries.items()}, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.bytes = (
            [entries.get(i, b"") for i in range(max(entries) + 1)],
            [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode() for name in names],
        )
        self.lengths = tuple(np.array([len(b) for b in own], np.int64) for own in self.bytes)
        self.digits = tuple(_decimals(len(own)) for own in self.bytes)
        self.forget()

    def forget(self) -> None:
        """Start afresh: no word is known."""
        self.known: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32)] * 2
        self.bounds = [np.zeros(1, np.int64)] * 2
        self.alike = np.zeros(0, bool)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Each word's place in ``bounds`` and ``alike``; new words are encoded first."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        new = [w for w in set(words) if w not in self.known]
        written, alike = [(" " + w).encode() for w in new], np.ones(len(new), bool)
        encoded = (list(map(self.byte_level.encode_ordinary, [" " + w for w in new])), self.pieces.encode(new, num_threads=1))
        for side, own in enumerate(encoded):
            ids = np.fromiter(chain.from_iterable(own), np.int32)
            bounds = np.cumsum([0, *map(len, own)])
            at = np.concatenate([[0], np.cumsum(self.lengths[side][ids])])[bounds]
            alike[_unlike(written, [self.bytes[side][i] for i in ids.tolist()], at)] = False
            self.bounds[side] = np.concatenate([self.bounds[side], bounds[1:] + len(self.ids[side])])
            self.ids[side] = np.concatenate([self.ids[side], ids])
        self.alike = np.concatenate([self.alike, alike])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def _unlike(words: list[bytes], tokens: list[bytes], bounds: np.ndarray) -> list[int]:
    """Which words differ from the bytes of their tokens; ``bounds`` are the words' bounds in those."""
    joined = b"".join(tokens)
    if joined == b"".join(words) and (np.diff(bounds) == [len(w) for w in words]).all():
        return []
    return [n for n, (word, i, j) in enumerate(zip(words, bounds, bounds[1:])) if joined[i:j] != word]


def _decimals(size: int) -> np.ndarray:
    """Each number below ``size`` in ASCII digits, zero bytes after them, and one more byte."""
    width = len(str(size))
    digits = np.arange(size).astype(f"S{width}").view(np.uint8).reshape(size, width)
    return np.hstack([digits, np.zeros((size, 1), np.uint8)])


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


@dataclass
class Alignment:
    """The merged tokens of a batch of documents, one after the other.

    ``ids`` and ``ends_group`` have an array for each tokenizer: its ids, and
    whether both tokenizers end there.  ``links`` are the places of linked tokens in
    both arrays, ``starts`` where each document begins in them.
    """

    ids: tuple[np.ndarray, np.ndarray]
    ends_group: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]
    starts: tuple[np.ndarray, np.ndarray]


def merge_in_lockstep(ends: tuple[np.ndarray, np.ndarray], first: tuple[np.ndarray, np.ndarray], stop: np.ndarray):
    """Links and common ends of many token lists at once.

    ``ends`` are the byte offsets where tokens end, ``first`` each lane's first
    token in both lists, ``stop`` the place after its last one in the first
    list.  Both lists of a lane end at the same byte.
    """
    a, b = first
    links, cuts = [], []
    while len(a):
        end_a, end_b = ends[0][a], ends[1][b]
        links.append((a, b))
        both = end_a == end_b
        cuts.append((a[both], b[both]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    none = [(np.zeros(0, np.int64),) * 2]
    return tuple(map(np.concatenate, zip(*(links or none)))), tuple(map(np.concatenate, zip(*(cuts or none))))


def align(texts: list[str | None], pair: TokenizerPair) -> Alignment:
    """Merge the tokens of whole texts; texts that a tokenizer changes, null and empty ones have none."""
    split = [_BETWEEN_WORDS.split(t) if t else [] for t in texts]
    doc = np.repeat(np.arange(len(texts)), list(map(len, split)))
    words = pair.numbers(list(chain.from_iterable(split)))
    changed = np.zeros(len(texts), bool)
    changed[doc[~pair.alike[words]]] = True
    kept = ~changed[doc]
    doc, words = doc[kept], words[kept]
    first_words = np.searchsorted(doc, np.arange(len(texts) + 1))
    lane_starts = np.flatnonzero((np.arange(len(doc)) - first_words[doc]) % LANE_WORDS == 0)
    ids, lanes, starts = [], [], []
    for known, bounds in zip(pair.ids, pair.bounds):
        sizes = bounds[words + 1] - bounds[words]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids.append(known[np.repeat(bounds[words] - before[:-1], sizes) + np.arange(before[-1])])
        lanes.append(before[np.append(lane_starts, len(doc))])
        starts.append(before[first_words])
    ends = tuple(np.cumsum(length[i]) for length, i in zip(pair.lengths, ids))
    links, cuts = merge_in_lockstep(ends, (lanes[0][:-1], lanes[1][:-1]), lanes[0][1:])
    ends_group = tuple(np.zeros(len(i), bool) for i in ids)
    for mark, places in zip(ends_group, cuts):
        mark[places] = True
    return Alignment(tuple(ids), ends_group, links, tuple(starts))


def written_groups(found: Alignment, digits: tuple[np.ndarray, np.ndarray]) -> Iterator[bytes]:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3`` with ids in decimal."""
    last = [np.flatnonzero(mark) for mark in found.ends_group]
    group = [np.cumsum(mark) - mark for mark in found.ends_group]
    total = sum(map(len, found.ids))
    width = max(d.shape[1] for d in digits)
    rows = np.zeros((total, width), np.uint8)
    before = np.concatenate([[0], last[1] + 1])
    places = (np.arange(len(found.ids[0])) + before[group[0]], np.arange(len(found.ids[1])) + last[0][group[1]] + 1)
    for place, ids, own, ends, mark in zip(places, found.ids, digits, last, b"|;"):
        rows[place, : own.shape[1]] = own[ids]
        rows[place, -1] = ord(",")
        rows[place[ends], -1] = mark
    starts = found.starts[0] + found.starts[1]
    filled = rows != 0
    bounds = np.concatenate([[0], np.cumsum(filled.sum(1))])[starts]
    text = rows[filled].tobytes()
    for a, b in zip(bounds, bounds[1:]):
        yield text[a : max(a, b - 1)]


def batches(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows (key, text), in batches of about ``BATCH_CHARS`` characters."""
    held, size = [], 0
    for part in texts:
        sizes = part["text"].str.len().fillna(0).to_numpy(np.int64)
        cut = (size + np.cumsum(sizes)) // BATCH_CHARS
        for number, rows in part.groupby(cut, sort=True):
            if number > 0 and held:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(rows)
        size = (size + int(sizes.sum())) % BATCH_CHARS
    if held:
        yield pd.concat(held, ignore_index=True)


def token_groups(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The smallest groups of tokens that cover the same bytes, for every document.

    Returns the key and ``groups``, an array of structs of the first tokenizer's ids
    and the second's.  Null and empty texts, and texts that a tokenizer does
    not give back byte for byte, have an empty array.
    """

    def run(parts):
        for rows in batches(parts):
            found = align(rows["text"].tolist(), tokenizer_pair(byte_level, pieces))
            cut = [np.flatnonzero(mark) + 1 for mark in found.ends_group]
            lists = [np.split(i, c)[: len(c)] for i, c in zip(found.ids, cut)]
            of_doc = np.searchsorted(np.concatenate([[0], cut[0]]), found.starts[0])
            groups = [[{"a": a, "b": b} for a, b in zip(lists[0][i:j], lists[1][i:j])] for i, j in zip(of_doc, of_doc[1:])]
            yield pd.DataFrame({"key": rows["key"], "groups": groups}, dtype=object)

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = source.mapInPandas(run, f"key {source.schema['key'].dataType.simpleString()}, groups array<struct<a: array<int>, b: array<int>>>")
    return found.withColumnRenamed("key", key)


def _summaries(byte_level: str, pieces: str):
    """For ``mapInPandas``: a row for each document, and one for each batch with its distinct id pairs."""

    def run(parts):
        pair, task = tokenizer_pair(byte_level, pieces), TaskContext.get().partitionId()
        many = len(pair.lengths[1])
        for number, rows in enumerate(batches(parts)):
            found = align(rows["text"].tolist(), pair)
            n = len(rows)
            doc = np.repeat(np.arange(n), np.diff(found.starts[0]))
            of_link = doc[found.links[0]]
            met = found.ids[0][found.links[0]].astype(np.int64) * many + found.ids[1][found.links[1]]
            space = len(pair.lengths[0]) * many
            own, times = np.unique(of_link * space + met, return_counts=True)
            pairs, places, holders = np.unique(own % space, return_inverse=True, return_counts=True)
            bounds = np.searchsorted(own, np.arange(n + 1) * space)
            sums = [hashlib.sha256(g).hexdigest() if g else "" for g in written_groups(found, pair.digits)]
            places, times = places.astype(np.int32), times.astype(np.int32)
            yield pd.DataFrame(
                {
                    "batch": task << 32 | number,
                    "key": rows["key"],
                    "n_a": np.diff(found.starts[0]),
                    "n_b": np.diff(found.starts[1]),
                    "n_groups": np.bincount(doc[found.ends_group[0]], minlength=n),
                    "n_links": np.bincount(of_link, minlength=n),
                    "groups_sha256": sums,
                    "places": [places[i:j].tobytes() for i, j in zip(bounds, bounds[1:])],
                    "times": [times[i:j].tobytes() for i, j in zip(bounds, bounds[1:])],
                    "pairs": None,
                    "holders": None,
                },
                dtype=object,
            )
            yield pd.DataFrame([dict.fromkeys(_COLUMNS) | {"batch": task << 32 | number, "pairs": pairs, "holders": holders}], dtype=object)

    return run


_COLUMNS = ["batch", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times", "pairs", "holders"]


def _link_sums(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Each document's links by how common they are in the corpus."""
    common, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    common[counts["place"]], best[counts["place"]] = counts["documents"], counts["best"]
    out = docs[["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]].astype(object)
    links = [(np.frombuffer(p, np.int32), np.frombuffer(t, np.int32).astype(np.int64)) for p, t in zip(docs["places"], docs["times"])]
    out["n_best"] = [int(best[p] @ t) for p, t in links]
    out["count_sum"] = [int(common[p] @ t) for p, t in links]
    return out


def link_tokenizers(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How two tokenizers' tokens lie over each other in every document.

    Tokens are linked where their bytes overlap.  Per document: ``n_a`` and
    ``n_b`` tokens, ``n_groups`` smallest groups that both cut alike, ``n_links``
    links, ``n_best`` links to the partner that an id of the first tokenizer has in
    most documents of the corpus (ties included), ``count_sum`` the number of
    documents that hold each link's ids linked, summed, and ``groups_sha256`` of
    the groups as text.  Null and empty texts, and texts that a tokenizer does
    not give back byte for byte, count as without tokens: zeros and ''.
    Repeated rows each count as a document; no rows give no rows.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    found = source.mapInPandas(
        _summaries(byte_level, pieces),
        f"batch long, key {kind}, {numbers}, groups_sha256 string, places binary, times binary, pairs array<long>, holders array<long>",
    )
    found = stored(found, "token-links")

    named = found.where("pairs IS NOT NULL").select("batch", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "of"))
    named = named.select("batch", "place", F.col("of.pairs").alias("pair"), F.col("of.holders").alias("holders"))
    counts = named.groupBy("pair").agg(F.sum("holders").alias("documents"))
    first_id = F.floor(F.col("pair") / F.lit(_second_size(pieces)))
    highest = F.max("documents").over(Window.partitionBy(first_id))
    counts = counts.withColumn("best", (F.col("documents") == highest).cast("long"))
    by_batch = named.join(counts, "pair").select(F.col("batch").alias("of"), "place", "documents", "best")

    rows = found.where("pairs IS NULL").drop("pairs", "holders")
    summed = rows.groupBy("batch").cogroup(by_batch.groupBy("of")).applyInPandas(
        _link_sums, f"key {kind}, {numbers}, groups_sha256 string, n_best long, count_sum long"
    )
    return summed.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _second_size(pieces: str) -> int:
    return SentencePieceProcessor(model_file=pieces).vocab_size()


def document_token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links between byte-level and word-piece tokens of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
