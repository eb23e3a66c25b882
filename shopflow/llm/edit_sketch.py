"""Document fingerprints that notice where text stands, by Order MinHash.

A text is the set of its character k-mers, each numbered by its occurrence.
Every register picks the few k-mers that come first in a random order of its
own, puts them back into text order and hashes them as a tuple.  Two texts
agree in a register if they hold the same k-mers in the same order, which
falls with their edit distance and not only with the words they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table
from shopflow.llm.sketch import GOLDEN, mix

#: Characters of a k-mer, k-mers of a tuple, tuples of a fingerprint.
KMER, PICKED, REGISTERS = 12, 2, 64
#: Key ranges whose first keys are held by Spark's driver; ranges are streamed, so they may be large.
MOST_RANGES = 20_000


def kmers(text: str, width: int = KMER) -> np.ndarray:
    """One hash for each run of ``width`` characters, in text order.

    A shorter text is one k-mer; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return codes
    # Runs of 1, 2, 4 ... characters are joined to the width wanted.
    width = min(width, len(codes))
    run, size, hashes, done, base = codes, 1, None, 0, np.array([0x100000001B3], np.uint64)
    while True:
        if width & size:
            hashes = run if hashes is None else hashes[: len(run) - done] * base + run[done:]
            done += size
        if done == width:
            return mix(hashes + np.uint64(width))
        run, size, base = run[:-size] * base + run[size:], 2 * size, base * base


def occurrence_numbers(hashes: np.ndarray) -> np.ndarray:
    """How many equal hashes stand before each one."""
    numbers, bits = np.zeros(len(hashes), np.uint64), np.uint64(len(hashes).bit_length())
    # Hash and place in one number sort much faster than places by hash.
    ranked = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    value = ranked >> bits
    again = np.flatnonzero(value[1:] == value[:-1]) + 1
    if len(again):
        first = np.flatnonzero(np.diff(again, prepend=-1) != 1)
        count = np.arange(len(again)) - np.repeat(first, np.diff(np.append(first, len(again)))) + 1
        numbers[(ranked[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = count
    return numbers


def _arrivals(keys: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Key index and register of all points up to the time ``reach``, in order of register and time."""
    owner, state, time, found = np.arange(len(keys)), keys, 0.0, []
    # Most keys send nothing so soon, which the first random number tells without its time.
    soonest = np.uint64(min(np.exp(-reach) * 2.0**64, 2.0**64 - 2048))
    while len(owner):
        state = mix(state + GOLDEN)
        if not found:
            owner = np.flatnonzero(state >= soonest)
            state = state[owner]
        # The upper bits give the waiting time, the lower ones the register.
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        live = np.flatnonzero(time <= reach)
        owner, state, time = owner[live], state[live], time[live]
        found.append((owner, time, (state & np.uint64(2047)) % np.uint64(REGISTERS)))
    owner, time, register = (np.concatenate([f[i] for f in found]) for i in range(3))
    order = np.argsort(time)
    order = order[np.argsort(register[order].astype(np.uint16), kind="stable")]
    return owner[order], register[order].astype(np.int64)


@lru_cache(maxsize=2)
def fingerprint(text: str) -> np.ndarray:
    """The registers of a text, 16 bits each; equal texts have equal registers.

    The order of a register is that of arrival times: each numbered k-mer
    sends points to random registers at random times.  Reading the points up
    to a common time finds the first of every register without hashing each
    k-mer once per register.
    """
    grams = kmers(text)
    if not len(grams):
        return np.zeros(REGISTERS, np.uint16)
    keys = mix(grams ^ (occurrence_numbers(grams) * GOLDEN))
    wanted, reach = min(PICKED, len(keys)), (np.log(REGISTERS) + PICKED + 3) * REGISTERS / len(keys)
    while True:
        owner, register = _arrivals(keys, reach)
        firsts = np.searchsorted(register, np.arange(REGISTERS + 1))
        if (np.diff(firsts) >= wanted).all():
            chosen = np.sort(owner[firsts[:-1, None] + np.arange(wanted)], axis=1)
            if (chosen[:, 1:] != chosen[:, :-1]).all():
                break
            # A k-mer counts once in a register, by its first point.
            new = np.sort(np.unique(register * len(keys) + owner, return_index=True)[1])
            owner, firsts = owner[new], np.searchsorted(register[new], np.arange(REGISTERS + 1))
            if (np.diff(firsts) >= wanted).all():
                chosen = np.sort(owner[firsts[:-1, None] + np.arange(wanted)], axis=1)
                break
        reach *= 3
    tuples = np.arange(1, REGISTERS + 1, dtype=np.uint64) * GOLDEN
    for i in range(wanted):
        tuples = mix(tuples ^ grams[chosen[:, i]])
    return (tuples >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of text that two fingerprinted texts have in common, in order.

    ``PICKED`` k-mers agree together with about that power of their similarity.
    """
    similarity = float((a == b).mean()) ** (1 / PICKED)
    return 2 * similarity / (1 + similarity)


def _range_starts(keys: DataFrame, count: int) -> np.ndarray:
    """The smallest key of each of at most ``count`` ranges that hold about as many keys each."""
    shares = [i / count for i in range(1, count)]
    bounds = np.unique(np.array(keys.agg(F.percentile_approx("key", F.lit(shares), F.lit(20 * count)).alias("b")).first()["b"] or [], np.int64))

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(range=np.searchsorted(bounds, batch["key"], "right")).groupby("range", as_index=False)["key"].min()

    starts = keys.mapInPandas(smallest, "range long, key long").groupBy("range").agg(F.min("key").alias("key"))
    return np.sort(np.array([r["key"] for r in starts.collect()], np.int64))


def with_neighbours(docs: DataFrame, schema: str, compare: Callable[[int, str, str], tuple], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``compare(key, text, next_text)`` to every text and the one that follows by key.

    After the last text comes the first.  Texts cross the network once, packed:
    they are dealt into key ranges, and the first text of each range is sent
    to the range before as well, so no range waits for another.
    """
    chosen = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).filter("key is not null")
    firsts = _range_starts(chosen.select("key"), min(MOST_RANGES, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shrink = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            own = np.searchsorted(firsts, batch["key"], "right") - 1
            out = pd.DataFrame({"range": own, "guest": False, "key": batch["key"], "packed": [shrink.compress(t.encode("utf-8", "surrogatepass")) for t in batch["text"]]})
            visits = out[firsts[own] == batch["key"].to_numpy()]
            yield pd.concat([out, visits.assign(range=(visits["range"] - 1) % len(firsts), guest=True)])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand, last = zstandard.ZstdDecompressor(), None
        for batch in batches:
            rows = []
            for place, guest, key_, packed in zip(batch["range"], batch["guest"], batch["key"], batch["packed"]):
                if guest and last is None:
                    continue  # only the first of several texts that share a range's first key is needed
                text_ = expand.decompress(packed).decode("utf-8", "surrogatepass")
                if last is not None:
                    rows.append(compare(*last, text_))
                last = None if guest else (key_, text_)
            yield pd.DataFrame(rows, columns=names)

    names = [part.split()[0] for part in schema.split(",")]
    dealt = chosen.mapInPandas(deal, "range long, guest boolean, key long, packed binary").repartition("range")
    return dealt.sortWithinPartitions("range", "guest", "key", F.md5("packed")).mapInPandas(walk, schema)


def half_replaced(text: str, donor: str) -> str:
    """The text with its second half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + donor[:half]


def edit_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its second half from the next one.

    A null text counts as empty; rows with a null key are left out; rows that
    repeat a key follow one another.  No rows give no rows.
    """

    def compare(key_: int, own: str, following: str) -> tuple:
        edited = half_replaced(own, following)
        sketch, changed, other = fingerprint(own), fingerprint.__wrapped__(edited), fingerprint(following)
        return key_, len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), sketch.tobytes().hex(), changed.tobytes().hex(), likeness(sketch, changed), likeness(sketch, other)

    schema = f"{key} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_neighbours(docs, schema, compare, key, text)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, and how alike they are."""
    return edit_fingerprints(read_table(spark, data_dir, "documents"))
