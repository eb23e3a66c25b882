"""Vectorised hashing of text and the Poisson processes behind the sketches.

Everything here works on the texts of one Arrow batch inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)
# Polynomial powers are built for this many bytes at once; longer input goes block by block.
_SPAN = 1 << 16
_POWERS = np.concatenate([[np.uint64(1)], np.full(_SPAN, _BASE)]).cumprod(dtype=np.uint64)
_INVERSES = np.concatenate([[np.uint64(1)], np.full(_SPAN, np.uint64(pow(int(_BASE), -1, 1 << 64)))]).cumprod(dtype=np.uint64)
_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser; every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word: a run of letters and digits, ignoring case."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # The hash of a span is a difference of prefix sums, moved back to position 0.
    # Positions wrap within blocks, so words are hashed by their own offsets.
    place = np.arange(len(data), dtype=np.int64) % _SPAN
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[place], dtype=np.uint64)])
    out = (sums[ends] - sums[starts]) * _INVERSES[place[starts]]
    for i in np.flatnonzero(place[ends - 1] < place[starts]):
        span = data[starts[i] : ends[i]].astype(np.uint64) + np.uint64(1)
        out[i] = np.sum(span * _POWERS[np.arange(len(span)) % _SPAN], dtype=np.uint64)
    return mix(out)


def shingle_counts(text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of so many words, as hashes, and how often each occurs.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes, np.empty(0, np.int64)
    width = min(words, len(hashes))
    joined = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        joined = (joined ^ hashes[i : len(hashes) - width + 1 + i]) * _BASE + GOLDEN
    joined = np.sort(mix(joined))
    first = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]]))
    return joined[first], np.diff(np.append(first, len(joined)))


def poisson_points(keys: np.ndarray, rate: np.ndarray, until: np.ndarray, registers: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Points of one Poisson process per key, in order of time, up to ``until``.

    A process depends on its key and rate alone, so equal keys give equal
    points in every text.  Yields rounds of (key index, time, register, mark),
    where the register and the mark in [0, 1) are uniform.
    """
    owner, state, time = np.arange(len(keys)), mix(keys), np.zeros(len(keys))
    while len(owner):
        state = mix(state + GOLDEN)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        live = time <= until
        owner, state, time, rate, until = owner[live], state[live], time[live], rate[live], until[live]
        extra = mix(state ^ _BASE)
        register = ((extra >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        yield owner, time, register.astype(np.int64), (extra & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32


def batches_of(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``most`` at the most, or hold one item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
