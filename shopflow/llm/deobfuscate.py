"""Restore words that were disguised with digits, symbols, spaces or repeated letters.

A disguised word is a lattice: each character may stand for itself, for the
letters it resembles, or for nothing, and a space between short tokens may end
a word or be part of the disguise.  Viterbi decoding finds the readings that a
character language model holds likeliest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby

import numpy as np

#: Letters that digits and symbols are used for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
}
#: Log-probability costs: reading a lookalike, dropping a symbol, a repeated letter or a space,
#: and dropping a space between single characters.
LOOKS, DROPPED, REPEATED, JOINED, SPELLED = -1.0, -0.5, -0.3, -1.0, 0.0
#: Readings kept for each word.
READINGS = 3
#: Log-probabilities that a character model remembers; the memory starts afresh beyond it.
MOST_COSTS = 500_000
#: Characters of the tokens that words are split into at most.
SHORT = 3
#: Short tokens read together; longer runs are cut into parts that overlap by half.
RUN = 48
#: Short tokens whose letters a worker remembers.
MOST_PARTS = 50_000
#: Stands for the space between short tokens that are read together.
GAP = "\0"

LETTERS = re.compile(r"[^\W\d_]+")
_DECORATION = re.compile(r"([^\w\s])\1\1+|[.,;:?!\"'()\[\]{}»«]+$|^[\"'(\[{»«¿]+")
#: Punctuation that ``_DECORATION`` drops after a word.
_ENDINGS = ".,;:?!\"'()[]{}»«"
_TRIPLED = re.compile(r"([^\W\d_])\1\1")


def tokens_of(text: str) -> set[str]:
    """The distinct lower-case tokens of a text, and its runs of short tokens, joined by ``GAP``."""
    words = text.lower().split()
    tokens, run = set(words), []
    for word in [*words, " " * (SHORT + 1)]:
        if len(word) <= SHORT:
            run.append(word)
        elif run:
            if len(run) > 1:
                tokens.update(GAP.join(run[i : i + RUN]) for i in range(0, max(1, len(run) - RUN // 2), RUN // 2))
            run = []
    return tokens


def trigrams(words: dict[str, int] | Counter) -> Counter:
    """How often each three letters follow each other in counted words; ``^^`` starts a word and ``$`` ends it."""
    if not words:
        return Counter()
    # Three code points of 21 bits make one number.
    letters = np.frombuffer("".join(f"^^{word}$" for word in words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 3
    within = np.ones(len(letters), dtype=bool)
    ends = np.cumsum(lengths)
    within[ends - 1] = within[ends - 2] = False
    grams = (letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[within[:-2]]
    found, where = np.unique(grams, return_inverse=True)
    counts = np.bincount(where, np.repeat(np.fromiter(words.values(), np.int64, len(words)), lengths - 2))
    return Counter({"".join(chr(gram >> by & 0x1FFFFF) for by in (42, 21, 0)): int(n) for gram, n in zip(found.tolist(), counts)})


class CharacterModel:
    """Trigram probabilities of letters in words, interpolated with bigrams and single letters."""

    def __init__(self, words: dict[str, int] | Counter, three: Counter | None = None):
        """From counted words, or from their ``trigrams``."""
        self.three, self.two, self.one = trigrams(words) if three is None else three, Counter(), Counter()
        for gram, n in self.three.items():
            self.two[gram[1:]] += n
            self.one[gram[2]] += n
        self.after_two, self.after_one = Counter(), Counter()
        for gram, n in self.three.items():
            self.after_two[gram[:2]] += n
        for gram, n in self.two.items():
            self.after_one[gram[0]] += n
        self.total = sum(self.one.values())
        self.known: dict[str, float] = {}

    def cost(self, before: str, letter: str) -> float:
        """Log-probability of a letter after the two before it; ``$`` ends a word."""
        if (found := self.known.get(before + letter)) is not None:
            return found
        if len(self.known) > MOST_COSTS:
            self.known.clear()
        p = 0.7 * self.three[before + letter] / (self.after_two[before] or 1)
        p += 0.25 * self.two[before[1] + letter] / (self.after_one[before[1]] or 1)
        found = self.known[before + letter] = math.log(p + 0.05 * (self.one[letter] + 0.1) / (self.total + 10))
        return found


def readings(token: str, model: CharacterModel) -> list[str]:
    """The likeliest words behind a disguised token, best first; those of a run have spaces between them."""
    # Of all ways to read the characters so far, the best for each pair of last letters.
    paths: dict[str, list[tuple[float, str]]] = {"^^": [(0.0, "")]}
    padded = GAP + token + GAP * 2
    for i, symbol in enumerate(token):
        if symbol == GAP:
            joined = SPELLED if padded[i - 1] == padded[i + 3] == GAP else JOINED
            ended = [(score + model.cost(last, "$"), word + " ") for last, ways in paths.items() if last != "^^" for score, word in ways]
            paths = {last: [(score + joined, word) for score, word in ways] for last, ways in paths.items()}
            paths["^^"] = sorted([*paths.get("^^", []), *ended], reverse=True)[:READINGS]
            continue
        options = [(symbol, 0.0)] if symbol.isalpha() else [(letter, LOOKS) for letter in LOOKALIKES.get(symbol, "")]
        silent = DROPPED if not symbol.isalnum() else REPEATED if i and token[i - 1] == symbol else 10 * DROPPED if symbol.isdigit() else None
        onward: dict[str, list[tuple[float, str]]] = {}
        for last, ways in paths.items():
            if silent is not None:
                onward.setdefault(last, []).extend((score + silent, word) for score, word in ways)
            for letter, price in options:
                step = price + model.cost(last, letter)
                onward.setdefault(last[1] + letter, []).extend((score + step, word + letter) for score, word in ways)
        paths = {last: sorted(set(ways), reverse=True)[:READINGS] for last, ways in onward.items()}
    ended = [(score + model.cost(last, "$"), word) for last, ways in paths.items() for score, word in ways if word]
    return list(dict.fromkeys(word.strip() for _, word in sorted(ended, reverse=True)))[:READINGS]


def plain_word(token: str) -> str | None:
    """The word that a token is if written without a disguise, less punctuation after it."""
    word = token.rstrip(_ENDINGS)
    return word if word.isalpha() and not _TRIPLED.search(word) else None


def choices_of(token: str, model: CharacterModel | None) -> list[tuple[str, ...]]:
    """What a token may stand for: words written plainly, and readings of a disguise.

    Numbers stand for themselves, and so do runs that read best as they are written.
    """
    if GAP in token:
        plain = GAP.join(_DECORATION.sub("", t) for t in token.split(GAP))
        found = readings(plain, model) if model and _readable(plain) else []
        return [] if found[:1] == [plain.replace(GAP, " ")] else [tuple(way.split()) for way in found]
    if word := plain_word(token):
        return [(word,)]
    plain = _DECORATION.sub("", token)
    words = LETTERS.findall(plain)
    if words == [plain] and not _TRIPLED.search(plain):
        return [(plain,)]
    if model and _readable(plain):
        words += readings(plain, model)
    return [(word,) for word in dict.fromkeys(words)]


def _readable(plain: str) -> bool:
    """Whether there are letters, or symbols used for letters, and not digits alone."""
    return any(c.isalpha() or c in LOOKALIKES and not c.isdigit() for c in plain)


def words_of(token: str, model: CharacterModel | None) -> tuple[str, ...]:
    """All words a token may stand for."""
    return tuple(dict.fromkeys(word for words in choices_of(token, model) for word in words))


def without_repeats(letters: str) -> str:
    return "".join(letter for letter, _ in groupby(letters))


@lru_cache(MOST_PARTS)
def _letters_of(part: str) -> str:
    return without_repeats("".join(filter(str.isalpha, part)))


def may_hide(run: str, stems: set[str], lengths: list[int]) -> bool:
    """False if no reading of a run joins tokens to a word that starts with one of the stems.

    Stems are without repeated letters; ``lengths`` are theirs.  Runs with
    lookalikes may hide anything.
    """
    if not LOOKALIKES.keys().isdisjoint(run):
        return True
    # All letters without repeats, and where those of each token start and end among them.
    letters, places = "", []
    for own in filter(None, map(_letters_of, run.split(GAP))):
        start = len(letters) - (letters[-1:] == own[0])
        letters = letters[:start] + own
        places.append((start, len(letters)))
    for (start, end), (following, _) in zip(places, places[1:]):
        # A stem within one token needs no joining, unless a repeated letter follows it.
        least = end - start + (following == end)
        if any(letters[start : start + n] in stems for n in lengths if least <= n <= len(letters) - start):
            return True
    return False


def plain_words(tokens: Iterable[str]) -> set[str]:
    """Words written without a disguise, to learn a character model from."""
    return {w for t in tokens if GAP not in t for w in ([t] if t.isalpha() else LETTERS.findall(_DECORATION.sub("", t))) if not _TRIPLED.search(w)}
