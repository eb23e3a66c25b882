"""Token ids of whole texts with a word-level memory.

The vocabulary splits texts at white space before it merges characters, so
the ids of a text are the ids of its words, one after the other.  Words repeat
a lot; each worker encodes a word once and joins the stored ids afterwards.
Texts that contain one of the vocabulary's added tokens, such as an end mark,
go through the tokenizer whole, since those are found before any splitting.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer

_LOADED: dict[str, "WordTokens"] = {}
#: Python counts these as white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def word_tokens(path: str) -> "WordTokens":
    """The tokenizer of this worker process for a vocabulary file."""
    if path not in _LOADED:
        _LOADED[path] = WordTokens(path)
    return _LOADED[path]


class WordTokens(dict):
    """Ids of each word seen so far, as little-endian unsigned 32-bit bytes."""

    #: Words kept at a time, about 75 MB; the memory starts afresh beyond it.
    MOST_WORDS = 350_000

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word != (lower := word.lower()):
            ids = self[lower]
        elif len(word) > 1 and word[-1] in ".,;:!?" and word[:-1].isalpha():
            # A run of letters and a single mark after it never merge.
            ids = self[word[:-1]] + self[word[-1]]
        else:
            pieces = [word] if word.isascii() and word.isalpha() else self._pieces(word)
            ids = array("I", [token.id for piece in pieces for token in self.merge(piece)]).tobytes()
        self[word] = ids
        return ids

    def _pieces(self, word: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text, as bytes; a null text has none."""
        for text in texts:
            if text and self.added.search(text):
                yield array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                continue
            words = list(filter(None, _SPACE.split(text))) if text and _SEPARATORS.search(text) else (text or "").split()
            yield b"".join(map(self.__getitem__, words))
            if len(self) > self.MOST_WORDS:
                self.clear()
