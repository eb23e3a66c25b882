"""Cut the markup of a page into text blocks with the path of tags above each."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

#: What may stand in a tag: a ``>`` inside a quoted value does not end it.
_QUOTED = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"


def _pieces_with(inside: str) -> re.Pattern:
    """Comments, elements whose content is never page text, tags, and text between them."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        r"|<(script|style|title|template|noscript|textarea|iframe|object|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
        rf"|<(/?)([a-z][a-z0-9:-]*)({inside})>"
        r"|<[!?/][^>]*>"
        r"|([^<]+|<)",
        re.I | re.S,
    )


_PIECES, _UNQUOTED_PIECES = _pieces_with(_QUOTED), _pieces_with("[^>]*")
#: After the last ``>`` all is text but for a comment.
_REST = re.compile(r"<!--.*|()()()()((?:(?!<!--).)+)", re.S)
_TAG_START = re.compile(r"</?[a-z]", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
#: Tags that stand inside a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements further inside count as their parent's siblings, as in browsers.
MOST_LEVELS = 200
#: Words of an element's names that its path tells.
MOST_NAMES = 20
#: Opening one of these ends an open one of the same group.
_SIBLINGS = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}


@dataclass(slots=True)
class Block:
    """One run of text with its path: tags from the outside in, with the words of their names."""

    text: str
    path: tuple[str, ...]
    linked: int


def _pieces_of(markup: str) -> Iterator[re.Match]:
    """The pieces of a page in order, in time that grows with its length.

    Where a quote leaves no end for a tag, tags end at their next ``>`` from there on.
    """
    at, pattern, last_end = 0, _PIECES, markup.rfind(">")
    while at < len(markup):
        piece = (pattern if at <= last_end else _REST).match(markup, at)
        if piece[5] == "<" and pattern is _PIECES and at < last_end and _TAG_START.match(markup, at):
            pattern = _UNQUOTED_PIECES
            continue
        yield piece
        at = piece.end()


def blocks_in(markup: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space joined.

    Broken markup is read the way browsers do: unclosed elements end with what
    holds them, stray end tags are ignored, an unclosed comment or script
    reaches to the end of the page.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip() if pieces else ""
        if text:
            blocks.append(Block(text, tuple(part for _, parts in open_tags for part in parts), min(linked, len(text))))
        pieces.clear()
        linked = 0

    for piece in _pieces_of(markup):
        text = piece[5]
        if text is not None:
            pieces.append(text)
            linked += len(text) if in_link else 0
            continue
        if piece[3] is None:
            continue
        tag, closing = piece[3].lower(), bool(piece[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        in_link = 0
        if closing:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
        elif tag not in EMPTY:
            group = _SIBLINGS.get(tag)
            if open_tags and (open_tags[-1][0] == "p" or group and _SIBLINGS.get(open_tags[-1][0]) == group):
                open_tags.pop()
            if len(open_tags) == MOST_LEVELS:
                open_tags.pop()
            names = [part for found in _NAMES.findall(piece[4]) for part in _NAME_PART.findall("".join(found).lower())][:MOST_NAMES]
            open_tags.append((tag, (tag, *("." + name for name in names))))
    flush()
    return blocks
