"""Text expressions: Java-style trimming, phone masks and keyword matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 count as white space for trimming, as in
# Java's String.trim; Spark's one-argument trim() only strips spaces.
EDGE_CHARS = "".join(chr(code) for code in range(0x21))


def java_trim(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.trim(c, F.lit(EDGE_CHARS))


def mask_middle(c: Column) -> Column:
    """First 3 characters, four stars, then everything from the 8th on.

    Values shorter than 7 characters become that many stars; NULL stays NULL.
    """
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.length(c) < 7, F.repeat(F.lit("*"), F.length(c)))
        .otherwise(F.concat(F.substring(c, 1, 3), F.lit("****"), F.substr(c, F.lit(8))))
    )


def mask_tail(c: Column) -> Column:
    """First 4 characters, then always seven stars; NULL stays NULL."""
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 4), F.lit("*******")))


def keyword_terms(keyword: str | None) -> list[str]:
    """Split a search keyword into white-space separated terms."""
    return keyword.split() if keyword else []


def contains_all_terms(c: Column, keyword: str | None) -> Column:
    """True when the text contains every keyword term, ignoring case.

    A blank or missing keyword matches everything, NULL text included; NULL
    text never matches a non-blank keyword.
    """
    terms = keyword_terms(keyword)
    if not terms:
        return F.lit(True)
    lowered = F.lower(c)
    cond = F.lit(True)
    for term in terms:
        cond = cond & (F.instr(lowered, F.lower(F.lit(term))) > 0)
    return F.coalesce(cond, F.lit(False))
