"""Expressions over a change entry's after-image.

An after-image is an array of ``(name, value)`` pairs.  A name may repeat;
the last pair wins, as when the pairs are applied in order.  Decoders turn
the image into a map once per row (``after_map``) and look every column up
in it, which is cheaper than scanning the pairs once per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_pairs(after: Column) -> Column:
    """The pairs whose name does not occur again later in the image."""
    return F.filter(
        after,
        lambda p, i: p["name"].isNotNull()
        & ~F.exists(F.slice(after, i + 2, F.size(after) + 1), lambda q: q["name"] == p["name"]),
    )


def after_map(after: Column) -> Column:
    """The after-image as a map from column name to text value.

    Images whose names are all present and distinct, the usual case, become
    a map directly; only the others go through the last-pair filter.
    """
    names = after["name"]
    plain = (F.size(F.array_compact(names)) == F.size(names)) & (F.size(F.array_distinct(names)) == F.size(names))
    return F.map_from_entries(F.when(plain, after).otherwise(last_pairs(after)))


def image_value(image: Column, name: str) -> Column:
    """Value of column ``name`` in an image map; NULL when absent or NULL."""
    return F.try_element_at(image, F.lit(name))


def after_value(after: Column, name: str) -> Column:
    """Value of the last pair called ``name`` in an after-image array."""
    return image_value(after_map(after), name)


def after_image_json(after: Column) -> Column:
    """The after-image as a JSON object of strings (NULL values kept as null)."""
    return F.to_json(after_map(after))
