"""Pack tokenised documents into training sequences with little padding.

Documents longer than a window are first cut into full windows, which need no
search.  The rest of each document goes, longest first, into the open window
it fits most tightly.  Pieces are dealt into groups of bounded size by a hash
of their document, so groups are packed side by side and none grows with the
corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, stored
from shopflow.llm.tokens import word_tokens

#: Rests of documents packed together.  Larger groups waste a little less.
GROUP_PIECES = 20_000


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of maxima.

    Leaf ``c`` holds the windows with room for exactly ``c`` tokens; an inner
    node is true if any leaf below it has a window.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``length``, and its room."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = False
            while node > 1:
                node >>= 1
                self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]
        return window, room


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece, by best-fit decreasing."""
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, opened = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (opened, window), opened + 1
        place[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            tree.add(found[0], found[1] - length)
    return place, offset


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into windows and a rest.

    Returns one row per piece: the key, ``start``, ``length``, ``ids_crc32``
    and the document's number of ids.  A null text has only the end id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = word_tokens(tokenizer), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key_, ids in zip(batch["key"], tokens.encode(batch["text"])):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = ids[4 * start : 4 * (start + window)]
                    rows.append((key_, start, len(part) // 4, zlib.crc32(part), total))
            yield pd.DataFrame(rows, columns=["key", "start", "length", "ids_crc32", "doc_tokens"]).astype({"key": "Int64"})

    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return chosen.mapInPandas(cut, "key long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(pieces: DataFrame, window: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    ``pieces`` has the columns of ``token_pieces``.  Full windows are sequences
    of their own.  Rests are packed in groups of about ``group_pieces``; the
    last column, ``sequence_tokens``, is what the piece's sequence holds.
    Repeated rows are packed as often as they occur; no rows give no rows.
    """
    rests = pieces.filter(F.col("length") < window)
    groups = max(1, rests.count() // group_pieces)

    def fill(group: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "key", "start", "ids_crc32"], ascending=[False, True, True, True], kind="stable")
        lengths = part["length"].to_numpy()
        place, offset = best_fit(lengths, window)
        held = np.bincount(place, lengths).astype(np.int64)
        return part.drop(columns="group").assign(sequence_id=(place * groups + group[0]) * 2, offset=offset, sequence_tokens=held[place])

    # Repeated documents are spread by their position as well as their key.
    dealt = rests.withColumn("group", F.pmod(F.xxhash64("key", "start", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)))
    schema = "key long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long"
    packed = dealt.groupBy("group").applyInPandas(fill, schema)
    full = pieces.filter(F.col("length") == window).select(
        "*", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(window).cast("long").alias("sequence_tokens")
    )
    return full.unionByName(packed)


def packed_sequences(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of ``window`` ids.

    The cut pieces are written to the shared folder first, so that packing
    never tokenises twice.
    """
    pieces = stored(token_pieces(docs, tokenizer, window, end_id), "token-pieces")
    return pack(pieces, window).withColumnRenamed("key", "doc_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return packed_sequences(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
