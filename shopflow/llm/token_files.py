"""Token counts of documents in flat files of token ids.

A token file is nothing but ids, 16 bits each, in which a separator id ends
every document; there is no index.  Counting searches whole blocks for the
separator at once.  A prefix scan over the blocks' lengths turns places in a
block into places in the file, and documents that a file boundary cuts are
joined by the number of separators before them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import checkpointed, read_table
from shopflow.llm.tokens import word_tokens
from shopflow.session import fresh_folder

#: Bytes of a file that are searched at once.
BLOCK_BYTES = 1 << 22
#: Ends a document in token files of this library's own; vocabularies of up to 65,535 tokens do not use it.
END_ID = 0xFFFF
#: Ids before each numbered document that hold its number, 15 bits each, so none is a separator.
NUMBER_IDS = 5


def number_ids(number: int) -> np.ndarray:
    """A signed 64-bit number as ``NUMBER_IDS`` ids below 2**15."""
    return np.array([((number % (1 << 64)) >> (15 * i)) & 0x7FFF for i in range(NUMBER_IDS)], "<u2")


def number_of(ids: F.Column) -> F.Column:
    """The number that the first ids of a document hold."""
    parts = [F.shiftleft(F.get(ids, F.lit(i)).cast("long"), 15 * i) for i in range(NUMBER_IDS)]
    return sum(parts[1:], parts[0])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise whole texts into compressed token files, one for each task.

    Each document is its number, its ids and ``end_id``, which must be at least
    2**15 and must not occur in a text.  A null text has no ids; rows with a
    null key are left out.  Spark's own writer puts the separator after each row.
    """
    if not 1 << 15 <= end_id < 1 << 16:
        raise ValueError("the separator must have 16 bits, and the highest set")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            ids = (np.frombuffer(x, "<u4").astype("<u2") for x in tokens.encode(batch["text"]))
            yield pd.DataFrame({"ids": [number_ids(int(k)).tobytes() + x.tobytes() for k, x in zip(batch["key"], ids)]})

    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    separator = int(end_id).to_bytes(2, "little").decode("latin-1")
    rows = chosen.mapInPandas(encode, "ids binary").select(F.col("ids").cast("string"))
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", separator).option("compression", "gzip").text(folder)


def blocks_of(path: str, content: bytes, size: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """The ids of a file, block by block; names ending in ``.gz`` are unpacked on the way."""
    if not path.endswith(".gz"):
        for start in range(0, len(content), size):
            yield np.frombuffer(content[start : start + size], "<u2")
        return
    unpack, rest = zlib.decompressobj(31), content
    while rest or not unpack.eof:
        block = unpack.decompress(rest, size)
        while len(block) % 2 and not unpack.eof:
            block += unpack.decompress(unpack.unconsumed_tail, 1)
        if not block and not unpack.unconsumed_tail and not unpack.eof:
            raise ValueError(f"{path} ends too early")
        yield np.frombuffer(block, "<u2")
        rest = unpack.unconsumed_tail
        if unpack.eof:
            rest = unpack.unused_data
            unpack = zlib.decompressobj(31) if rest else unpack


def documents_in(blocks: Iterator[np.ndarray], end_id: int, head: int) -> pd.DataFrame:
    """Documents of one file: where each starts, its ids, its first ids, and whether a separator ends it.

    The last row is what follows the last separator, if anything does.
    """
    lengths, ends, heads, carried = [], [], [], np.empty(0, np.uint16)
    open_head = True  # the current document has fewer than ``head`` ids so far
    for block in blocks:
        found = np.flatnonzero(block == end_id)
        starts = np.concatenate([[0], found + 1])
        near = np.concatenate([block, np.full(head, end_id, np.uint16)])
        first = near[starts[:, None] + np.arange(head)]
        first = [row[: np.argmax(row == end_id)] if (row == end_id).any() else row for row in first] if (first == end_id).any() else list(first)
        first[0] = np.concatenate([carried, first[0]])[:head] if open_head else carried
        heads += first[:-1]
        carried = first[-1]
        open_head = len(carried) < head
        lengths.append(len(block))
        ends.append(found)
    before = np.cumsum([0, *lengths])  # the prefix scan: ids in all earlier blocks
    places = np.concatenate([e + b for e, b in zip(ends, before)] + [np.array([before[-1]])]).astype(np.int64)
    starts = np.concatenate([[0], places[:-1] + 1])
    out = pd.DataFrame({"start": starts, "tokens": places - starts, "head": [h.astype(np.int32) for h in [*heads, carried]], "closed": np.arange(len(places)) < len(places) - 1})
    return out if out["tokens"].iat[-1] else out.iloc[:-1]


def count_tokens(files: DataFrame, end_id: int, head: int = 0, continued: bool = False) -> DataFrame:
    """One row per document of the token files: its file, its place there and its number of ids.

    ``files`` has Spark's (path, content) of binary files.  ``head`` first ids
    of each document are returned with it.  With ``continued``, the files of a
    folder are one stream in the order of their names, and documents may cross
    from one to the next; they are listed where they start.  Ids after the last
    separator are a document as well.  Empty files have none.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = documents_in(blocks_of(path, content), end_id, head)
                yield found.assign(path=path, nth=np.arange(len(found)))[["path", "nth", "start", "tokens", "head", "closed"]]

    found = files.select("path", "content").mapInPandas(scan, "path string, nth long, start long, tokens long, head array<int>, closed boolean")
    if not continued:
        return found.drop("nth", "closed")
    found = checkpointed(found)
    inner = F.col("closed") & (F.col("nth") > 0)
    # What a boundary may have cut: at most two rows for each file.
    cut = found.filter(~inner).withColumn("folder", F.regexp_extract("path", "^(.*)/", 1))
    order = Window.partitionBy("folder").orderBy("path", "nth")
    cut = cut.withColumn("ended", F.count_if("closed").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    parts = F.array_sort(F.collect_list(F.struct("path", "nth", "start", "tokens", "head")))
    whole = cut.groupBy("folder", "ended").agg(parts.alias("parts")).select(
        F.col("parts")[0]["path"].alias("path"), F.col("parts")[0]["start"].alias("start"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("tokens"),
        F.slice(F.flatten("parts.head"), 1, head).alias("head") if head else F.array().cast("array<int>").alias("head"),
    )
    return found.filter(inner).select("path", "start", "tokens", "head").unionByName(whole)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write all documents to token files and count each one's ids there."""
    folder = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    counted = count_tokens(files, end_id, NUMBER_IDS)
    return counted.select(number_of(F.col("head")).alias("doc_id"), (F.col("tokens") - NUMBER_IDS).alias("tokens"))
