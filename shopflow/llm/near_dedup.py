"""Near-duplicate classes by weighted MinHash over shingles of five words.

A signature follows BagMinHash: the multiplicity of a shingle is cut into
doubling intervals, each with a Poisson process of its own, and a register
keeps the earliest point that falls below the multiplicity.  Two registers
agree with the probability of the texts' multiset similarity.  Bands of
registers propose pairs; the multisets themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, stored
from shopflow.llm.sketch import GOLDEN, batches_of, mix, poisson_points, shingle_counts

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: At similarity 0.8 a pair shares no band with a probability of 0.0003; at 0.3, one with 0.02.
BANDS, BAND_SIZE = 27, 6
#: Registers of a signature; those beyond the bands sharpen the estimate of similarity.
REGISTERS = 256
#: Members of a bucket that are compared in one task, with as many others.
BLOCK = 1024
#: Tasks that share the comparison of texts at least.
LEAST_BLOCKS = 64
#: Times that members are compared with one pivot before all that is left is compared.
PIVOT_ROUNDS = 3
#: Steps after which groups found so far are joined well enough to skip most pairs inside them.
ROUGH_STEPS = 3


def sized(df: DataFrame) -> DataFrame:
    """A table of ids kept as files, whose size Spark knows: small ones are joined without a shuffle."""
    return stored(df, "near-duplicates")


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """One row of registers per bag of (distinct hashes, multiplicities), none of them empty."""
    sizes = np.array([len(keys) for keys, _ in bags])
    bag, keys, counts = np.repeat(np.arange(len(bags)), sizes), np.concatenate([k for k, _ in bags]), np.concatenate([c for _, c in bags])
    # Intervals of multiplicity: [0, 1), then [1, 2), [2, 4), [4, 8) ... where they are reached.
    parts, low = [(bag, keys, counts, 0.0, 1.0)], 1.0
    while len(more := np.flatnonzero(counts > low)):
        parts.append((bag[more], mix(keys[more] ^ np.uint64(int(low))), counts[more], low, low))
        low *= 2
    bag, keys, counts = (np.concatenate([p[i] for p in parts]) for i in range(3))
    low, rate = (np.concatenate([np.full(len(p[0]), p[i]) for p in parts]) for i in (3, 4))

    weight = np.array([c.sum() for _, c in bags], np.float64)
    times = np.full(len(bags) * registers, np.inf)
    reach = (np.log(registers) + 4) * registers / weight
    open_bags = np.arange(len(bags))
    while len(open_bags):
        # Few registers need later points; their bags are gone through again, further.
        mine = np.flatnonzero(np.isin(bag, open_bags)) if len(open_bags) < len(bags) else np.arange(len(bag))
        for owner, time, register, mark in poisson_points(keys[mine], rate[mine], reach[bag[mine]], registers):
            owner = mine[owner]
            inside = low[owner] + mark * rate[owner] < counts[owner]
            np.minimum.at(times, bag[owner[inside]] * registers + register[inside], time[inside])
        open_bags = np.flatnonzero(np.isinf(times.reshape(len(bags), registers)).any(axis=1))
        reach[open_bags] *= 3
    return mix(times.view(np.uint64)).reshape(len(bags), registers)


def sketches(texts: list[str | None]) -> tuple[list[np.ndarray | None], list[bytes | None]]:
    """Band keys of each text, and its sketch: the low byte of each register, then what tells
    the keys of a band apart; null for texts without words."""
    keys: list[np.ndarray | None] = [None] * len(texts)
    sketch: list[bytes | None] = [None] * len(texts)
    bags = [shingle_counts(text or "", SHINGLE_WORDS) for text in texts]
    filled = np.array([i for i, (hashes, _) in enumerate(bags) if len(hashes)], np.int64)
    for part in batches_of(np.array([len(bags[i][0]) + 1500 for i in filled]), 1 << 20):
        registers = signatures([bags[i] for i in filled[part]], REGISTERS)
        rows = registers[:, : BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE)
        joined = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN, rows.shape[:2])
        for i in range(BAND_SIZE):
            joined = mix(joined ^ rows[:, :, i])
        # The number of the band, then 32 bits of hash, which sketches repeat.
        hashes = (joined >> np.uint64(32)).astype("<u4")
        joined = np.arange(BANDS, dtype=np.int64) << 32 | hashes
        for i, row, register, own in zip(filled[part], joined, registers.astype(np.uint8), hashes):
            keys[i], sketch[i] = row, register.tobytes() + own.tobytes()
    return keys, sketch


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Multiset similarity: shared over all shingles, each with its multiplicity."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][left], b[1][right]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def bag_of(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a compressed text, and how often each occurs."""
    return shingle_counts(zstandard.ZstdDecompressor().decompress(packed).decode("utf-8", "surrogatepass"), SHINGLE_WORDS)


def in_blocks(pairs: DataFrame) -> DataFrame:
    """The (pivot, node) pairs with the block in which their texts are compared.

    A block gets all pairs of a pivot, or about ``BLOCK`` of them where it has
    more, and a few times ``BLOCK`` pairs in all.
    """
    blocks = max(LEAST_BLOCKS, pairs.count() // BLOCK)
    # There are fewer of these than there are blocks.
    large = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    placed = pairs.join(F.broadcast(large), "pivot", "left").withColumn("block", F.pmod(F.xxhash64("pivot") + part, F.lit(blocks)).cast("int"))
    return placed.select("pivot", "node", "block")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the (pivot, node) pairs whose multisets are similar enough.

    Each text is sent once to every block that needs it, however many pairs it is in.
    """
    placed = in_blocks(sized(pairs))
    needed = placed.select("block", "node").union(placed.select("block", "pivot")).distinct().join(texts, "node").toDF("text_node", "text_block", "packed")

    def compare(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        bags = {n: bag_of(t) for n, t in zip(texts["text_node"], texts["packed"])}
        near = [overlap(bags[a], bags[b]) >= similarity for a, b in zip(pairs["pivot"], pairs["node"])]
        return pairs.loc[near, ["pivot", "node"]]

    return placed.groupBy("block").cogroup(needed.groupBy("text_block")).applyInPandas(compare, "pivot long, node long")


@dataclass(slots=True)
class Cell:
    """Members of a bucket that meet in one task, in the order of their nodes."""

    band: int
    apart: bool
    own: np.ndarray
    node: np.ndarray
    root: np.ndarray
    registers: np.ndarray
    hashes: np.ndarray
    packed: np.ndarray

    def agreement(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For some members at a time: the place of the first, their shares of equal registers with
        every member, and whether each two meet here for the first time."""
        step = max(1, (1 << 24) // self.registers.size)
        for start in range(0, len(self.node), step):
            equal = self.registers[start : start + step, None] == self.registers[None]
            new = (self.hashes[start : start + step, None] == self.hashes[None]).argmax(axis=2) == self.band
            if self.apart:
                new &= self.own[start : start + step, None] != self.own[None]
            yield start, equal.mean(axis=2, dtype=np.float32), new

    def links(self, likely: float, similarity: float) -> Iterator[tuple[int, int]]:
        """Pairs of similar texts that join all groups of members which such pairs connect.

        Of pairs that first meet here, those with fewer equal registers than ``likely``
        are ruled out; the multisets decide on the others, unless both are joined already.
        """
        group = np.unique(self.root, return_inverse=True)[1]
        bags: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for start, share, new in self.agreement():
            row, other = np.nonzero((share >= likely) & new & (group[start : start + len(share), None] != group[None]))
            row += start
            for a, b in zip(row[row > other].tolist(), other[row > other].tolist()):
                if group[a] == group[b]:
                    continue
                for i in (a, b):
                    if i not in bags:
                        bags[i] = bag_of(self.packed[i])
                if overlap(bags[a], bags[b]) >= similarity:
                    group[group == group[a]] = group[b]
                    yield int(self.node[a]), int(self.node[b])


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[list[Cell]]:
    """The cells of each batch, from rows sorted by cell; one that may go on waits for the next batch."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        place = batch[["bucket", "low", "high"]].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1])
        yield _cut(batch, starts)
        rest = batch.iloc[starts[-1] :]
    if rest is not None:
        yield _cut(rest, np.array([0, len(rest)]))


def _cut(rows: pd.DataFrame, starts: np.ndarray) -> list[Cell]:
    sketches = np.frombuffer(b"".join(rows["sketch"].iloc[: starts[-1]]), np.uint8).reshape(-1, REGISTERS + 4 * BANDS)
    registers, hashes = np.ascontiguousarray(sketches[:, :REGISTERS]), np.ascontiguousarray(sketches[:, REGISTERS:]).view("<u4")
    band, low, high, own, node, root, packed = (rows[c].to_numpy() for c in ("band", "low", "high", "own", "node", "root", "packed"))
    return [Cell(band[i], low[i] != high[i], own[i:j], node[i:j], root[i:j], registers[i:j], hashes[i:j], packed[i:j]) for i, j in zip(starts[:-1].tolist(), starts[1:].tolist())]


def closest_pivots(members: DataFrame, attempt: int) -> DataFrame:
    """One pair for each member that is not yet joined to all it shares buckets with.

    Every bucket has one member as its pivot, another one in each ``attempt``.
    A member meets the pivot that it shares most buckets with, so a group of any size
    costs one comparison for each member.
    """
    pick = F.struct(F.xxhash64(F.lit(attempt), "node").alias("draw"), "node", "root")
    pivots = members.groupBy("bucket").agg(F.min(pick).alias("pivot"), (F.min("root") != F.max("root")).alias("open")).filter("open")
    shared = members.join(pivots, "bucket").filter("root != pivot.root").groupBy("node", F.col("pivot.node").alias("pivot")).agg(F.count("*").alias("n"))
    closest = shared.groupBy("node").agg(F.max(F.struct("n", "pivot")).alias("best")).select(F.col("best.pivot").alias("pivot"), "node")
    return closest.select(F.least("pivot", "node").alias("pivot"), F.greatest("pivot", "node").alias("node")).distinct()


def _cells_of(members: DataFrame) -> DataFrame:
    """The cells in which members of open buckets meet, as (bucket, low, high, own, band, node, root).

    A bucket of up to ``BLOCK`` members is one cell.  In a larger one the members of
    its largest group need not meet each other: they are placed in blocks after
    all others, and go only to the cells of those.
    """
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = groups.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("groups")).filter("groups > 1")
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    large = F.col("n") > BLOCK
    buckets = buckets.select(
        "bucket", F.when(large, F.col("largest.root")).alias("joined"), F.when(large, blocks(F.col("n") - F.col("largest.n"))).otherwise(1).alias("others"), F.when(large, blocks(F.col("largest.n"))).otherwise(0).alias("rest")
    )
    placed = members.join(buckets, "bucket").withColumn("inside", F.coalesce(F.col("root") == F.col("joined"), F.lit(False)))
    spread = F.xxhash64("node")
    placed = placed.withColumn("own", F.when(F.col("inside"), F.col("others") + F.pmod(spread, "rest")).otherwise(F.pmod(spread, "others")).cast("int"))
    last = F.when(F.col("inside"), F.col("others")).otherwise(F.col("others") + F.col("rest")) - 1
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return placed.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "band", "node", "root")


def remaining_links(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs of similar texts that join all members with different roots which share a bucket.

    ``sketches`` has the (node, sketch, packed) of every member, the last its compressed text.
    Each two blocks of a large bucket meet in a cell of their own, so no task
    holds a whole bucket.  Texts are compared where they meet, in their first common
    band only, and a cell returns fewer pairs than it has members: pairs that only
    might be similar, of which a large group has very many, are never written.
    """
    # Fewer equal registers than three deviations below the wanted share rule a pair out.
    likely = similarity - 3 * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in _cells(batches):
            found = np.array([pair for cell in cells for pair in cell.links(likely, similarity)], np.int64).reshape(-1, 2)
            yield pd.DataFrame({"pivot": found.min(axis=1), "node": found.max(axis=1)})

    placed = _cells_of(members).join(sketches, "node")
    return placed.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "node").mapInPandas(meet, "pivot long, node long")


def components(links: DataFrame, steps: int | None = None) -> DataFrame:
    """The smallest node of each linked node's component, as (node, root).

    With a number of ``steps``, the root is some node of the component, and
    large components may still have several.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Counts
    and minima are combined before each shuffle, so hubs do no harm.
    """
    edges, before = sized(links.toDF("a", "b").filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()), None
    while steps is None or steps > 0:
        steps = None if steps is None else steps - 1
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node")
        edges = sized(small.select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e")).select("e.*").filter("node != root").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
    return edges.groupBy("node").agg(F.min("root").alias("root"))


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every row with a key, named by its smallest key.

    Equal texts are copies, empty ones too.  Other texts share a class if a
    chain of texts joins them in which neighbours are similar enough.  Words are
    compared without case or punctuation; a text with fewer than five is one
    shingle.  Null texts, and different texts without words, stay alone.  Rows
    with a null key are left out; rows that repeat a key share one result.
    """
    chosen = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")).filter("node is not null")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands, sketch = sketches(batch["text"].tolist())
            yield batch[["node", "digest"]].assign(bands=bands, sketch=sketch)

    digest = F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.col("node").cast("string")))
    signed = stored(chosen.withColumn("digest", digest).mapInPandas(sign, "node long, digest string, bands array<long>, sketch binary"), "signatures")
    firsts = signed.groupBy("digest").agg(F.min("node").alias("first"))
    copies = sized(signed.select("node", "digest").join(firsts, "digest").filter("node != first").select("node", "first"))

    # One text of each set of copies takes part, where it shares a bucket.
    exploded = signed.join(firsts.select(F.col("first").alias("node"), "digest"), ["node", "digest"]).select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = exploded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    members = sized(exploded.join(shared, "bucket").distinct())
    nodes = sized(members.select("node").distinct())

    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield batch[["node"]].assign(packed=[pack.compress(t.encode("utf-8", "surrogatepass")) for t in batch["text"]])

    small = chosen.filter("text is not null").join(nodes, "node", "left_semi").mapInPandas(shrink, "node long, packed binary")
    texts = stored(small.groupBy("node").agg(F.min("packed").alias("packed")), "candidate-texts")
    registers = sized(signed.select("node", "sketch").join(nodes, "node", "left_semi").groupBy("node").agg(F.min("sketch").alias("sketch")))

    # Pivots join most of each group; then all that is still apart is compared.
    links, rooted = None, members.withColumn("root", F.col("node"))
    for attempt in range(PIVOT_ROUNDS + 1):
        found = _verified(closest_pivots(rooted, attempt), texts, similarity) if attempt < PIVOT_ROUNDS else remaining_links(rooted, registers.join(texts, "node"), similarity)
        found = sized(found)
        links = found if links is None else links.union(found)
        if attempt < PIVOT_ROUNDS:
            rooted = sized(members.join(components(links, ROUGH_STEPS), "node", "left").withColumn("root", F.coalesce("root", "node")))
    roots = components(links.union(copies))
    classes = chosen.select("node").distinct().join(roots, "node", "left")
    return classes.select(F.col("node").alias(key), F.coalesce("root", "node").alias("class_id"))


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Keep one row of each near-duplicate class, as it is: that with the smallest key.

    Of rows that repeat a key one stays, and rows without a key all stay.
    """
    classes = duplicate_classes(docs, key, text, similarity)
    # Keys that go are fewer than keys that stay.
    kept = docs.join(sized(classes.filter(F.col(key) != F.col("class_id")).select(key)), key, "left_anti")
    repeated = sized(kept.groupBy(key).agg(F.count("*").alias("n")).filter((F.col("n") > 1) & F.col(key).isNotNull()).select(key))
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(docs.columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))
