"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves.  Each group has a tree of its own, and the groups' roots have a
tree above them.  Leaves are packed into aligned blocks, each a whole subtree.
Blocks then swap subtree roots round by round, as in a butterfly network: in each
round a block learns the digests beside its own ancestor from blocks that hold
them, and hashes their common parent itself.  Many blocks hash the same
ancestor, but none has to wait for proofs to be handed down from the root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import checkpointed, read_table, stored

FANOUT = 3
#: Levels of a tree that one block holds: up to 3^7 leaves, about 0.5 MB.
BLOCK_LEVELS = 7
#: What a leaf of the document manifest is made of.
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_NO_STEPS = "CAST(array() AS array<struct<before: string, after: string>>)"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row's fields, each as its UTF-8 byte count, a colon and its value; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its group by ``order``, from 0, and the group's ``size``.

    Rows are sorted across all tasks, so a group of any size is spread out;
    only counts per task and group are summed up.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("row", 33)
    counts = ranged.groupBy(F.col(group).alias("of"), part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        "of", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("of")).alias("size")
    )
    placed = ranged.join(shifts, F.col(group).eqNullSafe(F.col("of")) & (part == F.col("part")))
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "shift", "of", "part")


def parents(nodes: Column, fanout: int) -> Column:
    """The digests of each run of ``fanout`` nodes; the last run may be shorter."""
    return _bound(nodes, lambda n: F.transform(F.sequence(F.lit(1), F.size(n), F.lit(fanout)), lambda i: digest(F.array_join(F.slice(n, i, fanout), ""))))


def step(nodes: Column, own: Column, fanout: int) -> Column:
    """The digests before and after node ``own`` (from 0) in its run."""
    digit = F.pmod(own, F.lit(fanout)).cast("int")
    first = own.cast("int") - digit
    return F.struct(
        F.array_join(F.slice(nodes, first + 1, digit), "").alias("before"),
        F.array_join(F.slice(nodes, own.cast("int") + 2, F.lit(fanout - 1) - digit), "").alias("after"),
    )


def exchanged(nodes: DataFrame, gives: Column, fanout: int) -> DataFrame:
    """Let every row hash its way up to the root of its tree.

    ``nodes`` has (tree, place, size, node, proof).  In each round a row asks one
    row below each of its ancestor's siblings for the sibling's digest; ``gives``
    is true for one row of each place.  Rows of one subtree ask different rows.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    span = 1
    while span < largest:
        size, place = F.col("size"), F.col("place")
        own = F.floor(place / F.lit(span))
        digit = F.pmod(own, F.lit(fanout))
        holders = nodes.where(gives).select(F.col("tree").alias("of"), F.col("place").alias("from"), F.col("node").alias("sibling"))
        asking = nodes
        for other in range(1, fanout):
            start = (own - digit + F.pmod(own + other, F.lit(fanout))) * span
            asked = F.when(start < size, start + F.pmod(F.pmod(place, F.lit(span)), F.least(F.lit(span), size - start)))
            giving = holders.toDF("of", "from", f"sibling_{other}")
            asking = asking.withColumn("asked", asked).join(giving, (F.col("tree") == F.col("of")) & (F.col("asked") == F.col("from")), "left").drop("of", "from", "asked")
        # A sibling's number in the run; those left out by a short run are null.
        siblings = [(F.pmod(own + other, F.lit(fanout)), F.col(f"sibling_{other}")) for other in range(1, fanout)]
        ordered = F.array_sort(F.array(*[F.struct(d.alias("digit"), s.alias("node")) for d, s in siblings]))
        joined = lambda side: F.array_join(F.filter(ordered, side)["node"], "")
        beside = F.struct(joined(lambda s: s["digit"] < digit).alias("before"), joined(lambda s: s["digit"] > digit).alias("after"))
        climbs = size > span
        asking = asking.withColumn("step", F.when(climbs, beside)).drop(*[f"sibling_{other}" for other in range(1, fanout)])
        nodes = checkpointed(
            asking.withColumns(
                {
                    "node": F.when(climbs, digest(F.concat("step.before", "node", "step.after"))).otherwise(F.col("node")),
                    "proof": F.when(climbs, F.concat("proof", F.array("step"))).otherwise(F.col("proof")),
                }
            ).drop("step")
        )
        span *= fanout
    return nodes


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a leaf digest.

    A group's leaves stand in ascending ``order``, equal ones by digest.  While
    several nodes remain, each run of ``fanout`` becomes the digest of its joined
    digests; the groups' roots, null first and by UTF-8 bytes, are joined alike.
    ``proof`` has, from the leaf up, the digests before and after the row's
    ancestor in its run.  Repeated rows are leaves each; no rows give no rows.
    """
    own = [c for c in rows.columns if c != group]
    placed = numbered(rows, group, [order, leaf])
    block = fanout**block_levels
    packed = placed.groupBy(group, "size", F.floor(F.col("place") / F.lit(block)).alias("block"))
    packed = packed.agg(F.sort_array(F.collect_list(F.struct("place", *own))).alias("leaves")).withColumn("level_0", F.col(f"leaves.{leaf}"))
    for n in range(block_levels):
        packed = packed.withColumn(f"level_{n + 1}", F.when(F.col("size") > fanout**n, parents(F.col(f"level_{n}"), fanout)).otherwise(F.col(f"level_{n}")))
    packed = stored(packed, "leaf-blocks")

    trees = numbered(packed.select(group).distinct().withColumn("all", F.lit(0)), "all", [group])
    trees = trees.select(F.col(group).alias("of"), F.col("place").alias("tree"), F.col("size").alias("trees"))
    tops = packed.select(group, "block", F.ceil(F.col("size") / F.lit(block)).alias("size"), F.col(f"level_{block_levels}")[0].alias("node"))
    nodes = tops.join(trees, F.col(group).eqNullSafe(F.col("of"))).select("tree", "trees", "block", F.col("block").alias("place"), "size", "node", F.expr(_NO_STEPS).alias("proof"))
    nodes = exchanged(checkpointed(nodes), F.lit(True), fanout).withColumn("subroot", F.col("node"))
    # Above the groups all trees are one, and each group's first block answers for it.
    above = nodes.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("size"), "block", "subroot", "node", "proof")
    above = exchanged(above, F.col("block") == 0, fanout).select(F.col("place").alias("tree"), F.col("block").alias("number"), "subroot", F.col("node").alias("root"), F.col("proof").alias("upper"))
    above = above.join(trees.select("tree", "of"), "tree").drop("tree")

    at = lambda entry: F.pmod(entry["place"], F.lit(block))
    steps = lambda entry: F.filter(
        F.array(*[F.when(F.col("size") > fanout**n, step(F.col(f"level_{n}"), F.floor(at(entry) / F.lit(fanout**n)), fanout)) for n in range(block_levels)]), lambda s: s.isNotNull()
    )
    proven = F.transform("leaves", lambda e: F.struct(*[e[c].alias(c) for c in own], F.concat(steps(e), F.col("upper")).alias("proof")))
    found = packed.join(above, F.col(group).eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    return found.select(group, "subroot", "root", F.explode(proven).alias("row")).select(group, "row.*", "subroot", "root")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by a proof."""
    return F.aggregate(proof, leaf, lambda node, s: digest(F.concat(s["before"], node, s["after"])))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by source, and whether it notices lost line breaks.

    Every second document, by the checksum of its id, is read again without its
    line breaks; ``verified`` tells if its proof still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = {name: F.col(name) for name in DOCUMENT_FIELDS}
    tampered = fields | {"text": F.replace("text", F.lit("\n"), F.lit(""))}
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = docs.select("source", "doc_id", leaf_digest(*fields.values()).alias("leaf"), F.when(altered, leaf_digest(*tampered.values())).alias("reread"))
    proven = manifest(stored(leaves, "leaves"), "source", "doc_id")
    joined = F.aggregate("proof", F.lit(""), lambda all_, s: F.concat(all_, s["before"], s["after"]))
    found = proven.select("doc_id", "leaf", "subroot", "root", digest(joined).alias("proof_sha256"), fold(F.coalesce("reread", "leaf"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
