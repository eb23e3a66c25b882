"""Merkle manifests against trees built by hand, one level at a time."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from shopflow.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """The root of a list of digests and, for each, the digests beside its ancestors."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, own):
            first = i - i % fanout
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        own = [i // fanout for i in own]
    return nodes[0], proofs


def by_hand(rows, fanout):
    """(key, leaf) to (subroot, root, proof), from (group, key, leaf) rows."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: r[1:]):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in groups[g]], fanout) for g in names]
    root, upper = tree([t[0] for t in trees], fanout)
    return {row: (sub, root, proof + above) for g, (sub, proofs), above in zip(names, trees, upper) for row, proof in zip(groups[g], proofs)}


@pytest.mark.parametrize("fanout,levels", [(3, 1), (2, 2)])
def test_blocks_that_swap_roots_equal_whole_trees(spark, fanout, levels):
    sizes = {None: 1, "a": 28, "é": 9, "z": 10, "": 2, "hot": 100}
    rows = [(g, i * 7 % 101, digest(f"{g} {i}")) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(*r, "x", "x") for r in rows], "source string, doc_id long, leaf string, size string, place2 string").drop("size")
    found = manifest.manifest(df, "source", "doc_id", fanout=fanout, block_levels=levels).collect()
    got = {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found}
    assert len(found) == len(rows) and got == by_hand(rows, fanout)


def test_lost_line_breaks_are_noticed(spark, tmp_path):
    # Made-up documents; every second one by checksum is read without its line breaks.
    texts = [None, "", "\n", "one\ntwo", "no break", "é\n"] * 4
    docs = [(i, t, None if i % 5 else "en", f"s{i % 3}" if i % 4 else None, i, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, leaf string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [(source, i, digest("".join(map(part, (i, source, lang, n, text))))) for i, text, lang, source, n, _ in docs]
    want = by_hand(leaves, 3)
    for (source, i, leaf), text in zip(leaves, texts):
        sub, root, proof = want[i, leaf]
        row = found[i]
        assert (row["leaf"], row["subroot"], row["root"], row["proof_sha256"]) == (leaf, sub, root, digest("".join(a + b for a, b in proof)))
        assert row["verified"] == (zlib.crc32(str(i).encode()) % 2 == 1 or "\n" not in (text or "")) == (row["folded_root"] == root)


def test_no_rows_and_equal_rows(spark):
    rows = spark.createDataFrame([("a", 1, "0" * 64)] * 4, "source string, doc_id long, leaf string")
    assert manifest.manifest(rows, "source", "doc_id", block_levels=1).select(F.size("proof")).distinct().collect() == [(2,)]
    assert manifest.manifest(rows.limit(0), "source", "doc_id").isEmpty()
