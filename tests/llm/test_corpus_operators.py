"""Corpus operators against brute-force versions and round trips, on small made-up rows."""

import math
import os
import random
import time
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from shopflow.llm import edit_sketch, exact_search, lang_id, main_text, mixing, near_dedup, packing, token_files, toxicity, url_trust
from shopflow.llm.deobfuscate import CharacterModel, tokens_of, words_of
from shopflow.llm.html_blocks import blocks_in
from shopflow.llm.sketch import shingle_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(2, 7))) for _ in range(900)]
prose = lambda n: " ".join(RNG.choice(WORDS) for _ in range(n))
DOCS = "doc_id long, text string, lang string, source string, toxicity string"


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, wordless, one-word and very long texts, and copies; one extra column has a name the operators use."""
    texts = [None, "", " \n", "?!", "one", "one", prose(30_000), *(prose(RNG.randint(5, 300)) for _ in range(60))]
    return spark.createDataFrame([(i * 3, t, None, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)], DOCS).cache()


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(120) for _ in range(6)]
    texts = [*base, base[0], None, "", "", "?", "one two"]
    for text in base[:4]:
        for edits in (1, 2, 3, 12, 40):
            words = text.split()
            for i in RNG.sample(range(len(words)), edits):
                words[i] = "edited"
            texts.append(" ".join(words))
    bags = [shingle_counts(t or "", 5) for t in texts]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] is not None and texts[i] == texts[j] or len(bags[i][0]) and near_dedup.overlap(bags[i], bags[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(df).collect()}
    assert found == {i: find(i) for i in range(len(texts))}
    kept = near_dedup.without_duplicates(df.union(df.filter("doc_id = 1")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(found.values()))


def packed(text):
    return bytearray(zstandard.ZstdCompressor().compress(text.encode()))


def test_pairs_that_share_a_bucket_all_meet(spark):
    texts = []
    for _ in range(3000):
        words = prose(60).split()
        texts += [" ".join(words), " ".join([*words[:-2], "edited", "end"])]
    keys, sketch = near_dedup.sketches(texts)
    members = spark.createDataFrame([(i, b, int(k), i) for i, row in enumerate(keys) for b, k in enumerate(row)], "node long, band int, bucket long, root long")
    sketches = spark.createDataFrame([(i, bytearray(s), packed(t)) for i, (s, t) in enumerate(zip(sketch, texts))], "node long, sketch binary, packed binary")
    found = near_dedup.remaining_links(members, sketches, 0.8).collect()
    want = [(i, i + 1) for i in range(0, len(texts), 2) if (keys[i] == keys[i + 1]).any()]
    assert sorted(map(tuple, found)) == want


def test_links_of_a_group_grow_with_its_members_not_their_pairs(spark):
    # 300 copies of one made-up text, each with another last word.
    text = prose(80)
    texts = [f"{text} last{i}" for i in range(300)]
    keys, sketch = near_dedup.sketches(texts)
    members = spark.createDataFrame([(i, 0, 5, i) for i in range(len(texts))], "node long, band int, bucket long, root long")
    # All of them share the first band.
    same = [s[: near_dedup.REGISTERS] + sketch[0][near_dedup.REGISTERS :] for s in sketch]
    sketches = spark.createDataFrame([(i, bytearray(s), packed(t)) for i, (s, t) in enumerate(zip(same, texts))], "node long, sketch binary, packed binary")
    links = near_dedup.remaining_links(members, sketches, 0.8)
    assert links.count() == len(texts) - 1
    assert {r["root"] for r in near_dedup.components(links).collect()} == {0}


def test_large_buckets_meet_all_groups(spark, monkeypatch):
    # One bucket: a group of 60 that is joined, and 12 others; every pair of different groups meets once.
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    members = spark.createDataFrame([(i, 0, 5, 0 if i < 60 else i) for i in range(72)], "node long, band int, bucket long, root long")
    cells = {}
    for r in near_dedup._cells_of(members).collect():
        cells.setdefault((r["low"], r["high"]), []).append(r)
    met = Counter()
    for (low, high), rows in cells.items():
        met.update((a["node"], b["node"]) for a in rows for b in rows if a["node"] < b["node"] and a["root"] != b["root"] and (low == high or a["own"] != b["own"]))
    assert met == Counter((a, b) for a in range(72) for b in range(a + 1, 72) if b >= 60)
    assert sum(map(len, cells.values())) < 60 * 3 + 12 * 15


def test_pairs_of_one_text_are_compared_in_several_blocks(spark):
    pairs = spark.range(1, 40_001).selectExpr("if(id > 30000, id, 0L) as pivot", "id + 50000 as node")
    placed = near_dedup.in_blocks(pairs)
    assert placed.select("pivot", "node").exceptAll(pairs).isEmpty() and placed.count() == 40_000
    assert placed.groupBy("block").count().agg(F.max("count")).first()[0] < 3 * near_dedup.BLOCK


def test_packing_holds_every_id_once(docs):
    rows = packing.packed_sequences(docs, TOKENIZER, window=256).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_doc.setdefault(r["doc_id"], []).append(r)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    ids = packing.word_tokens(TOKENIZER).encode(r["text"] for r in docs.orderBy("doc_id").collect())
    for key, own in zip(sorted(by_doc), ids):
        own, at = own + (1).to_bytes(4, "little"), 0
        for r in sorted(by_doc[key], key=lambda r: r["start"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(own[4 * at : 4 * (at + r["length"])])
            at += r["length"]
        assert 4 * at == len(own)
    # What best-fit decreasing guarantees, against windows without any padding.
    assert len(by_sequence) <= 11 / 9 * -(-sum(r["length"] for r in rows) // 256) + 1


def test_word_memory_equals_the_tokenizer():
    tokens = packing.word_tokens(TOKENIZER)
    texts = ["It's 2024, isn't it?\tYES!!", "naïve Ünïcode x\x1cy", "a<|endoftext|>b", "<|startoftext|> A  <|endoftext|>", "<|ENDOFTEXT|>", "", "x" * 500]
    for text, ids in zip(texts, tokens.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip_across_files(spark, docs, tmp_path):
    folder, end = str(tmp_path / "ids"), 49407
    token_files.write_token_files(docs, folder, TOKENIZER, end)
    counted = token_files.count_tokens(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder), end, token_files.NUMBER_IDS)
    got = {r[0]: r[1] for r in counted.select(token_files.number_of(F.col("head")), F.col("tokens") - token_files.NUMBER_IDS).collect()}
    rows = docs.collect()
    want = {r["doc_id"]: len(ids) // 4 for r, ids in zip(rows, packing.word_tokens(TOKENIZER).encode(r["text"] for r in rows))}
    assert got == want
    # One stream cut at random places counts as if it were whole.
    rng = np.random.default_rng(3)
    stream = rng.integers(0, 9, 400).astype("<u2")
    cuts = [0, *sorted(rng.choice(400, 12, replace=False).tolist()), 400]
    parts = spark.createDataFrame([(f"x/part-{i:02}", bytearray(stream[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], "path string, content binary")
    ends = [-1, *np.flatnonzero(stream == 7).tolist(), 400]
    whole = [(b - a - 1, stream[a + 1 : b][:2].tolist()) for a, b in zip(ends, ends[1:])]
    found = token_files.count_tokens(parts, 7, 2, continued=True).collect()
    assert sorted((r["tokens"], list(r["head"])) for r in found) == sorted(whole if whole[-1][0] else whole[:-1])
    small = token_files.documents_in(iter(np.array_split(stream, 37)), 7, 2)
    assert small["tokens"].tolist() == [n for n, _ in whole][: len(small)]


def test_token_counts_of_texts_with_end_marks(spark, tmp_path):
    texts = ["one two", "one<|endoftext|>two <|endoftext|>", "<|startoftext|>", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = token_files.document_token_counts(spark, str(tmp_path), TOKENIZER).collect()
    assert sorted(map(tuple, found)) == [(0, 2), (1, 4), (2, 1), (3, 0)]


def test_fingerprints_follow_edits(spark, docs):
    rows = edit_sketch.edit_fingerprints(docs).orderBy("doc_id").collect()
    texts = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    assert [r["n_chars"] for r in rows] == list(map(len, texts))
    for i, r in enumerate(rows):
        following = texts[(i + 1) % len(texts)]
        edited = edit_sketch.half_replaced(texts[i], following)
        assert r["edited_fingerprint"] == edit_sketch.fingerprint(edited).tobytes().hex()
        assert r["near_next"] == edit_sketch.likeness(edit_sketch.fingerprint(texts[i]), edit_sketch.fingerprint(following))
    long = prose(600)
    alike = [edit_sketch.likeness(edit_sketch.fingerprint(long), edit_sketch.fingerprint(long[:n])) for n in (len(long), len(long) * 9 // 10, len(long) // 2)]
    assert alike[0] == 1 and alike[0] > alike[1] > alike[2] > 0.3
    grams, seen = edit_sketch.kmers("abcabc" * 9), Counter()
    for gram, number in zip(grams.tolist(), edit_sketch.occurrence_numbers(grams).tolist()):
        assert number == seen[gram]
        seen[gram] += 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=16).tolist() for _ in range(300)]
    vectors[7], vectors[8], vectors[9], vectors[50] = None, [float("nan")] * 16, [None] + [1.0] * 15, vectors[49]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    good = {i: np.floor(np.array(v) * 256) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    want = []
    for q in range(0, 300, 50):
        ranked = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, exact_search.top_k(df, F.col("vec_id") % 50 == 0).collect())) == want


def test_scores_of_large_components_are_exact(spark):
    rng = np.random.default_rng(6)
    vectors = [(rng.normal(size=8) * 10.0 ** (i % 9)).tolist() for i in range(60)] + [[1e15, 3.0, 1e300, 0, 0, 0, 0, 0], [2.0**54, 1.0, 0, 0, 0, 0, 0, 0.5]]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = [[math.floor(Fraction(x) * 256) for x in v] for v in vectors]
    want = []
    for q in (0, 50):
        fits = lambda score: max(1 - 2**63, min(2**63 - 1, score))
        ranked = sorted((-fits(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, exact_search.top_k(df, F.col("vec_id") % 50 == 0).collect())) == want


def test_segment_bounds_exclude_most_vectors(data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").to_pydict()
    vectors, ids = np.array(table["embedding"], np.float64), np.array(table["vec_id"])
    turned = vectors @ exact_search.leading_directions(vectors)
    queries = np.flatnonzero(ids % 50 == 0)
    alive = exact_search.possible_best(turned[queries], turned, ids[queries, None] == ids, 5)
    assert alive.mean() < 0.25
    scores = np.where(ids[queries, None] == ids, -np.inf, vectors[queries] @ vectors.T)
    assert np.take_along_axis(alive, np.argsort(-scores, axis=1)[:, :5], axis=1).all()


def test_mix_meets_targets(docs):
    found = mixing.mix_sources(docs.withColumn("sources", F.array("source"))).collect()
    taken, target = Counter(), {}
    for r in found:
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[r["sources"][0]] += r["taken"]
        target[r["sources"][0]] = r["target"]
    assert len(found) == docs.count() and sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert mixing.capped_targets([10, 100], [5, 2]) == [30, 80]
    # Words in both sources go where they are needed, each once before any repeats.
    assert mixing.route([60, 40], [(0, 1), (1,)], [50, 50]) == pytest.approx([60, 40])


def test_rules_and_trust(spark):
    urls = ["http://A.org/x", "http://b.example.org/es/1?q", "https://example.org/en/12", "x", None, "http://z.com", "http://good.net/1", "http://bad.net/1"]
    link = '<a href="https://{}/">x</a>'
    pages = [(i, u, {6: link.format("a.org"), 7: link.format("b.example.org") * 2, 0: link.format("good.net")}.get(i)) for i, u in enumerate(urls)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judge_urls(df, url_trust.RULES).collect()}
    assert found == {
        0: ("a.org", "/x", "org/", "allow"),
        1: ("b.example.org", "/es/1", "example.org/es/", "block"),
        2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("z.com", "", None, "allow"),
        6: ("good.net", "/1", None, "allow"),
        7: ("bad.net", "/1", None, "block"),
    }


def test_disguised_words_are_restored():
    letters = CharacterModel(Counter({"rotten": 40, "apple": 30, "banana": 30, "other": 20}))
    for token in ("r0tten", "r.o.t.t.e.n", "rotten\0", "ROTTEN!!!".lower(), "rottennnn"):
        assert "rotten" in words_of(token, letters)
    assert words_of("apple", letters) == ("apple",)
    # Made-up disguises: words split by spaces, and words without any plain letter.
    letters = CharacterModel(Counter({"rotten": 40, "bad": 30, "apple": 30, "banana": 30, "you": 30, "ass": 20, "other": 20}))
    for text, word in {"y o u  r o t t e n": "rotten", "so b a d": "bad", "rot ten apple": "rotten", "@$$": "ass", "you r 0 t t 3 n": "rotten"}.items():
        assert word in {w for t in tokens_of(text) for w in words_of(t, letters)}, text
    assert words_of("2024", letters) == ()


def test_toxicity_and_language_on_held_out_rows(spark):
    # "rottenapple" marks made-up toxic texts here.
    rows, labels = [], []
    for i in range(700):
        bad, lang = i % 5 == 0, ("aa", "bb")[i % 2]
        words = [w + ("en" if lang == "aa" else "ix") for w in prose(40).split()]
        if bad:
            words[3] = words[20] = "rottenapple" if i % 10 else "r0ttenapple"
        rows.append((i, " ".join(words), lang, "s", "x"))
        labels.append((i, int(bad)))
    rows += [(1000, None, "aa", "s", "x"), (1001, "123 ?", "bb", "s", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.without_toxic(docs, marked).collect()}
    wrong = sum((i in kept) == bool(y) for i, y in labels)
    assert wrong < 15 and {1000, 1001} <= kept
    known = lang_id.with_known_language(docs)
    assert known.columns == docs.columns and known.count() >= 690 and known.filter("doc_id >= 1000").count() == 0


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav>"
        "<article><h1>A &amp; B</h1><p>First  <b>part</b>\n of it.<p>Second part of the text.</article>"
        '<section class="comments"><p>ann says: great post</p></section><footer>&copy; 2024 all rights reserved</footer></body></html>'
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<!-- open")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(df, ["page_id"]).collect()}
    assert found == {1: "A & B\nFirst part of it.\nSecond part of the text.", 2: "", 3: "", 4: ""}
    assert [b.text for b in blocks_in("a<br>b<div>c</p>d</div><td>e")] == ["a b", "c", "d", "e"]
    unseen = main_text.made_up_pages(200, seed=77)
    right = [((p >= 0.5) == y).mean() for p, (_, y) in zip(main_text.trained_labeller().chances([x for x, _ in unseen]), unseen) if len(y)]
    assert np.mean(right) > 0.97


def test_long_articles_of_short_paragraphs_stay_whole():
    # Made up for the test: menus and footers around many short, mostly equal paragraphs.
    menu, end = "<nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav>", "<footer>&copy; 2024 all rights reserved</footer>"
    articles = [["Oh no."] * 180, [f"Part {n}." for n in range(120)], ["Yes", "No, not at all."] * 60]
    pages = [f"<html><body>{menu}<article><h1>A title</h1>{''.join(f'<p>{p}</p>' for p in parts)}</article>{end}</body></html>" for parts in articles]
    for text, parts in zip(main_text.trained_labeller().main_text(pages), articles):
        # A learned labeller may miss a line, but never a run of them, and adds nothing.
        missed = Counter(["A title", *parts]) - Counter(text.split("\n"))
        assert missed.total() <= 1 and not Counter(text.split("\n")) - Counter(["A title", *parts])


def test_broken_markup_is_read_in_linear_time():
    start = time.monotonic()
    for markup in ('<p "' * 50_000, "<p a" * 50_000, '<a t=">"' * 30_000, "<div>x" * 20_000, "<div>" * 5000 + "</b2>x" * 20_000):
        blocks_in(markup)
    assert time.monotonic() - start < 20
    assert [b.text for b in blocks_in('<a title="x > y">in</a><p class="open>one</p><p>two</p>')] == ["in", "one", "two"]
    assert [b.text for b in blocks_in("<p>a < b</p> 1 < 2 <!-- open <p>")] == ["a < b", "1 < 2"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_dedup.duplicate_classes(docs).isEmpty() and packing.packed_sequences(docs, TOKENIZER).isEmpty()
    assert edit_sketch.edit_fingerprints(docs).isEmpty() and mixing.mixed(docs).isEmpty() and lang_id.with_known_language(docs).isEmpty()
    assert toxicity.without_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int")).isEmpty()
    assert url_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), url_trust.RULES).isEmpty()
    assert exact_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()
