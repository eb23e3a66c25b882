"""Aligned tokens against the tokenizers themselves and a plain comparison of all pairs."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopflow.llm import token_links

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
RNG = random.Random(4)
#: Made-up text parts: odd spaces, special tokens as plain text, characters that a tokenizer changes.
PARTS = ["a", "hello", "World's", " ", "  ", "\n", "\t", "\xa0", "　", "▁", "\x1c", "é", "漢字", "😀", "<|endoftext|>", "<s>", "<0x0A>", "...", "12345", "\x00"]


@pytest.fixture(scope="module")
def texts():
    made = ["".join(RNG.choice(PARTS) for _ in range(RNG.randint(1, 25))) for _ in range(150)]
    return [None, "", " ", "   a", "a   ", *made, *made[:3], " ".join(RNG.choice(["one", "Two,", "thrée"]) for _ in range(3000))]


def by_hand(texts):
    """Tokens with their byte ranges from each tokenizer, for whole texts."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(map(chr, shown), shown)) | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    for text in texts:
        if not text:
            yield [], []
            continue
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        whole = (" " + text).encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            yield [], []
            continue
        placed = []
        for tokens in (a, b):
            at, out = 0, []
            for i, t in tokens:
                out.append((i, at, at := at + len(t)))
            placed.append(out)
        yield placed


def test_links_equal_all_overlapping_pairs(spark, texts):
    tokens = list(by_hand(texts))
    links = [[(x, y) for x, s, e in a for y, u, v in b if s < v and u < e] if len(a) < 2000 else None for a, b in tokens]
    # The long text is too long for all pairs; its tokens are merged word by word.
    for n, own in enumerate(links):
        if own is None:
            (a, b), own = tokens[n], []
            j = 0
            for x, s, e in a:
                while b[j][2] <= s:
                    j += 1
                k = j
                while k < len(b) and b[k][1] < e:
                    own.append((x, b[k][0]))
                    k += 1
            links[n] = own
    held = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    df = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, batch string, pairs string")
    found = {r["doc_id"]: r for r in token_links.link_tokenizers(df, BYTE_LEVEL, PIECES).collect()}
    assert len(found) == len(texts)
    for n, ((a, b), own) in enumerate(zip(tokens, links)):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[str(i) for i, _, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *ends], ends)] if len(a) < 2000 else None
        r = found[n]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(ends), len(own)), repr(texts[n])
        assert r["count_sum"] == sum(held[p] for p in own) and r["n_best"] == sum(held[p] == best[p[0]] for p in own)
        if groups is not None:
            text = ";".join("|".join(map(",".join, g)) for g in groups)
            assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_groups_hold_every_token_once(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["groups"] for r in token_links.token_groups(df, BYTE_LEVEL, PIECES).collect()}
    for n, (a, b) in enumerate(by_hand(texts)):
        assert [i for g in found[n] for i in g["a"]] == [i for i, *_ in a] and [i for g in found[n] for i in g["b"]] == [i for i, *_ in b]


def test_batches_and_empty_tables(spark, texts, monkeypatch):
    monkeypatch.setattr(token_links, "BATCH_CHARS", 100)
    pair = token_links.TokenizerPair(BYTE_LEVEL, PIECES)
    import pandas as pd

    parts = list(token_links.batches(iter([pd.DataFrame({"key": range(len(texts)), "text": texts})])))
    assert len(parts) > 5 and [k for p in parts for k in p["key"]] == list(range(len(texts)))
    whole = token_links.align(texts, pair)
    assert sum(len(token_links.align(p["text"].tolist(), pair).links[0]) for p in parts) == len(whole.links[0])
    assert token_links.link_tokenizers(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES).isEmpty()
