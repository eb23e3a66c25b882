"""What reading a language costs, on made-up text."""

import tracemalloc

import numpy as np

from shopflow.llm import lang_id


def test_long_texts_take_little_memory():
    model = lang_id.LanguageModel(["de", "en"], np.random.default_rng(1).normal(size=(lang_id.ROWS, 2)).astype(np.float32), np.zeros(2))
    text = "some made-up words " * 100_000
    tracemalloc.start()
    try:
        model.logits([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # A few copies of the text, and little for its n-grams.
    assert peak < 10 * len(text)
