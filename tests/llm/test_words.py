"""Word hashing of long texts: the same words wherever they stand, in little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from riskloom.llm.words import find_words


def test_words_of_long_texts_have_the_hashes_that_they_have_alone():
    # Made-up words; the long one is larger than any part that a text is hashed in.
    words = [f"Word{i}" for i in range(60_000)] + ["x" * 400_000, "end"]
    found = find_words(pa.array([" ".join(words), None, *words[-1000:]]))
    assert np.diff(found.offsets).tolist() == [len(words), 0, *[1] * 1000]
    assert (found.hashes[len(words) - 1000:len(words)] == found.hashes[len(words):]).all()
    assert len(np.unique(found.hashes[:len(words)])) == len(words)


def test_hashing_takes_little_memory_beside_the_text():
    texts = pa.array(["made up words " * 75_000])
    find_words(texts)
    tracemalloc.start()
    find_words(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 24 * texts.nbytes
